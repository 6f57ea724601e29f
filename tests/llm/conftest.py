"""Small documents for the tests of this folder; all texts are made up."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, size long"

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "A b c  d\n\n d D d",
    "x" * 70_000,
    "long words " * 40_000,
    "Kelvin \U0001f600 café café \x1c\x85 　 end",
    "copy of a text that stands here twice",
    "copy of a text that stands here twice",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns with clashing names."""
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "s", None, "clash", 7) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None, None, None, None), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
