"""Text expressions: one-CR stripping, Java-style splitting, strict integers, tokens and code points.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode decimal digit (category Nd), derived from the Unicode tables, and its value.
DIGIT_CHARS = "".join(
    chr(cp) for cp in range(0x110000) if unicodedata.category(chr(cp)) == "Nd"
)
DIGIT_VALUES = "".join(str(unicodedata.decimal(ch)) for ch in DIGIT_CHARS)

# Separators that end a token: space, tab, LF, CR and form feed.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"

# An optional sign and one or more decimal digits of any script, and nothing else.
INTEGER_PATTERN = "^[+-]?\\p{Nd}+\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_literal(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return re.escape(sep) if sep not in (" ", ",", "\t") else sep.replace("\t", "\\t")


def strip_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return, if there is one."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(c: str | Column, sep: str) -> Column:
    """Split on every ``sep`` and drop trailing empty fields, as Java's ``String.split`` does.

    An empty string has one (empty) field; a string made only of separators has none.
    Leading empty fields are kept.
    """
    c = _col(c)
    pat = _regex_literal(sep)
    trimmed = F.regexp_replace(c, f"(?:{pat})+\\z", "")
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, pat, -1)
    )


def field_count(c: str | Column, sep: str) -> Column:
    """Number of fields of ``split_fields``."""
    return F.size(split_fields(c, sep))


def ascii_digits(c: str | Column) -> Column:
    """Replace decimal digits of any script by the ASCII digit of the same value."""
    return F.translate(_col(c), DIGIT_CHARS, DIGIT_VALUES)


def strict_int(c: str | Column) -> Column:
    """Parse a 32-bit integer: optional sign, decimal digits of any script, nothing else.

    Spaces, decimal points, exponents and values outside the 32-bit range give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), ascii_digits(c).try_cast("int"))


def tokens(c: str | Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.filter(F.split(_col(c), TOKEN_SEPARATORS, -1), lambda t: t != "")


def code_points(c: str | Column) -> Column:
    """The string's Unicode code points, one array element each; empty for an empty string."""
    return F.filter(F.split(_col(c), "", -1), lambda t: t != "")


def bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` computed once, however many times ``fn`` reads it.

    The value is bound to a lambda variable, so an expensive expression (a regex split of a
    whole line) is not repeated for every field taken from it.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def with_struct_columns(df, record: Column, keep: list[str]):
    """``keep`` columns plus the fields of ``record``, with ``record`` computed once per row.

    The record is produced by a one-row generator, so later filters and projections read
    its fields as plain columns; the optimizer cannot copy the expression into each of them.
    """
    return df.select(*keep, F.inline(F.array(record)))
