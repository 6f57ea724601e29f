"""Language names on held-out texts, and letter runs against a plain count."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import languages

WORDS = {"xa": ["ombra", "tela", "rondo", "mira"], "xb": ["schtark", "pfund", "grimm", "wolkt"], "xc": ["жёлтый", "мирно", "дом", "щука"]}


def _text(lang: str, n: int) -> str:
    return " ".join(random.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    random.seed(2)
    rows = [(_text(lang, random.randint(1, 60)), lang) for lang in WORDS for _ in range(120)]
    rows += [("ombra tela", "xa")] * 500 + [(None, "xa"), ("", "xb"), ("123", "xc"), ("unlabelled", None)]
    return languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def _plain(text: str) -> Counter:
    letters = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    letters = " " + " ".join(letters.split()) + " "
    return Counter(letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)) - Counter([" "])


@pytest.mark.parametrize("text", ["a", "Ab, ab; ÄB", "  één--twee 3 vier  ", "日本 \U0001f600 x" * 9])
def test_letter_runs_equal_a_plain_count(text, monkeypatch):
    features = 1 << 20
    counts = languages.letter_runs(text, features)
    want = _plain(text)
    assert sorted(counts[counts > 0]) == sorted(want.values())
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(languages, "BLOCK_LETTERS", size)
        assert (languages.letter_runs(text, features) == counts).all()


def test_names_unseen_texts(spark, model):
    random.seed(9)
    rows = [(i, _text(lang, random.randint(2, 300)), lang) for i, lang in enumerate(list(WORDS) * 40)]
    rows.append((999, "qqq www qqq www", "none of them"))
    named = languages.name_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    got = {r["doc_id"]: r for r in named.collect()}
    assert all(got[i]["language"] == lang and 0 < got[i]["cosine"] <= 1 for i, _, lang in rows[:-1])
    assert got[999]["rejected"] and sum(r["rejected"] for r in got.values()) < 12
    assert len(model.languages) > len(WORDS) and np.allclose(np.linalg.norm(model.centroids, axis=1), 1, atol=1e-5)


def test_odd_rows(model, odd_docs, no_docs):
    got = languages.name_languages(odd_docs, model).collect()
    assert len(got) == odd_docs.count()
    unreadable = [tuple(r)[1:] for r in got if r["doc_id"] in (0, 1, 2)]
    assert unreadable == [("und", 0.0, True)] * 3
    assert all(r["language"] in WORDS for r in got if r["doc_id"] in (3, 4, 5, 6, 7))
    assert languages.name_languages(no_docs, model).count() == 0
    nothing = languages.learn_languages(no_docs)
    assert {r["language"] for r in languages.name_languages(odd_docs, nothing).collect()} == {"und"}


def test_held_out_documents(spark, sf001):
    rows = languages.document_languages(spark, sf001).where("held_out")
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    right = [r["lang"] == r["lang_pred"] for r in rows.join(labelled, "doc_id").collect()]
    assert len(right) > 100 and sum(right) >= 0.97 * len(right)
