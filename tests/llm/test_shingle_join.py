"""Links and components against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import shingle_join as join


def brute_force(rows, like):
    sets = {}
    for doc_id, text in rows:
        words = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in (text or "").split()]
        k = min(like.words, len(words))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= like.percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return sorted((i, len(sets[i]), find(i)) for i in ids)


@pytest.mark.parametrize("like", [join.Similarity(4, 85), join.Similarity()])
def test_matches_all_pairs(spark, like):
    # Made-up texts: edited copies at all distances, a passage that most texts share, short texts.
    random.seed(7)
    passage = [f"p{i}" for i in range(40)]
    rows = []
    for base in range(25):
        words = [f"w{random.randrange(3000)}" for _ in range(random.choice([3, 6, 30, 120]))]
        for _ in range(8):
            edited = [random.choice(["x", "Y", w]) if random.random() < random.choice([0, 0.005, 0.02]) else w for w in words]
            if random.random() < 0.5:
                edited += passage
            rows.append((len(rows) * 3 + 1, " ".join(edited).title() if base % 2 else "\n".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, join.link_similar(docs, like).collect()))
    assert got == brute_force(rows, like)
    assert len({r[2] for r in got}) < len(got)


def test_frequencies_change_no_link(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300")
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], join.Similarity(4, 85))
    monkeypatch.setattr(join, "FREQUENT_FROM", 2)
    assert sorted(map(tuple, join.link_similar(docs, join.Similarity(4, 85)).collect())) == want


def test_odd_rows(spark, odd_docs, no_docs):
    rows = join.link_similar(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    component = {r["doc_id"]: r["component_id"] for r in rows}
    assert component == {i: i for i in range(9)} | {9: 8, None: None}
    assert {r["n_shingles"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0}
    kept = join.drop_similar(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 9").count() == 0
    assert join.drop_similar(no_docs).count() == 0
    # One id with two texts connects the copies of both.
    twice = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "a b"), (3, "c d")], "doc_id long, text string")
    assert {r["component_id"] for r in join.link_similar(twice).collect()} == {1}


def test_parity_bits_never_differ_in_more_places_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        b = np.unique(np.concatenate([a[size // 10 :], rng.integers(0, 1 << 63, 7, dtype=np.uint64)]))
        bits = np.unpackbits((join.parity(a) ^ join.parity(b)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_all_shingles_are_counted(spark, sf001, monkeypatch):
    """However few rows and keys are packed at once."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").repartition(5)
    want = Counter(int(h) >> 32 for r in docs.collect() for h in join.shingles(r["text"] or "", 4))
    monkeypatch.setattr(join, "PACK_KEYS", 2000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        keys, counts = join.frequent_shingles(docs, 4)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert dict(zip(keys.tolist(), counts.tolist())) == {k: n for k, n in want.items() if n >= join.FREQUENT_FROM}
    assert len(keys) > 100 and (np.diff(keys.astype(np.int64)) > 0).all()
