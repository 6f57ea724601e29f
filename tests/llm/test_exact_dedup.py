"""Exact duplicates against SQL, and the cuckoo index against a dictionary."""

import hashlib
import random
import sys

import duckdb

from tallyframe.llm import exact_dedup as dedup


def test_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    got = sorted(map(tuple, dedup.duplicate_texts(spark, sf001).collect()))
    assert got == sorted(con.execute(dedup.DUPLICATE_TEXTS_SQL).fetchall())
    assert any(not r[3] for r in got)


def test_index_behaves_like_a_dictionary():
    random.seed(1)
    index, live, smallest = dedup.CuckooIndex(4), {}, {}
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for step in range(20_000):
        key = random.choice(keys)
        if random.random() < 0.6:
            index.add(key, step)
            smallest[key] = min(smallest.get(key, step), step) if key in live else step
            live[key] = live.get(key, 0) + 1
        else:
            assert index.remove(key) == (key in live)
            if key in live:
                live[key] -= 1
                if not live[key]:
                    del live[key]
    assert {e[0]: (e[1], e[2]) for e in index.items()} == {k: (smallest[k], n) for k, n in live.items()}
    assert len(index) == len(live) == sum(f > 0 for f in index.fingerprints)


def _index(spark, rows):
    return spark.createDataFrame([(i, hashlib.sha256(t.encode()).digest()) for i, t in rows], "doc_id long, digest binary")


def test_later_documents_and_withdrawals(spark):
    first = dedup.index_digests(_index(spark, [(3, "a"), (5, "a"), (4, "b")]))
    second = dedup.index_digests(_index(spark, [(1, "a"), (9, "c")]), first)
    live = _index(spark, [(3, "a"), (1, "a"), (9, "c")])
    third = dedup.withdraw_digests(second, _index(spark, [(4, "b"), (5, "a")]), live)
    assert sorted((r["keep_id"], r["live"]) for r in third.collect()) == [(1, 2), (9, 1)]


def test_a_withdrawn_document_is_kept_no_longer(spark):
    index = dedup.index_digests(_index(spark, [(3, "a"), (5, "a"), (8, "a"), (4, "b"), (2, "c"), (None, "c")]))
    left = dedup.withdraw_digests(index, _index(spark, [(3, "a"), (2, "c")]), _index(spark, [(8, "a"), (5, "a"), (4, "b"), (None, "c")]))
    assert sorted(((r["keep_id"], r["live"]) for r in left.collect()), key=str) == [(4, 1), (5, 2), (None, 1)]


def test_memory_per_digest():
    index = dedup.CuckooIndex()
    for i in range(100_000):
        index.add(hashlib.sha256(str(i).encode()).digest(), i)
    parts = (index.digests, index.ids, index.counts, index.fingerprints, index.entries)
    assert sum(map(sys.getsizeof, parts)) < 100 * len(index)


def test_odd_rows(odd_docs, no_docs):
    rows = {(r["doc_id"], r["kept"]): r for r in dedup.find_duplicates(odd_docs).collect()}
    assert rows[(0, True)]["group_size"] == 2 and rows[(1, False)]["keep_id"] == 0
    assert rows[(3, True)]["group_size"] == 3
    assert rows[(None, True)]["group_size"] == 1
    kept = dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 2, 3, 4, 5, 6, 7, 8] and None in ids
    assert dedup.drop_duplicates(no_docs).count() == 0
