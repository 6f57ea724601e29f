"""Vector codes and clusters against plain loops over small vectors, with odd rows among them."""

import hashlib
import math
import random

import numpy as np
import pytest

from tallyframe.llm import vector_clusters as clusters
from tallyframe.llm import vector_codes as codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, total long"


@pytest.fixture(scope="module")
def odd_vectors(spark):
    random.seed(7)
    centres = [[random.gauss(0, 0.3) for _ in range(64)] for _ in range(5)]
    rows = [(i, [float(np.float32(c + random.gauss(0, 0.1))) for c in centres[i % 5]], None if i % 7 == 0 else i % 3) for i in range(200)]
    rows += [(300 + i, rows[0][1], 1) for i in range(90)]
    rows += [rows[4], rows[4], (None, rows[9][1], None), (500, [0.0] * 64, 1)]
    bad = [None, [], [0.5] * 63, [None] + [0.5] * 63, [math.nan] * 64, [math.inf] + [0.1] * 63]
    rows += [(600 + i, v, 2) for i, v in enumerate(bad)]
    random.shuffle(rows)
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_vectors(spark):
    return spark.createDataFrame([], SCHEMA)


def _scaled(frame, scale):
    whole = [(r["vec_id"], r["embedding"], r["label"]) for r in frame.collect() if r["embedding"] and len(r["embedding"]) == 64]
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label in whole if all(x is not None and math.isfinite(x) for x in v)]


def _nearest(v, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
    return distances.index(min(distances)), min(distances)


def _lloyd(vectors, centres, rounds):
    for _ in range(rounds):
        members = [[] for _ in centres]
        for v in vectors:
            members[_nearest(v, centres)[0]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return centres


def _last_none(value):
    return (value is None, value)


def test_codes_equal_plain_loops(odd_vectors):
    rows = _scaled(odd_vectors, 4096)
    first = sorted(rows, key=lambda r: (_last_none(r[0]), r[1]))[:16]
    books = [_lloyd([v[p : p + 8] for _, v, _ in rows], [v[p : p + 8] for _, v, _ in first], 6) for p in range(0, 64, 8)]
    want = []
    for vec_id, v, label in rows:
        found = [_nearest(v[8 * p : 8 * p + 8], book) for p, book in enumerate(books)]
        want.append((vec_id, label, bytes(c for c, _ in found), sum(d for _, d in found)))
    got, codebooks = codes.compress_vectors(odd_vectors)
    assert codebooks.tolist() == books
    assert sorted(map(repr, want)) == sorted(repr((r[0], r[1], bytes(r[2]), r[3])) for r in got.collect())
    restored = {r["vec_id"]: r for r in codes.restore_vectors(got, codebooks).collect()}
    for vec_id, v, _ in rows:
        back = [4096 * x for x in restored[vec_id]["embedding"]]
        assert sum((a - b) ** 2 for a, b in zip(v, back)) == restored[vec_id]["error"]


def test_products_of_large_numbers_are_exact():
    random.seed(3)
    a, b = ([[random.randint(-(2**28), 2**28) for _ in range(8)] for _ in range(30)] for _ in range(2))
    want = [[sum(x * y for x, y in zip(u, v)) for v in b] for u in a]
    assert codes.exact_products(np.array(a), np.array(b)).tolist() == want
    assert (np.array(a, float) @ np.array(b, float).T).astype(np.int64).tolist() != want


def test_clusters_equal_plain_loops(odd_vectors):
    rows = _scaled(odd_vectors, 256)

    def order(row):
        return _last_none(None if row[0] is None else hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())

    centres = _lloyd([v for _, v, _ in rows], [v for _, v, _ in sorted(rows, key=order)[:40]], 5)
    got, centroids = clusters.cluster_vectors(odd_vectors)
    assert centroids.tolist() == centres
    assert sorted(repr((i, *_nearest(v, centres))) for i, v, _ in rows) == sorted(repr(tuple(r)) for r in got.collect())


def test_search_keeps_the_lowest_of_equal_centroids():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (300, 64))
    targets = np.concatenate([vectors[:20], vectors[:20], rng.integers(-9, 9, (20, 64))])
    found, distance = clusters.nearest_centroids(clusters.coefficients(vectors), clusters.coefficients(targets))
    want = ((vectors[:, None] - targets) ** 2).sum(2)
    assert (found == want.argmin(1)).all() and (distance == want.min(1)).all()
    assert (clusters.components(clusters.coefficients(vectors)) == vectors).all()


def test_no_rows_and_too_large_numbers(spark, no_vectors):
    assert codes.compress_vectors(no_vectors)[0].count() == 0
    assert clusters.cluster_vectors(no_vectors)[0].count() == 0
    huge = spark.createDataFrame([(1, [1e30] * 64, 1, "", 1)], SCHEMA)
    with pytest.raises(Exception, match="overflow"):
        codes.compress_vectors(huge)
    with pytest.raises(Exception, match="overflow"):
        clusters.cluster_vectors(huge)


def test_reports_of_stored_vectors(spark, odd):
    labels = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "label").distinct()
    coded = codes.vector_codes(spark, odd).join(labels, "vec_id").toPandas()
    assert (coded.groupby("label", dropna=False)["error"].transform("sum") == coded["label_error"]).all()
    assert coded["code"].str.fullmatch("(0[0-9a-f]){8}").all() and coded["codebooks_sha256"].nunique() == 1
    clustered = clusters.vector_clusters(spark, odd).toPandas()
    assert (clustered["inertia"] == clustered["distance"].sum()).all() and len(clustered) == len(coded)
    assert (clustered.groupby("cluster")["distance"].transform("sum") == clustered["cluster_inertia"]).all()
