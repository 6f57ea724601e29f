import os

import numpy as np
import pytest
import pandas as pd

from tallyframe.operators import graph
from tallyframe.plans import clickgraph, weblog
from tests.oracle import duckdb_rows, same_rows


def test_components_match_sql(spark, sf001):
    same_rows(clickgraph.site_link_components(spark, sf001), clickgraph.SITE_LINK_COMPONENTS_SQL, sf001)


def test_components_small_graph(spark):
    # Made-up edges: a chain, a separate pair, and a node with only a self-loop.
    edges = spark.createDataFrame(
        [("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("s", "s"), ("e", "d")], "src string, dst string"
    )
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "s": "s"}


def _dense_pagerank(edges: pd.DataFrame, damping: float = 0.85) -> dict:
    nodes = sorted(set(edges.url) | set(edges.next_url))
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges.itertuples(index=False):
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has] / out[has]) @ w[has]
        new = (1 - damping) / n + damping * (flow + r[~has].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pagerank_matches_dense_solution(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    cols, rows = duckdb_rows(weblog.URL_TRANSITION_COUNTS_SQL, tables)
    edges = pd.DataFrame(rows, columns=cols)
    want = _dense_pagerank(edges)
    got = {r.url: r.rank for r in clickgraph.url_pagerank(spark, tables).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    worst = max(abs(got[u] - want[u]) / want[u] for u in want)
    assert worst < 1e-4


def test_pagerank_with_split_heavy_sources(spark, sf001):
    edges = clickgraph.ops.url_transition_counts(weblog.pairs(spark, sf001))
    plain = {r.node: r.rank for r in graph.pagerank(edges, src="url", dst="next_url", weight="n").collect()}
    split = {r.node: r.rank for r in graph.pagerank(edges, src="url", dst="next_url", weight="n", hot_out_edges=20, max_hot_nodes=5).collect()}
    assert set(plain) == set(split)
    assert max(abs(plain[u] - split[u]) / plain[u] for u in plain) < 1e-4
