"""Per-key scans over ranges of rows must give the same rows as one window per key."""

import datetime as dt
from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators import weblog as ops
from tallyframe.operators.sequence import KeyedSequence
from tallyframe.plans import weblog


@pytest.fixture(autouse=True)
def small_ranges(spark):
    """Keep all ranges apart, however few rows they have."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def hits(spark, sf001):
    """Stored hits, nine tenths of them by one client."""
    h = weblog.hits(spark, sf001).select("ip", "ts", "url")
    return h.withColumn("ip", F.when(F.crc32("url") % 10 > 0, F.lit("busy")).otherwise(F.col("ip"))).cache()


def test_transitions_equal_plain_window(hits):
    w = Window.partitionBy("ip").orderBy("ts", "url")
    plain = (
        hits.select("ip", "ts", "url", F.lead("ts").over(w).alias("next_ts"), F.lead("url").over(w).alias("next_url"))
        .where("next_ts IS NOT NULL")
    )
    assert sorted(ops.page_transitions(hits).collect()) == sorted(plain.collect())


def test_sessions_equal_plain_window(hits):
    w = Window.partitionBy("ip").orderBy("ts", "url")
    gap = F.unix_seconds(F.col("ts").cast("timestamp")) - F.unix_seconds(F.lag("ts").over(w).cast("timestamp"))
    marked = hits.withColumn("n", F.coalesce((gap > 1800).cast("int"), F.lit(1)))
    numbered = marked.withColumn("n", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    plain = numbered.groupBy("ip", "n").agg(F.min("ts"), F.max("ts"), F.count("*"), F.count_distinct("url")).drop("n")
    assert sorted(ops.visitor_sessions(hits).collect()) == sorted(plain.collect())


def test_a_busy_client_is_cut(hits):
    rows = KeyedSequence(hits, "ip", ["ts", "url"]).rows
    sizes = [r["count"] for r in rows.groupBy("ip", "_range").count().collect()]
    assert len(sizes) > 8 and max(sizes) < 0.3 * sum(sizes)


@contextmanager
def partitions(spark, number: int):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(number))
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_values_cross_ranges_without_any(spark):
    """A value is carried over whole ranges that have none, but never to another key."""
    rows = [("a", i, "first" if i == 0 else None) for i in range(60)] + [("b", i, None) for i in range(60)] + [(None, 1, None), (None, 2, "n")]
    with partitions(spark, 30):
        seq = KeyedSequence(spark.createDataFrame(rows, "k string, i int, v string"), "k", ["i"])
        got = seq.with_filled("v", "filled").with_neighbor(["i"], "next_").result().collect()
    assert len(got) == len(rows)
    for r in got:
        last = {"a": 59, "b": 59, None: 2}[r["k"]]
        assert r["filled"] == ("first" if r["k"] == "a" else "n" if r["k"] is None and r["i"] == 2 else None)
        assert r["next_i"] == (None if r["i"] == last else r["i"] + 1)


def test_edge_rows(spark):
    # Made-up hits: a tie in one second, a midnight crossing and a gap of exactly 30 minutes.
    t = dt.datetime
    rows = [
        ("a", t(2024, 8, 31, 23, 59, 0), "/a"),
        ("a", t(2024, 8, 31, 23, 59, 30), "/c"),
        ("a", t(2024, 8, 31, 23, 59, 30), "/b"),
        ("a", t(2024, 9, 1, 0, 29, 30), "/a?q=1"),
        ("a", t(2024, 9, 1, 1, 0, 0), "/d"),
        ("b", t(2024, 9, 1, 9, 0, 0), "/a"),
    ]
    h = spark.createDataFrame(rows, "ip string, ts timestamp_ntz, url string")
    pairs = ops.page_transitions(h)
    got = [(r.url, r.next_url) for r in pairs.orderBy("ts", "url").collect()]
    assert got == [("/a", "/b"), ("/b", "/c"), ("/c", "/a?q=1"), ("/a?q=1", "/d")]
    dwell = {(r.url, str(r.day)): r.dwell_ms for r in ops.daily_dwell(pairs).collect()}
    assert dwell == {
        ("/a", "2024-08-31"): 30000,
        ("/b", "2024-08-31"): 0,
        ("/c", "2024-08-31"): 1800000,
        ("/a?q=1", "2024-09-01"): 1830000,
    }
    sessions = sorted((r.ip, r.hits, r.pages) for r in ops.visitor_sessions(h).collect())
    assert sessions == [("a", 4, 4), ("a", 1, 1), ("b", 1, 1)] or sessions == [("a", 1, 1), ("a", 4, 4), ("b", 1, 1)]


def test_running_sum_equals_plain_window(hits):
    rows = hits.withColumn("n", F.length("url")).groupBy("ip", "ts").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("ip").orderBy("ts")
    got = KeyedSequence(rows, "ip", ["ts"]).with_running_sum("n", "so_far").result()
    assert sorted(got.collect()) == sorted(rows.withColumn("so_far", F.sum("n").over(w)).collect())
