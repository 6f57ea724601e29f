"""Physical plans and invariants: pruned scans, no Python in the hot paths, the intended joins,
and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import weblog as ops
from tallyframe.plans import tables, text, weblog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_reads_only_needed_columns_and_stays_in_jvm(spark, sf001):
    plan = _plan(weblog.daily_unique_visitors_report(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_number_scan_prunes_columns(spark, sf001):
    df = spark.read.parquet(f"{sf001}/lexicon.parquet").select("word")
    assert "ReadSchema: struct<word:string>" in _plan(df)


def test_lexicon_lookup_is_broadcast(spark, sf001):
    from tallyframe.operators import relational
    from tallyframe.operators import text as text_ops

    counts = text_ops.word_count(text.corpus(spark, sf001))
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    assert "BroadcastHashJoin" in _plan(relational.look_up(counts, lexicon, "word"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        assert "SortMergeJoin" in _plan(relational.look_up(counts, lexicon, "word"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filters_reach_the_aggregate_input(spark, sf001):
    # The key-length filter of the chained job is applied before the per-key shuffle.
    from tallyframe.operators import relational

    df = relational.chained_filter_sum(tables.amount_rows(spark, sf001), "key", "amount")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    agg_at = optimized.find("Aggregate")
    assert agg_at >= 0 and "length" in optimized[agg_at:]


def test_transitions_invariants(spark, sf001):
    hits = weblog.hits(spark, sf001).cache()
    pairs = ops.page_transitions(hits)
    n_hits, n_ips = hits.count(), hits.select("ip").distinct().count()
    assert pairs.count() == n_hits - n_ips
    dwell = ops.daily_dwell(pairs).groupBy("ip").agg(F.sum("dwell_ms").alias("total"))
    span = hits.groupBy("ip").agg(
        ((F.unix_micros(F.max("ts").cast("timestamp")) - F.unix_micros(F.min("ts").cast("timestamp"))) / 1000)
        .cast("bigint")
        .alias("span")
    )
    bad = dwell.join(span, "ip").where(F.col("total") != F.col("span")).count()
    assert bad == 0


def test_merged_count_is_sum_of_sources(spark, sf001):
    merged = {r.ch: r.n for r in text.merged_nondigit_char_count(spark, sf001).collect()}
    a = {r.ch: r.n for r in text.nondigit_char_count(spark, sf001).collect()}
    b_lines = text.source_lines(spark, sf001, "src_b")
    from tallyframe.operators import text as text_ops

    b = {r.ch: r.n for r in text_ops.char_count(b_lines, drop_digits=True).collect()}
    assert merged == {k: a.get(k, 0) + b.get(k, 0) for k in set(a) | set(b)}


@pytest.mark.parametrize("job", [weblog.daily_dwell_report, weblog.visitor_sessions, tables.person_ancestors])
def test_results_ignore_partition_count(spark, sf001, job):
    before = sorted(job(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_dwell_combines_before_its_last_shuffle(spark, sf001):
    # One shuffle brings each client's ranges together; the next one carries sums, not hits.
    dwell = ops.daily_dwell(ops.page_transitions(weblog.hits(spark, sf001)))
    shuffles = _plan(dwell).split("Exchange hashpartitioning(ip")
    assert len(shuffles) == 3 and "partial_sum" in shuffles[1], shuffles


def test_status_is_cut_only_where_asked_for(spark, sf001):
    assert "regexp_extract" not in _plan(weblog.daily_unique_visitors_report(spark, sf001))
    assert "regexp_extract" in _plan(weblog.daily_status_hits(spark, sf001))
