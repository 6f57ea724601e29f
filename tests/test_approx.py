"""The approximate reports must meet their stated error bounds against exact answers."""

import math

from tallyframe.plans import approx, text, weblog
from tests.oracle import duckdb_rows


def test_approx_uv_within_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows(weblog.DAILY_UNIQUE_VISITORS_SQL, sf001)[1]}
    got = {(r.day, r.url): r.uv for r in approx.approx_daily_unique_visitors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, true in exact.items():
        est = got[k]
        assert est >= 1
        if true <= 10:
            assert est == true, (k, est, true)
        assert abs(est - true) <= 0.1 * true


def _heavy_check(got: dict, exact: dict, must: float, may: float, err: float):
    total = sum(exact.values())
    for item, c in exact.items():
        if c > must * total:
            assert item in got, item
    for item, est in got.items():
        assert exact[item] > may * total, item
        assert abs(est - exact[item]) <= err * total


def test_approx_top_urls_bounds(spark, sf001):
    rows = duckdb_rows(f"SELECT url, count(*) FROM ({weblog.ACCESS_LOG_PARSE_SQL}) GROUP BY url", sf001)[1]
    got = {r.url: r.hits for r in approx.approx_top_urls(spark, sf001).collect()}
    _heavy_check(got, dict(rows), 0.01, 0.009, 0.001)


def test_approx_top_words_bounds(spark, sf001):
    rows = duckdb_rows(text.WORD_COUNT_SQL, sf001)[1]
    got = {r.word: r.n for r in approx.approx_top_words(spark, sf001).collect()}
    _heavy_check(got, dict(rows), 0.005, 0.004, 0.001)
    assert got


def test_heavy_hitters_with_few_counters(spark):
    from tallyframe.operators.sketches import heavy_hitters

    # Made-up stream: one item at 30%, one at 10%, the rest spread thin.
    items = ["hot"] * 3000 + ["warm"] * 1000 + [f"cold{i % 600}" for i in range(6000)]
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(7)
    got = {r.w: r.n for r in heavy_hitters(df, "w", 0.05, 128).collect()}
    assert set(got) == {"hot", "warm"}
    assert 3000 <= got["hot"] <= 3000 + 3.5 / 128 * 10000 and 1000 <= got["warm"] <= 1000 + 3.5 / 128 * 10000
    assert heavy_hitters(df.where("w IS NULL"), "w", 0.05).count() == 0


def test_approx_distinct_words_bounds(spark, sf001):
    sql = f"""
    SELECT CASE WHEN file LIKE '%src_a/%' THEN 'src_a' ELSE 'src_b' END AS source, count(DISTINCT word)
    FROM ({text.WORD_TOKENS_SQL}) GROUP BY 1
    """
    exact = dict(duckdb_rows(sql, sf001)[1])
    got = {r.source: r.words for r in approx.approx_distinct_words(spark, sf001).collect()}
    assert set(got) == set(exact)
    for s in exact:
        assert abs(got[s] - exact[s]) <= 0.05 * exact[s]


def test_approx_dwell_quantiles_bounds(spark, sf001):
    sql = f"SELECT url, list(date_diff('millisecond', ts, next_ts) ORDER BY 1) FROM {weblog.PAIRS_SQL} GROUP BY url"
    exact = {u: sorted(v) for u, v in duckdb_rows(sql, sf001)[1]}
    got = approx.approx_dwell_quantiles(spark, sf001).collect()
    assert {r.url for r in got} == set(exact)
    for r in got:
        gaps = exact[r.url]
        n = len(gaps)
        assert r.pairs == n
        slack = math.ceil(0.01 * n)
        for value, p in ((r.p50_ms, 0.5), (r.p90_ms, 0.9)):
            assert value in gaps
            lo = gaps.index(value) + 1
            hi = n - gaps[::-1].index(value)
            target = p * n
            assert lo - slack <= target <= hi + slack, (r.url, value, p, lo, hi, n)
