"""Behaviour jobs: forecasts against a brute-force fit, flags and clusters on known clients."""

import datetime as dt

import numpy as np

from tallyframe.operators import behavior
from tallyframe.plans import behavior as jobs
from tallyframe.plans import weblog
from tests.oracle import duckdb_rows


def test_forecast_matches_brute_force(spark, sf001):
    got = {r.url: (r.day, r.forecast_hits, r.recent_mean_hits) for r in jobs.url_hits_forecast(spark, sf001).collect()}
    rows = duckdb_rows(weblog.DAILY_PAGE_HITS_SQL, sf001)[1]
    last = max(r[0] for r in rows)
    days = [last - dt.timedelta(days=6 - i) for i in range(7)]
    series = {}
    for day, url, hits in rows:
        series.setdefault(url, {})[day] = hits
    expected = {}
    for url, by_day in series.items():
        y = np.array([by_day.get(d, 0) for d in days], dtype=float)
        slope, intercept = np.polyfit(np.arange(7.0), y, 1)
        expected[url] = (last + dt.timedelta(days=1), max(0.0, intercept + slope * 7), y.mean())
    assert set(got) == set(expected)
    for url, (day, f, m) in expected.items():
        assert got[url][0] == day
        assert abs(got[url][1] - f) < 1e-6 * max(1.0, f)
        assert abs(got[url][2] - m) < 1e-9 * max(1.0, m)


def test_monitoring_probe_is_flagged(spark, sf001):
    flags = {r.ip: r for r in jobs.bot_client_detection(spark, sf001).collect()}
    probe = flags["203.0.113.7"]
    assert probe.is_bot and probe.high_volume and probe.round_the_clock
    shares = sum(r.is_bot for r in flags.values()) / len(flags)
    assert shares < 0.2


def test_regular_crawler_flagged(spark):
    # Made-up clients: a crawler hitting a page every 60 s around the clock, and a person.
    t0 = dt.datetime(2024, 9, 1)
    rows = []
    for i in range(24 * 60):
        rows.append(("crawler", t0 + dt.timedelta(seconds=60 * i), f"/p/{i}", "-", "FetchBot/0.9", dt.date(2024, 9, 1)))
    for i, s in enumerate([0, 5, 7, 400, 402, 403, 2000, 2010]):
        url = "/static/a.css" if i % 2 else "/home"
        rows.append(("person", t0 + dt.timedelta(hours=10, seconds=s), url, "http://www.shop.example/", "Mozilla/5.0", dt.date(2024, 9, 1)))
    hits = spark.createDataFrame(rows, "ip string, ts timestamp_ntz, url string, referrer string, agent string, day date")
    from tallyframe.operators import weblog as ops

    prof = behavior.client_profiles(hits, ops.page_transitions(hits.select("ip", "ts", "url")))
    got = {r.ip: r for r in behavior.flag_automated(prof, min_hits=5).collect()}
    assert got["crawler"].is_bot and got["crawler"].regular_timing and got["crawler"].round_the_clock
    assert not got["person"].is_bot


def test_clusters_cover_every_client_once(spark, sf001):
    out = jobs.visitor_behavior_clusters(spark, sf001)
    rows = out.collect()
    ips = [r.ip for r in rows]
    assert len(ips) == len(set(ips))
    n_ips = duckdb_rows(f"SELECT count(DISTINCT ip) FROM ({weblog.ACCESS_LOG_PARSE_SQL})", sf001)[1][0][0]
    assert len(ips) == n_ips
    clusters = {r.cluster for r in rows}
    assert clusters <= {0, 1, 2, 3} and len(clusters) >= 2
    probe = [r.cluster for r in rows if r.ip == "203.0.113.7"][0]
    assert sum(r.cluster == probe for r in rows) < len(rows) / 2
