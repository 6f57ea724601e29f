"""Small inputs with results worked out by hand; all lines are made up."""

import datetime

from tallyframe.operators.behavior import client_profiles, flag_automated, forecast_next_day
from tallyframe.operators.weblog import daily_status_hits, page_transitions
from tallyframe.sinks.text import initial_bucket
from tallyframe.sources.access_log import parse_access_log

LINE = '{ip} - - [01/Sep/2024:10:00:00 +0800] "GET /{url} HTTP/1.1" {status} 5 "-" "x" "-"'


def _lines(spark, *lines):
    return spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, offset long, line string")


def test_only_ascii_letters_have_a_bucket(spark):
    words = spark.createDataFrame([("\u212aelvin",), ("Kelvin",), ("k",), ("é",), ("1",), ("",)], "word string")
    assert [r[0] for r in words.select(initial_bucket("word")).collect()] == ["other", "k", "k", "other", "other", "other"]


def test_status_follows_the_quoted_request(spark):
    lines = _lines(
        spark, LINE.format(ip="a", url="x", status=404), LINE.format(ip="a", url="x y z", status=200), LINE.format(ip="a", url="x", status="-")
    )
    rows = daily_status_hits(parse_access_log(lines, keep=("status",))).collect()
    assert {(r["status"], r["hits"]) for r in rows} == {("404", 1), ("200", 1), (None, 1)}


def test_a_burst_within_one_second_is_regular(spark):
    hits = parse_access_log(_lines(spark, *[LINE.format(ip="a", url=i, status=200) for i in range(200)]))
    hits = hits.selectExpr("*", "'x' AS agent")
    row = flag_automated(client_profiles(hits, page_transitions(hits))).first()
    assert row["regular_timing"] and row["no_browsing"] and row["is_bot"] and row["score"] >= 2


def test_every_key_has_a_forecast(spark):
    day = datetime.date(2024, 9, 1)
    rows = [("old", day, 5), *(("steady", day + datetime.timedelta(days=i), 3) for i in range(30))]
    got = forecast_next_day(spark.createDataFrame(rows, "url string, day date, hits long"), "url", "day", "hits").collect()
    assert {r["url"]: round(r["forecast"], 9) for r in got} == {"old": 0.0, "steady": 3.0}
