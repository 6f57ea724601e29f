"""Small worked examples with hand-checked answers, run through the real parsers and jobs."""

import datetime as dt

from tallyframe.operators import graph, relational
from tallyframe.operators import weblog as ops
from tallyframe.sources.access_log import bad_access_lines, parse_access_log
from tallyframe.sources.delimited import read_delimited

# Made-up access lines: a same-second tie, midnight, September spellings, mixed offsets, a
# query string, a 7-field line with a pipe in its URL, an impossible date and a short line.
LOG_EDGE = [
    '192.0.2.1 - - [31/Aug/2024:23:59:00 +0800] "GET /a HTTP/1.1" 200 10 "-" "ua/1 (x)" "-"',
    '192.0.2.1 - - [31/Aug/2024:23:59:30 +0800] "GET /c HTTP/1.1" 200 10 "http://example.com/a" "ua/1 (x)" "-"',
    '192.0.2.1 - - [31/Aug/2024:23:59:30 +0800] "GET /b HTTP/1.1" 404 0 "http://example.com/a" "ua/1 (x)" "-"',
    '192.0.2.1 - - [01/Sep/2024:00:00:10 +0800] "GET /a?q=1 HTTP/1.1" 200 10 "-" "ua/1 (x)" "-"',
    '192.0.2.2 - bob [31/Aug/2024:10:00:05 +0800] "POST /a HTTP/1.1" 302 0 "http://example.com/a" "ua/2" "-"',
    '192.0.2.2 - - [31/Aug/2024:10:00:00 -0500] "GET /a HTTP/1.1" 200 10 "-" "ua/2" "-"',
    '192.0.2.3 - - [01/SEPT/2024:08:00:00 +0800] "GET /x|y',
    '192.0.2.3 - - [01/Sep/2024:09:00:00 +0800] "GET /a HTTP/1.1" 200 10 "-" "ua/3" "-"',
    '192.0.2.4 - - [32/Aug/2024:08:00:00 +0800] "GET /a HTTP/1.1" 200 10 "-" "ua/4" "-"',
    "too short",
]


def _log(spark):
    rows = [("host/access.log-20240901", i * 100, line) for i, line in enumerate(LOG_EDGE)]
    rows.append(rows[1])  # a redelivered copy of one line
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


def test_log_edge_reports(spark):
    hits = parse_access_log(_log(spark))
    assert hits.count() == 8
    assert hits.where("referrer IS NULL").select("url").first().url == "/x|y"
    d = dt.date
    uv = {(r.day, r.url): r.uv for r in ops.daily_unique_visitors(hits).collect()}
    assert uv == {
        (d(2024, 8, 31), "/a"): 2, (d(2024, 8, 31), "/b"): 1, (d(2024, 8, 31), "/c"): 1,
        (d(2024, 9, 1), "/a"): 1, (d(2024, 9, 1), "/a?q=1"): 1, (d(2024, 9, 1), "/x|y"): 1,
    }
    refs = {(r.day, r.url, r.referrer): r.hits for r in ops.daily_referrer_hits(hits).collect()}
    assert refs == {
        (d(2024, 8, 31), "/a", "-"): 2, (d(2024, 8, 31), "/a", "http://example.com/a"): 1,
        (d(2024, 8, 31), "/b", "http://example.com/a"): 1, (d(2024, 8, 31), "/c", "http://example.com/a"): 1,
        (d(2024, 9, 1), "/a", "-"): 1, (d(2024, 9, 1), "/a?q=1", "-"): 1,
    }
    pairs = ops.page_transitions(hits)
    assert pairs.count() == 5
    dwell = {(r.ip, r.url, r.day): r.dwell_ms for r in ops.daily_dwell(pairs).collect()}
    assert dwell == {
        ("192.0.2.1", "/a", d(2024, 8, 31)): 30000, ("192.0.2.1", "/b", d(2024, 8, 31)): 0,
        ("192.0.2.1", "/c", d(2024, 8, 31)): 40000, ("192.0.2.2", "/a", d(2024, 8, 31)): 5000,
        ("192.0.2.3", "/x|y", d(2024, 9, 1)): 3600000,
    }
    bad = {r.line: r.reason for r in bad_access_lines(_log(spark)).collect()}
    assert bad == {LOG_EDGE[8]: "timestamp", "too short": "fields"}


def test_people_example(spark):
    # Made-up people with ASCII commas; parent 4 does not exist.
    rows = [("p", i, line) for i, line in enumerate(["1,zhang,2", "2,wang,3", "3,li,4", "5,a_lee,1", "6,kim,5"])]
    persons, _ = read_delimited(spark.createDataFrame(rows, "file string, offset bigint, line string"), ["id", "name", "parent_id"], min_fields=2)
    pairs = {(r.child_name, r.parent_name) for r in graph.parent_pairs(persons).collect()}
    assert pairs == {("zhang", "wang"), ("wang", "li"), ("a_lee", "zhang"), ("kim", "a_lee")}
    anc = {(r.id, r.ancestor_id): r.depth for r in graph.ancestors(persons).collect()}
    assert anc[("6", "3")] == 4 and ("3", "4") not in anc


def test_students_teachers_example(spark):
    s = spark.createDataFrame(
        [("1", "zhang", "2"), ("2", "wang", "3"), ("3", "li", "2"), ("4", "he", "02")], "student_id string, student_name string, teacher_id string"
    )
    t = spark.createDataFrame([("2", "zhao"), ("3", "liu"), ("2", "sun"), ("9", "wu")], "teacher_id string, teacher_name string")
    out = relational.join_tables(s, t, "teacher_id", "teacher_id", [s["student_name"], t["teacher_name"]])
    assert sorted(tuple(r) for r in out.collect()) == sorted(
        [("zhang", "zhao"), ("zhang", "sun"), ("li", "zhao"), ("li", "sun"), ("wang", "liu")]
    )
