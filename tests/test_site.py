"""Site jobs against their SQL, on stored tables and on small made-up logs."""

import datetime as dt
import hashlib
import hmac
import os
import random
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import site as ops
from tallyframe.plans import site, tables, text, weblog
from tests.oracle import same_rows

CASES = [
    (site.merged_site_log, site.MERGED_SITE_LOG_SQL),
    (site.url_response_times, site.URL_RESPONSE_TIMES_SQL),
    (site.checkout_funnel, site.CHECKOUT_FUNNEL_SQL),
    (site.visitor_retention, site.VISITOR_RETENTION_SQL),
    (site.broken_links, site.BROKEN_LINKS_SQL),
    (site.session_landing_pages, site.SESSION_LANDING_PAGES_SQL),
    (site.client_agent_mix, site.CLIENT_AGENT_MIX_SQL),
    (site.peak_open_requests, site.PEAK_OPEN_REQUESTS_SQL),
    (site.checkout_sources, site.CHECKOUT_SOURCES_SQL),
    (tables.subject_rankings, tables.SUBJECT_RANKINGS_SQL),
    (tables.roster_check, tables.ROSTER_CHECK_SQL),
    (text.word_index, text.WORD_INDEX_SQL),
    (text.document_keywords, text.DOCUMENT_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        report = job(spark, folder)
        assert report.count() > 0
        same_rows(report, sql, folder)


def _line(second: int, url: str = "/a", host: str = "10.0.0.1") -> str:
    return f'{host} - - [01/Sep/2024:10:00:{second:02d} +0800] "GET {url} HTTP/1.1" 200 5 "-" "made-up agent" "-"'


def _files(folder) -> dict[str, list[str]]:
    """Lines per day folder, its files read by name."""
    found = defaultdict(list)
    for root, _, names in sorted(os.walk(folder)):
        for name in sorted(n for n in names if n.startswith("part-")):
            with open(os.path.join(root, name), encoding="utf-8", newline="\n") as f:
                found[os.path.basename(root)] += f.read().splitlines()
    return dict(found)


def test_raw_logs_become_one_log(spark, tmp_path):
    """Equal lines stay, a folder per day holds its lines in order, and a used folder is left alone."""
    raw = tmp_path / "in" / "access_log"
    raw.mkdir(parents=True)
    random.seed(4)
    lines = [_line(random.randrange(60), f"/p{i % 50}") for i in range(3000)]
    later = [line.replace("01/Sep", "02/Sep") for line in lines[:500]]
    (raw / "web1.log").write_text("\n".join(lines[:1500] + later) + "\r\ncut off\n")
    (raw / "web2.log").write_text("\n".join(lines[1500:] + lines[:1]))
    out = tmp_path / "out"
    merged = site.merged_site_log(spark, str(tmp_path / "in"), str(out))

    def in_order(some):
        return sorted(some, key=lambda s: (re.search(r"\[(.*?) ", s)[1], s.encode()))

    assert [r["line"] for r in merged.collect()] == in_order(lines + lines[:1]) + in_order(later)
    assert _files(out) == {"day=2024-09-01": in_order(lines + lines[:1]), "day=2024-09-02": in_order(later)}
    before = {p: p.stat().st_mtime_ns for p in out.rglob("*")}
    for job in (site.merged_site_log, weblog.daily_unique_visitors):
        with pytest.raises(FileExistsError):
            job(spark, str(tmp_path / "in"), str(out))
    assert {p: p.stat().st_mtime_ns for p in out.rglob("*")} == before


def test_raw_lines_have_their_byte_offsets(spark, tmp_path):
    """Also in files that several tasks read in parts."""
    from tallyframe.sources.lines import read_text_files

    random.seed(8)
    content = {f"f{i}.txt": [random.choice(["", "é" * random.randrange(90), "a\r", "same"]) for _ in range(900)] for i in range(3)}
    for name, lines in content.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8", newline="\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_text_files(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() > 6
        got = {(os.path.basename(r["file"]), r["offset"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {}
    for name, lines in content.items():
        offset = 0
        for n, line in enumerate(lines):
            if line or n < len(lines) - 1:
                want[name, offset] = line
            offset += len(line.encode()) + 1
    assert got == want


def test_percentiles_of_a_hot_url(spark):
    random.seed(6)
    ms = [random.choice([0, 3, 60_000, random.randrange(900)]) for _ in range(5000)]
    hits = spark.createDataFrame([("f", i, "/hot") for i in range(5001)] + [("f", 0, "/hot"), ("f", 9999, "/no-time")], "file string, offset long, url string")
    times = spark.createDataFrame([("f", i, m) for i, m in enumerate(ms)] + [("f", 0, ms[0]), ("f", 5000, None), ("gone", 1, 9)], "file string, offset long, ms long")
    ranked = sorted(ms)
    want = [ranked[-(-p * len(ms) // 100) - 1] for p in (50, 95, 99)]
    assert [tuple(r) for r in ops.url_response_times(hits, times).collect()] == [("/hot", 5000, *want, max(ms))]


def test_funnel_equals_a_scan_in_order(spark):
    """Random sessions, one with most hits, in ranges too small to hold it."""
    random.seed(11)
    steps = ["/products/x", "/cart", "/checkout?step=1", "/CART?x", "/cartoon", "/Products/", "/x?/cart"]
    start = dt.datetime(2024, 9, 1, 23, 0)
    rows = [("busy", start + dt.timedelta(seconds=random.randrange(1500)), random.choice(steps[1:5])) for _ in range(800)]
    rows += [(f"v{v}", start + dt.timedelta(seconds=random.randrange(9)), random.choice(steps)) for v in range(300) for _ in range(random.randrange(1, 6))]
    reached = defaultdict(int)
    for ip, _, url in sorted(set(rows), key=lambda r: (r[0], r[1], r[2].encode())):
        path = url.split("?")[0].lower()
        done = reached[ip]
        reached[ip] = max(done, 1) if path.startswith("/products/") else done + (path == ["", "/cart", "/checkout", ""][done])
    want = tuple(sum(n >= k for n in reached.values()) for k in range(4))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ops.checkout_funnel(spark.createDataFrame(rows, "ip string, ts timestamp_ntz, url string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [tuple(r) for r in got] == [(start.date(), *want)]
    assert want[0] > want[1] > want[2] > want[3] > 0


def test_a_link_is_broken_if_its_latest_hits_all_fail(spark):
    def hit(second: int, url: str, status: int, page: str) -> tuple:
        line = f'h - - [x] "GET {url}" {status} 0 "{page}" "made-up agent"\r'
        return url, dt.datetime(2024, 9, 1, 0, 0, second), line

    rows = [hit(1, "/gone", 200, "/p"), hit(2, "/gone", 404, "/p"), hit(2, "/gone", 404, "-"), hit(3, "/gone", 404, "/p")]
    rows += [hit(4, "/tie", 404, "/p"), hit(4, "/tie", 200, "/q"), hit(4, "/back", 404, "/p"), hit(5, "/back", 304, "/p")]
    got = ops.broken_links(spark.createDataFrame(rows, "url string, ts timestamp_ntz, line string")).collect()
    assert [tuple(r) for r in got] == [("/gone", "/p", 2, dt.datetime(2024, 9, 1, 0, 0, 3))]


def _term(url: str) -> str | None:
    """The search term of a URL, by the standard library's decoding."""
    found = [p[2:] for p in url.partition("?")[2].split("&") if p.startswith("q=")]
    try:
        return unquote_to_bytes(found[0].replace("+", " ")).decode().lower().strip(" ") if found else None
    except UnicodeDecodeError:
        return None


def test_search_terms(spark, sf001, odd):
    made_up = ["/s?q=Caf%C3%A9", "/s?a=1&q=caf%c3%a9+", "/?q=café&q=no", "/s?q=100%", "/s?q=%zz%2", "/s?q=%C3", "/s?q=%FF%20", "/s?q=+", "/s?xq=1", "/q=1", "/s?q=a?q=b%2B+c%", "/s?q=%EF%BF%BD"]
    hits = spark.createDataFrame([(f"v{i % 2}", url) for i, url in enumerate(made_up * 3)], "ip string, url string")
    for found, rows in [(ops.site_search_terms(hits), hits)] + [(site.site_search_terms(spark, d), weblog.hits(spark, d)) for d in (sf001, odd)]:
        want = defaultdict(list)
        for r in rows.select("ip", "url").collect():
            if _term(r["url"]):
                want[_term(r["url"])].append(r["ip"])
        assert want and {r["term"]: (r["searches"], r["visitors"]) for r in found.collect()} == {t: (len(v), len(set(v))) for t, v in want.items()}


def test_strict_reading_names_the_bad_line(spark, odd, tmp_path):
    for job in (tables.numbers_sorted, tables.score_list_and_total, tables.roster_check):
        out = tmp_path / job.__name__
        with pytest.raises(Exception, match=r"bad line in \S+ at offset \d+"):
            job(spark, odd, out=str(out), strict=True)
        assert not out.exists()


def _written_rest(line: str) -> str:
    """The line behind its address, without user name and forwarded addresses, by plain splitting."""
    quoted = line.removesuffix("\r").split('"')
    if len(quoted) > 7:
        quoted[7] = "-"
    _, ident, _, rest = '"'.join(quoted).split(" ", 3)
    return f"{ident} - {rest}"


def test_shared_log_hides_addresses_only(spark, odd, tmp_path):
    """The same secret gives the same visitors, another one others, and no address is left."""
    lines = {(r["file"], r["offset"]): r["line"] for r in weblog.access_lines(spark, odd).collect()}
    hits = {(r["file"], r["offset"]): r["ip"] for r in weblog.hits(spark, odd).collect()}
    rows = site.shared_site_log(spark, odd, "made-up secret", str(tmp_path / "out")).collect()
    assert len(rows) == len(hits) > 0
    for r in rows:
        place = (r["file"], r["offset"])
        assert r["visitor"] == hmac.new(b"made-up secret", hits[place].encode(), hashlib.sha256).hexdigest()
        assert r["rest"] == _written_rest(lines[place])
    written = [line for part in _files(tmp_path / "out").values() for line in part]
    assert sorted(written) == sorted(f"{r['visitor']} {r['rest']}" for r in rows)
    others = {r["visitor"] for r in site.shared_site_log(spark, odd).collect()}
    assert len(others) == len({r["visitor"] for r in rows}) and not others & {r["visitor"] for r in rows}


def test_open_requests_touch_and_cross_midnight(spark):
    """Made-up requests: one ends as another starts, and one is open over midnight."""
    day = dt.datetime(2024, 9, 1)
    ends = [(day + dt.timedelta(seconds=s), ms) for s, ms in [(10, 4000), (12, 2000), (15, 3000), (86400 + 5, 10_000), (86400 + 1, 0), (90, -5)]]
    hits = spark.createDataFrame([("h/log", i, ts) for i, (ts, _) in enumerate(ends)], "file string, offset long, ts timestamp_ntz")
    times = spark.createDataFrame([("h/log", i, ms) for i, (_, ms) in enumerate(ends)], "file string, offset long, ms long")
    got = sorted(tuple(r) for r in ops.peak_open_requests(hits.union(hits), times).collect())
    assert got == [
        ("h", day.date(), 2, day + dt.timedelta(seconds=10)),
        ("h", day.date() + dt.timedelta(days=1), 2, day + dt.timedelta(seconds=86401)),
    ]
