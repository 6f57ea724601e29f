import pytest

from tallyframe.plans import weblog
from tests.oracle import same_rows

CASES = [
    ("access_log_parse", weblog.access_log_parse, weblog.ACCESS_LOG_PARSE_SQL),
    ("redelivered_line_dedup", weblog.redelivered_line_dedup, weblog.REDELIVERED_LINE_DEDUP_SQL),
    ("log_bad_lines", weblog.log_bad_lines, weblog.LOG_BAD_LINES_SQL),
    ("log_quality_by_file", weblog.log_quality_by_file, weblog.LOG_QUALITY_BY_FILE_SQL),
    ("daily_unique_visitors", weblog.daily_unique_visitors_report, weblog.DAILY_UNIQUE_VISITORS_SQL),
    ("daily_referrer_hits", weblog.daily_referrer_hits, weblog.DAILY_REFERRER_HITS_SQL),
    ("daily_page_hits", weblog.daily_page_hits, weblog.DAILY_PAGE_HITS_SQL),
    ("daily_site_summary", weblog.daily_site_summary, weblog.DAILY_SITE_SUMMARY_SQL),
    ("visitor_first_last_seen", weblog.visitor_first_last_seen, weblog.VISITOR_FIRST_LAST_SEEN_SQL),
    ("top_urls_by_visitors", weblog.top_urls_by_visitors, weblog.TOP_URLS_BY_VISITORS_SQL),
    ("top_referrers", weblog.top_referrers, weblog.TOP_REFERRERS_SQL),
    ("page_transitions", weblog.page_transitions, weblog.PAGE_TRANSITIONS_SQL),
    ("daily_dwell", weblog.daily_dwell_report, weblog.DAILY_DWELL_SQL),
    ("visitor_daily_dwell_totals", weblog.visitor_daily_dwell_totals, weblog.VISITOR_DAILY_DWELL_TOTALS_SQL),
    ("url_daily_dwell", weblog.url_daily_dwell, weblog.URL_DAILY_DWELL_SQL),
    ("url_transition_counts", weblog.url_transition_counts, weblog.URL_TRANSITION_COUNTS_SQL),
    ("next_page_top_successor", weblog.next_page_top_successor, weblog.NEXT_PAGE_TOP_SUCCESSOR_SQL),
    ("visitor_sessions", weblog.visitor_sessions, weblog.VISITOR_SESSIONS_SQL),
    ("late_log_lines", weblog.late_log_lines, weblog.LATE_LOG_LINES_SQL),
    ("delimited_write_roundtrip", weblog.delimited_write_roundtrip, weblog.DELIMITED_WRITE_ROUNDTRIP_SQL),
    ("daily_status_hits", weblog.daily_status_hits, weblog.DAILY_STATUS_HITS_SQL),
    ("hourly_page_hits", weblog.hourly_page_hits, weblog.HOURLY_PAGE_HITS_SQL),
    ("referrer_domain_hits", weblog.referrer_domain_hits, weblog.REFERRER_DOMAIN_HITS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, job, sql):
    for tables in (sf001, odd):
        same_rows(job(spark, tables), sql, tables)


def test_write_refuses_existing_folder(spark, sf001, tmp_path):
    from tallyframe.sinks.text import write_delimited

    report = weblog.daily_page_hits(spark, sf001)
    write_delimited(report, str(tmp_path / "out"))
    with pytest.raises(Exception):
        write_delimited(report, str(tmp_path / "out"))


def test_hits_ordered_layout(spark, sf001):
    df = weblog.visitor_hits_ordered(spark, sf001)
    rows = df.rdd.mapPartitionsWithIndex(
        lambda i, it: ((i, n, r.ip, r.ts, r.url, r.file, r.offset) for n, r in enumerate(it))
    ).collect()
    where = {}
    for part, _, ip, *_ in rows:
        where.setdefault(ip, set()).add(part)
    assert all(len(p) == 1 for p in where.values())
    by_part = {}
    for part, n, ip, ts, url, f, o in rows:
        by_part.setdefault(part, []).append((n, ip, ts, url.encode(), f, o))
    for items in by_part.values():
        items.sort()
        seen_ips = []
        for k, (_, ip, ts, url, f, o) in enumerate(items):
            if not seen_ips or seen_ips[-1] != ip:
                assert ip not in seen_ips
                seen_ips.append(ip)
            elif k:
                prev = items[k - 1]
                assert (prev[2], prev[3], prev[4], prev[5]) <= (ts, url, f, o)


def test_results_ignore_session_time_zone(spark, sf001):
    before = sorted(weblog.daily_dwell_report(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        after = sorted(weblog.daily_dwell_report(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_parsed_and_rejected_cover_each_line_once(spark, odd):
    from pyspark.sql import functions as F

    lines = weblog.access_lines(spark, odd)
    keys = lines.select("file", "offset").distinct()
    kept = weblog.access_log_parse(spark, odd).select("file", "offset")
    bad = weblog.log_bad_lines(spark, odd).select("file", "offset")
    both = kept.unionByName(bad)
    assert both.count() == keys.count() == both.distinct().count()
    assert kept.join(bad, ["file", "offset"]).count() == 0
    assert bad.where(F.col("file").isNull()).count() == 0
