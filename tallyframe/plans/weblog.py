"""Access-log jobs: parse, quarantine, daily reports, visitor paths, dwell and sessions.

Every job reads the ``access_log`` line table of a folder of tables. The ``*_SQL`` constants
state the same results in SQL over that table, for checking the jobs in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import weblog as ops
from tallyframe.plans.sql_common import fields_sql, hits_sql, strip_cr_sql
from tallyframe.plans.output import written_report
from tallyframe.session import fresh_path
from tallyframe.sinks.text import write_delimited
from tallyframe.sources.access_log import STATUS_PATTERN, bad_access_lines, classify_access_lines, parse_access_log
from tallyframe.sources.lines import distinct_lines, read_line_table


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "access_log")


def hits(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    return parse_access_log(access_lines(spark, tables_dir), dedup=dedup)


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hits: client, wall-clock time, day, URL and referrer, one row per kept line."""
    return hits(spark, tables_dir)


ACCESS_LOG_PARSE_SQL = f"SELECT * FROM {hits_sql()}"


def log_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with the reason: ``fields`` (under 7 fields) or ``timestamp``."""
    return bad_access_lines(access_lines(spark, tables_dir))


def redelivered_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each physical line once: redelivered copies of a ``(file, offset)`` removed."""
    return distinct_lines(access_lines(spark, tables_dir))


REDELIVERED_LINE_DEDUP_SQL = 'SELECT DISTINCT file, "offset", line FROM access_log'


def daily_unique_visitors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per day and URL. Duplicate lines cannot change a distinct count,
    so this report skips the de-duplication shuffle."""
    return ops.daily_unique_visitors(hits(spark, tables_dir, dedup=False))


def daily_unique_visitors(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: raw lines in, ``(day, url, uv)`` out, written as tab-separated text."""
    return written_report(daily_unique_visitors_report(spark, tables_dir), spark, "daily_unique_visitors", out)


DAILY_UNIQUE_VISITORS_SQL = (
    f"SELECT day, url, count(DISTINCT ip) AS uv FROM {hits_sql()} GROUP BY day, url"
)


def daily_referrer_hits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: ``(day, url, referrer, hits)`` written as tab-separated text."""
    return written_report(ops.daily_referrer_hits(hits(spark, tables_dir)), spark, "daily_referrer_hits", out)


DAILY_REFERRER_HITS_SQL = f"""
SELECT day, url, referrer, count(*) AS hits FROM {hits_sql()}
WHERE referrer IS NOT NULL GROUP BY day, url, referrer
"""


def daily_page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day and URL."""
    return ops.daily_page_hits(hits(spark, tables_dir))


DAILY_PAGE_HITS_SQL = f"SELECT day, url, count(*) AS hits FROM {hits_sql()} GROUP BY day, url"


def daily_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: hits, distinct clients and distinct URLs."""
    return ops.daily_site_summary(hits(spark, tables_dir))


DAILY_SITE_SUMMARY_SQL = f"""
SELECT day, count(*) AS hits, count(DISTINCT ip) AS visitors, count(DISTINCT url) AS urls
FROM {hits_sql()} GROUP BY day
"""


def visitor_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: first and last hit, hits and active days."""
    return ops.visitor_first_last_seen(hits(spark, tables_dir))


VISITOR_FIRST_LAST_SEEN_SQL = f"""
SELECT ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits, count(DISTINCT day) AS days
FROM {hits_sql()} GROUP BY ip
"""


def top_urls_by_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three URLs with the most distinct clients, in rank order."""
    return ops.top_urls_by_visitors(hits(spark, tables_dir, dedup=False), k=3)


TOP_URLS_BY_VISITORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY visitors DESC, url) AS INTEGER) AS rank, url, visitors
FROM (SELECT url, count(DISTINCT ip) AS visitors FROM {hits_sql()} GROUP BY url)
ORDER BY visitors DESC, url LIMIT 3
"""


def top_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three referrers with the most hits, in rank order."""
    return ops.top_referrers(hits(spark, tables_dir), k=3)


TOP_REFERRERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, referrer) AS INTEGER) AS rank, referrer, hits
FROM (SELECT referrer, count(*) AS hits FROM {hits_sql()} WHERE referrer IS NOT NULL GROUP BY referrer)
ORDER BY hits DESC, referrer LIMIT 3
"""

# The pairs of consecutive hits of a client, in (ts, url) order; shared by the path reports.
PAIRS_SQL = f"""
(SELECT ip, ts, url, next_ts, next_url FROM (
    SELECT ip, ts, url,
           lead(ts) OVER w AS next_ts, lead(url) OVER w AS next_url
    FROM {hits_sql()} WINDOW w AS (PARTITION BY ip ORDER BY ts, url)
) WHERE next_ts IS NOT NULL)
"""

DWELL_SQL = f"""
(SELECT ip, url, CAST(ts AS DATE) AS day,
        CAST(sum(date_diff('millisecond', ts, next_ts)) AS BIGINT) AS dwell_ms
 FROM {PAIRS_SQL} GROUP BY ip, url, CAST(ts AS DATE))
"""


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.page_transitions(hits(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hit with the same client's next hit in ``(ts, url)`` order."""
    return pairs(spark, tables_dir)


PAGE_TRANSITIONS_SQL = f"SELECT * FROM {PAIRS_SQL}"


def daily_dwell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_dwell(pairs(spark, tables_dir))


def daily_dwell(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: ``(ip, url, day, dwell_ms)`` written as tab-separated text."""
    return written_report(daily_dwell_report(spark, tables_dir), spark, "daily_dwell", out)


DAILY_DWELL_SQL = f"SELECT * FROM {DWELL_SQL}"


def visitor_daily_dwell_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A client's dwell per day over all URLs."""
    return ops.visitor_daily_dwell_totals(daily_dwell_report(spark, tables_dir))


VISITOR_DAILY_DWELL_TOTALS_SQL = f"""
SELECT ip, day, CAST(sum(dwell_ms) AS BIGINT) AS dwell_ms FROM {DWELL_SQL} GROUP BY ip, day
"""


def url_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell per URL and day over all clients, with the number of clients."""
    return ops.url_daily_dwell(daily_dwell_report(spark, tables_dir))


URL_DAILY_DWELL_SQL = f"""
SELECT url, day, CAST(sum(dwell_ms) AS BIGINT) AS dwell_ms, count(DISTINCT ip) AS visitors
FROM {DWELL_SQL} GROUP BY url, day
"""


def url_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click graph: how often clients go from one URL to another."""
    return ops.url_transition_counts(pairs(spark, tables_dir))


TRANSITIONS_SQL = f"(SELECT url, next_url, count(*) AS n FROM {PAIRS_SQL} GROUP BY url, next_url)"
URL_TRANSITION_COUNTS_SQL = f"SELECT * FROM {TRANSITIONS_SQL}"


def next_page_top_successor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL's most frequent next page and its share of the URL's transitions."""
    return ops.next_page_top_successor(ops.url_transition_counts(pairs(spark, tables_dir)))


NEXT_PAGE_TOP_SUCCESSOR_SQL = f"""
SELECT url, next_url, n, CAST(n AS DOUBLE) / total AS share FROM (
    SELECT url, next_url, n, sum(n) OVER (PARTITION BY url) AS total,
           row_number() OVER (PARTITION BY url ORDER BY n DESC, next_url) AS r
    FROM {TRANSITIONS_SQL}
) WHERE r = 1
"""


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per client, split by more than 30 minutes without a hit."""
    return ops.visitor_sessions(hits(spark, tables_dir))


VISITOR_SESSIONS_SQL = f"""
WITH h AS (SELECT ip, ts, url FROM {hits_sql()}),
g AS (SELECT ip, ts, url,
             CASE WHEN lag(ts) OVER w IS NULL OR date_diff('second', lag(ts) OVER w, ts) > 1800
                  THEN 1 ELSE 0 END AS starts
      FROM h WINDOW w AS (PARTITION BY ip ORDER BY ts, url)),
s AS (SELECT ip, ts, url, sum(starts) OVER (PARTITION BY ip ORDER BY ts, url
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits,
       count(DISTINCT url) AS pages
FROM s GROUP BY ip, sid
"""


def visitor_hits_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with each client's rows together in one partition, in time order."""
    return ops.visitor_hits_ordered(hits(spark, tables_dir))


VISITOR_HITS_ORDERED_SQL = ACCESS_LOG_PARSE_SQL


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits stamped on an earlier day than the daily file they were written to."""
    return ops.late_log_lines(hits(spark, tables_dir))


LATE_LOG_LINES_SQL = f"""
SELECT file, "offset", day, file_day, CAST(date_diff('day', day, file_day) AS INTEGER) AS lag_days
FROM (SELECT file, "offset", day, CAST(strptime(right(file, 8), '%Y%m%d') AS DATE) AS file_day
      FROM {hits_sql()})
WHERE day < file_day
"""


def log_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, distinct lines, redelivered rows, parsed hits and rejects by reason."""
    return ops.log_quality_by_file(classify_access_lines(access_lines(spark, tables_dir)))


LOG_BAD_LINES_SQL = f"""
WITH d AS (SELECT DISTINCT file, "offset", line FROM access_log)
SELECT d.file, d."offset", d.line,
       CASE WHEN len({fields_sql(strip_cr_sql('d.line'), ' ')}) < 7 THEN 'fields' ELSE 'timestamp' END AS reason
FROM d ANTI JOIN {hits_sql()} h ON d.file = h.file AND d."offset" = h."offset"
"""

LOG_QUALITY_BY_FILE_SQL = f"""
WITH r AS (SELECT file, count(*) AS rows, count(DISTINCT "offset") AS lines FROM access_log GROUP BY file),
h AS (SELECT file, count(*) AS parsed FROM {hits_sql()} GROUP BY file),
b AS (SELECT file, count(*) FILTER (WHERE reason = 'fields') AS short,
             count(*) FILTER (WHERE reason = 'timestamp') AS bad_time
      FROM ({LOG_BAD_LINES_SQL}) GROUP BY file)
SELECT r.file, r.rows, r.lines, r.rows - r.lines AS redelivered, coalesce(h.parsed, 0) AS parsed,
       coalesce(b.short, 0) AS short, coalesce(b.bad_time, 0) AS bad_time
FROM r LEFT JOIN h USING (file) LEFT JOIN b USING (file)
"""


def delimited_write_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily unique-visitor report as tab-separated text and read the lines back.

    The folder must not exist yet; lines are split on LF only, so a CR inside a URL stays.
    """
    path = fresh_path(spark, "daily_unique_visitors_text")
    write_delimited(daily_unique_visitors_report(spark, tables_dir), path)
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


DELIMITED_WRITE_ROUNDTRIP_SQL = f"""
SELECT strftime(day, '%Y-%m-%d') || chr(9) || coalesce(url, '') || chr(9) || CAST(uv AS VARCHAR) AS line
FROM ({DAILY_UNIQUE_VISITORS_SQL})
"""


def daily_status_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day and HTTP status: error and redirect rates next to traffic."""
    return ops.daily_status_hits(parse_access_log(access_lines(spark, tables_dir), keep=("status",)))


DAILY_STATUS_HITS_SQL = f"""
SELECT day, status, count(*) AS hits FROM (
    SELECT h.day, status FROM {hits_sql()} h
    JOIN (SELECT DISTINCT file, "offset", nullif(regexp_extract(line, '{STATUS_PATTERN}', 1), '') AS status FROM access_log) l
      ON h.file = l.file AND h."offset" = l."offset"
) GROUP BY day, status
"""


def hourly_page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day, hour and URL: the load curve of each page."""
    return ops.hourly_page_hits(hits(spark, tables_dir))


HOURLY_PAGE_HITS_SQL = f"""
SELECT day, CAST(hour(ts) AS INTEGER) AS hour, url, count(*) AS hits FROM {hits_sql()} GROUP BY day, hour(ts), url
"""


SITE_HOST = "www.shop.example"


def referrer_domain_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day and external referring host: which search engines and blogs send visitors."""
    return ops.referrer_host_hits(hits(spark, tables_dir), own_host=SITE_HOST)


REFERRER_DOMAIN_HITS_SQL = f"""
SELECT day, host, count(*) AS hits FROM (
    SELECT day, lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)) AS host
    FROM {hits_sql()} WHERE referrer IS NOT NULL
) WHERE host <> '' AND host <> '{SITE_HOST}' GROUP BY day, host
"""
