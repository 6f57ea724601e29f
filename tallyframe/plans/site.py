"""Jobs for those who run a site: one merged log, response times, funnel, retention, dead links, searches.

They read the ``access_log`` line table, or raw log files in a folder of that name. The ``*_SQL``
constants state the same results in SQL.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.text import strip_cr
from tallyframe.operators import site as ops
from tallyframe.plans.output import output_folder
from tallyframe.plans.sql_common import hits_sql, strip_cr_sql
from tallyframe.plans.weblog import VISITOR_SESSIONS_SQL, access_lines, hits
from tallyframe.session import materialize, partitions_for, table_path
from tallyframe.sinks.text import write_delimited, write_in_order
from tallyframe.sources.access_log import parse_access_log
from tallyframe.sources.lines import read_line_table

# The site's own name, which links between its pages carry.
OWN_SITE = "www.shop.example"
LINES_SQL = '(SELECT DISTINCT file, "offset", line FROM access_log)'


def merged_site_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: the logs of several hosts as one, ``(day, ts, line)`` in order of time.

    The lines go to one folder per day in the new folder ``out``. A day's files, read by name, hold
    its lines in order.
    """
    folder = output_folder(spark, "merged_site_log", out)
    parsed = parse_access_log(access_lines(spark, tables_dir), keep=("line",))
    merged = materialize(parsed.select("day", "ts", strip_cr("line").alias("line")), "merged_site_log_table")
    write_in_order(merged, "day", ["ts", "line"], "line", folder)
    return merged.orderBy("ts", "line")


MERGED_SITE_LOG_SQL = f"""
SELECT h.day, h.ts, {strip_cr_sql('l.line')} AS line
FROM {hits_sql()} h JOIN {LINES_SQL} l ON h.file = l.file AND h."offset" = l."offset"
ORDER BY h.ts, line
"""


def _line_partitions(spark: SparkSession, tables_dir: str, times: DataFrame) -> int:
    """How many tasks share the log's lines and their ``times``."""
    return partitions_for(read_line_table(spark, tables_dir, "access_log", spread_out=False), times)


def url_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile and slowest response per URL, from the table ``response_times``."""
    times = spark.read.parquet(table_path(tables_dir, "response_times"))
    return ops.url_response_times(hits(spark, tables_dir, dedup=False), times, _line_partitions(spark, tables_dir, times))


URL_RESPONSE_TIMES_SQL = f"""
SELECT url, count(*) AS requests, quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms,
       quantile_disc(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM {hits_sql()} h JOIN (SELECT DISTINCT * FROM response_times WHERE ms IS NOT NULL) r
  ON h.file = r.file AND h."offset" = r."offset"
GROUP BY url
"""


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many visitor sessions got to a product page, the cart and checkout."""
    return ops.checkout_funnel(hits(spark, tables_dir))


CHECKOUT_FUNNEL_SQL = f"""
WITH s AS ({VISITOR_SESSIONS_SQL}),
h AS (SELECT s.ip, s.session_start, struct_pack(ts := h.ts, url := h.url) AS place, lower(split_part(h.url, '?', 1)) AS path
      FROM {hits_sql()} h JOIN s ON h.ip = s.ip AND h.ts BETWEEN s.session_start AND s.session_end),
p AS (SELECT ip, session_start, min(place) AS place FROM h WHERE path LIKE '/products/%' GROUP BY ip, session_start),
c AS (SELECT h.ip, h.session_start, min(h.place) AS place FROM h JOIN p USING (ip, session_start)
      WHERE path = '/cart' AND h.place > p.place GROUP BY h.ip, h.session_start),
k AS (SELECT DISTINCT h.ip, h.session_start FROM h JOIN c USING (ip, session_start) WHERE path = '/checkout' AND h.place > c.place)
SELECT CAST(s.session_start AS DATE) AS day, count(*) AS sessions, count(p.ip) AS products, count(c.ip) AS carts, count(k.ip) AS checkouts
FROM s LEFT JOIN p USING (ip, session_start) LEFT JOIN c USING (ip, session_start) LEFT JOIN k USING (ip, session_start)
GROUP BY CAST(s.session_start AS DATE)
"""


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors who first came on a day return on each later day."""
    return ops.visitor_retention(hits(spark, tables_dir, dedup=False))


VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT ip, day, min(day) OVER (PARTITION BY ip) AS first_day FROM {hits_sql()}),
n AS (SELECT first_day, CAST(date_diff('day', first_day, day) AS INTEGER) AS days_later, count(*) AS visitors FROM v GROUP BY ALL)
SELECT first_day, days_later, visitors, visitors / first(visitors) OVER (PARTITION BY first_day ORDER BY days_later) AS share FROM n
"""


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links to missing pages, with the pages that hold them."""
    return ops.broken_links(parse_access_log(access_lines(spark, tables_dir), keep=("line",)))


BROKEN_LINKS_SQL = f"""
WITH l AS (SELECT file, "offset", string_split({strip_cr_sql('line')}, '"') AS q FROM {LINES_SQL}),
h AS (SELECT url, ts, coalesce(split_part(ltrim(q[3], ' '), ' ', 1), '') AS status, CASE WHEN len(q) > 4 THEN q[4] END AS page
      FROM {hits_sql()} h JOIN l ON h.file = l.file AND h."offset" = l."offset"),
m AS (SELECT url FROM (SELECT *, max(ts) OVER (PARTITION BY url) AS latest FROM h) WHERE ts = latest GROUP BY url HAVING bool_and(status = '404'))
SELECT url, page, count(*) AS hits, max(ts) AS last_ts FROM h SEMI JOIN m USING (url)
WHERE status = '404' AND page NOT IN ('', '-') GROUP BY url, page
"""


def site_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors search for on the site, with the number of searches and of visitors."""
    return ops.site_search_terms(hits(spark, tables_dir))


def session_landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the URLs that visitor sessions start on, with the share of one-hit sessions."""
    return ops.session_landing_pages(hits(spark, tables_dir))


SESSION_LANDING_PAGES_SQL = f"""
SELECT CAST(s.session_start AS DATE) AS day, f.url, count(*) AS sessions, count(*) FILTER (WHERE s.hits = 1) AS bounces,
       count(*) FILTER (WHERE s.hits = 1) / count(*) AS bounce_rate
FROM ({VISITOR_SESSIONS_SQL}) s JOIN (SELECT ip, ts, min(url) AS url FROM {hits_sql()} GROUP BY ip, ts) f
  ON s.ip = f.ip AND s.session_start = f.ts
GROUP BY CAST(s.session_start AS DATE), f.url
"""


def client_agent_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day by kind and family of user agent: browsers, crawlers and tools."""
    return ops.client_agent_mix(parse_access_log(access_lines(spark, tables_dir), keep=("line",)))


CLIENT_AGENT_MIX_SQL = f"""
WITH l AS (SELECT file, "offset", string_split(line, '"') AS q FROM {LINES_SQL}),
a AS (SELECT day, CASE WHEN len(q) > 6 THEN q[6] ELSE '' END AS agent FROM {hits_sql()} h JOIN l ON h.file = l.file AND h."offset" = l."offset")
SELECT day, CASE WHEN agent IN ('', '-') THEN 'unknown' WHEN regexp_matches(agent, '(?i)bot|crawl|spider|probe') THEN 'crawler'
                 WHEN agent LIKE 'Mozilla/%' THEN 'browser' ELSE 'tool' END AS kind,
       coalesce(list_filter(regexp_extract_all(agent, '([A-Za-z_-]+)/[0-9]', 1),
                            lambda p: p NOT IN ('Mozilla', 'Gecko', 'AppleWebKit', 'Version'))[1], '') AS family,
       count(*) AS hits
FROM a GROUP BY ALL
"""


def peak_open_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and day, the most requests open at the same time, and when that was first so."""
    times = spark.read.parquet(table_path(tables_dir, "response_times"))
    return ops.peak_open_requests(hits(spark, tables_dir, dedup=False), times, _line_partitions(spark, tables_dir, times))


# Counts, at every time a request starts and at midnight, which requests are open.
PEAK_OPEN_REQUESTS_SQL = f"""
WITH t AS (SELECT split_part(h.file, '/', 1) AS host, h.day, h.ts - to_milliseconds(r.ms) AS s, h.ts AS e
           FROM {hits_sql()} h JOIN (SELECT DISTINCT * FROM response_times WHERE ms >= 0) r
             ON h.file = r.file AND h."offset" = r."offset"),
d AS (SELECT DISTINCT host, day, CAST(day AS TIMESTAMP) AS midnight FROM t),
c AS (SELECT DISTINCT d.host, d.day, greatest(t.s, d.midnight) AS moment
      FROM d JOIN t ON d.host = t.host AND t.s < d.midnight + INTERVAL 1 DAY AND t.e >= d.midnight),
n AS (SELECT c.host, c.day, c.moment, count(t.host) AS open_requests
      FROM c LEFT JOIN t ON t.host = c.host AND t.s <= c.moment AND t.e >= c.moment GROUP BY ALL
      UNION ALL SELECT host, day, midnight, 0 FROM d)
SELECT DISTINCT ON (host, day) host, day, open_requests, moment AS first_at FROM n ORDER BY host, day, open_requests DESC, moment
"""


def checkout_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outside sites by the visitors they bring and the checkouts that follow."""
    return ops.checkout_sources(parse_access_log(access_lines(spark, tables_dir), keep=("line",)), OWN_SITE)


CHECKOUT_SOURCES_SQL = f"""
WITH l AS (SELECT file, "offset", string_split(line, '"') AS q FROM {LINES_SQL}),
a AS (SELECT h.*, nullif(nullif(CASE WHEN len(q) > 4 THEN regexp_extract(lower(q[4]), '^https?://([^/?#:]*)', 1) END, ''), '{OWN_SITE}') AS arrival
      FROM {hits_sql()} h JOIN l ON h.file = l.file AND h."offset" = l."offset"),
f AS (SELECT *, last_value(arrival IGNORE NULLS) OVER (PARTITION BY ip ORDER BY ts, url, file, "offset"
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source FROM a),
c AS (SELECT DISTINCT ON (s.ip, s.session_start) coalesce(f.source, '-') AS site
      FROM f JOIN ({VISITOR_SESSIONS_SQL}) s ON f.ip = s.ip AND f.ts BETWEEN s.session_start AND s.session_end
      WHERE lower(split_part(f.url, '?', 1)) = '/checkout' ORDER BY s.ip, s.session_start, f.ts, f.url, f.file, f."offset")
SELECT site, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(c) AS BIGINT) AS checkouts
FROM (SELECT arrival AS site, 1 AS a, 0 AS c FROM a WHERE arrival IS NOT NULL UNION ALL SELECT site, 0, 1 FROM c) GROUP BY site
"""


def shared_site_log(spark: SparkSession, tables_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Whole job: the access log fit to be handed on, ``(file, offset, visitor, rest)``.

    The text lines ``visitor rest`` go to the new folder ``out``. Reports that only tell visitors apart
    give the same numbers on them. The same ``secret`` gives the same visitors in every run. Without
    one, a random secret is used and forgotten, so no later copy can be matched with this one.
    """
    folder = output_folder(spark, "shared_site_log", out)
    key = secrets.token_bytes(32) if secret is None else secret.encode()
    parsed = parse_access_log(access_lines(spark, tables_dir), keep=("line",))
    shared = materialize(ops.anonymous_lines(parsed, key), "shared_site_log_table")
    write_delimited(shared.select("visitor", "rest"), folder, sep=" ")
    return shared
