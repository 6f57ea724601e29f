"""Web access-log reports over typed hits ``(file, offset, ip, ts, day, url, referrer)``.

Counting reports are plain aggregates, so Spark combines partial counts before the shuffle and
a hot URL or client never lands in one task whole. Reports that follow each visitor in time
(transitions, dwell, sessions) go through ``KeyedSequence``, which cuts clients of any size into
ranges instead of windowing each client in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.wallclock import gap_millis
from tallyframe.functions.wallclock import gap_seconds as gap_secs
from tallyframe.operators.relational import secondary_sort
from tallyframe.operators.sequence import KeyedSequence

SESSION_GAP_SECONDS = 1800


def daily_unique_visitors(hits: DataFrame) -> DataFrame:
    """``(day, url, uv)``: distinct client addresses per day and URL, exact."""
    return hits.groupBy("day", "url").agg(F.count_distinct("ip").alias("uv"))


def daily_page_hits(hits: DataFrame) -> DataFrame:
    """``(day, url, hits)``: number of hits per day and URL."""
    return hits.groupBy("day", "url").agg(F.count(F.lit(1)).alias("hits"))


def daily_referrer_hits(hits: DataFrame) -> DataFrame:
    """``(day, url, referrer, hits)`` over hits that have a referrer field (``-`` included)."""
    return (
        hits.where(F.col("referrer").isNotNull())
        .groupBy("day", "url", "referrer")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def daily_status_hits(hits: DataFrame) -> DataFrame:
    """``(day, status, hits)``: hits per day and HTTP status; null for lines without one."""
    return hits.groupBy("day", "status").agg(F.count(F.lit(1)).alias("hits"))


def hourly_page_hits(hits: DataFrame) -> DataFrame:
    """``(day, hour, url, hits)``: hits per day, wall-clock hour and URL."""
    return hits.groupBy("day", F.hour("ts").alias("hour"), "url").agg(F.count(F.lit(1)).alias("hits"))


# Scheme and host of an absolute URL: the host is everything up to the next / ? # or :.
REFERRER_HOST_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)"


def referrer_host_hits(hits: DataFrame, own_host: str | None = None) -> DataFrame:
    """``(day, host, hits)``: hits per day and referring host, lower-cased.

    Referrers that are not absolute URLs (``-`` included) and, when ``own_host`` is given,
    the site's own pages are left out, so the report shows where visitors came from.
    """
    host = F.lower(F.regexp_extract(F.col("referrer"), REFERRER_HOST_PATTERN, 1))
    refs = hits.select("day", host.alias("host")).where(F.col("host") != "")
    if own_host:
        refs = refs.where(F.col("host") != own_host.lower())
    return refs.groupBy("day", "host").agg(F.count(F.lit(1)).alias("hits"))


def daily_site_summary(hits: DataFrame) -> DataFrame:
    """``(day, hits, visitors, urls)`` for the whole site."""
    return hits.groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ip").alias("visitors"),
        F.count_distinct("url").alias("urls"),
    )


def visitor_first_last_seen(hits: DataFrame) -> DataFrame:
    """``(ip, first_ts, last_ts, hits, days)`` per client."""
    return hits.groupBy("ip").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("day").alias("days"),
    )


def top_ranked(df: DataFrame, label: str, score: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``score``, ties by ``label`` ascending, with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged in one small final step,
    so only ``k`` rows per partition ever move.
    """
    top = df.orderBy(F.desc(score), F.asc(label)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(score), F.asc(label))).cast("int")
    return top.select(rank.alias("rank"), label, score).orderBy("rank")


def top_urls_by_visitors(hits: DataFrame, k: int = 3) -> DataFrame:
    """``(rank, url, visitors)``: the ``k`` URLs with the most distinct clients over the whole log."""
    per_url = hits.groupBy("url").agg(F.count_distinct("ip").alias("visitors"))
    return top_ranked(per_url, "url", "visitors", k)


def top_referrers(hits: DataFrame, k: int = 3) -> DataFrame:
    """``(rank, referrer, hits)``: the ``k`` referrers with the most hits, ``-`` included."""
    per_ref = (
        hits.where(F.col("referrer").isNotNull())
        .groupBy("referrer")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return top_ranked(per_ref, "referrer", "hits", k)


def page_transitions(hits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(ip, ts, url, next_ts, next_url)``: each hit paired with the same client's next hit.

    Hits are ordered per client by ``(ts, url)``; a client's last hit has no pair. Pairs cross
    midnight and have no gap limit. Columns in ``keep`` are carried along from the earlier hit.
    """
    seq = KeyedSequence(hits.select("ip", "ts", "url", *keep), "ip", ["ts", "url"])
    pairs = seq.with_neighbor(["ts", "url"], "next_").result()
    return pairs.where(F.col("next_ts").isNotNull()).select("ip", "ts", "url", "next_ts", "next_url", *keep)


def gap_ms(start: str = "ts", end: str = "next_ts"):
    """Milliseconds of wall-clock time from ``start`` to ``end``."""
    return gap_millis(start, end)


def daily_dwell(pairs: DataFrame) -> DataFrame:
    """``(ip, url, day, dwell_ms)``: time until the client's next hit, summed per client, URL and day.

    The whole gap goes to the earlier hit's URL and day, with no session timeout.
    """
    return pairs.groupBy("ip", "url", F.col("ts").cast("date").alias("day")).agg(
        F.sum(gap_ms()).cast("bigint").alias("dwell_ms")
    )


def visitor_daily_dwell_totals(dwell: DataFrame) -> DataFrame:
    """``(ip, day, dwell_ms)``: a client's dwell summed over all URLs of a day."""
    return dwell.groupBy("ip", "day").agg(F.sum("dwell_ms").cast("bigint").alias("dwell_ms"))


def url_daily_dwell(dwell: DataFrame) -> DataFrame:
    """``(url, day, dwell_ms, visitors)``: dwell per URL and day over all clients."""
    return dwell.groupBy("url", "day").agg(
        F.sum("dwell_ms").cast("bigint").alias("dwell_ms"),
        F.count_distinct("ip").alias("visitors"),
    )


def url_transition_counts(pairs: DataFrame) -> DataFrame:
    """``(url, next_url, n)``: the click graph with edge weights, self-loops kept."""
    return pairs.groupBy("url", "next_url").agg(F.count(F.lit(1)).alias("n"))


def next_page_top_successor(transitions: DataFrame) -> DataFrame:
    """``(url, next_url, n, share)``: each URL's most frequent successor (ties by smaller URL)."""
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("next_url").alias("next_url")))
    per_url = transitions.groupBy("url").agg(best.alias("_best"), F.sum("n").alias("_total"))
    return per_url.select(
        "url",
        F.col("_best")["next_url"].alias("next_url"),
        (-F.col("_best")["neg_n"]).alias("n"),
        ((-F.col("_best")["neg_n"]) / F.col("_total")).cast("double").alias("share"),
    )


def hits_in_sessions(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(ip, ts, url, session_start)``: each hit with the time its session began.

    A session starts at a client's first hit and at every hit more than ``gap_seconds`` after
    the previous one; a gap of exactly ``gap_seconds`` stays in the session.
    """
    seq = KeyedSequence(hits.select("ip", "ts", "url"), "ip", ["ts", "url"])
    return with_session_start(seq, gap_seconds).result().select("ip", "ts", "url", "session_start")


def with_session_start(seq: KeyedSequence, gap_seconds: int = SESSION_GAP_SECONDS) -> KeyedSequence:
    """Add ``session_start`` to hits that are laid out by client and time."""
    seq = seq.with_neighbor(["ts"], "prev_", previous=True)
    starts = F.col("prev_ts").isNull() | (gap_secs("prev_ts", "ts") > gap_seconds)
    seq.rows = seq.rows.withColumn("_start", F.when(starts, F.col("ts")))
    return seq.with_filled("_start", "session_start")


def visitor_sessions(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(ip, session_start, session_end, hits, pages)``: sessions split by more than ``gap_seconds`` idle."""
    return (
        hits_in_sessions(hits, gap_seconds)
        .groupBy("ip", "session_start")
        .agg(
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("url").alias("pages"),
        )
    )


def visitor_hits_ordered(hits: DataFrame) -> DataFrame:
    """Hits laid out so each client's rows are contiguous in one partition, ordered by
    ``(ts, url, file, offset)``: the input of a per-client scan that reads partitions in order."""
    return secondary_sort(hits, "ip", ["ts", "url", "file", "offset"])


def late_log_lines(hits: DataFrame) -> DataFrame:
    """``(file, offset, day, file_day, lag_days)``: hits stamped before the day their file was written.

    ``file_day`` comes from the last eight characters of the file name, as ``YYYYMMDD``.
    """
    stamp = F.substring(F.col("file"), -8, 8)
    file_day = F.try_make_timestamp_ntz(
        F.substring(stamp, 1, 4).try_cast("int"),
        F.substring(stamp, 5, 2).try_cast("int"),
        F.substring(stamp, 7, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    ).cast("date")
    return (
        hits.select("file", "offset", "day", file_day.alias("file_day"))
        .where(F.col("day") < F.col("file_day"))
        .withColumn("lag_days", F.datediff("file_day", "day").cast("int"))
    )


def log_quality_by_file(classified: DataFrame) -> DataFrame:
    """``(file, rows, lines, redelivered, parsed, short, bad_time)`` per file.

    ``classified`` is every table row with its parse ``status`` (see ``classify_access_lines``).
    Copies of one ``(file, offset)`` are folded first, then counted per file. Copies share
    their status, so grouping by it as well keeps the fold a hash aggregate.
    """
    per_line = classified.groupBy("file", "offset", "status").agg(F.count(F.lit(1)).alias("_copies"))
    return per_line.groupBy("file").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.count_if(F.col("status") == "parsed").alias("parsed"),
        F.count_if(F.col("status") == "fields").alias("short"),
        F.count_if(F.col("status") == "timestamp").alias("bad_time"),
    )
