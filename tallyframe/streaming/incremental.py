"""Repeatable batch jobs that fold newly delivered lines into existing tables.

A line is new if its ``(file, offset)`` was not folded in before, so files may grow and their
parts may come again in any later batch. The keys of folded lines are stored by groups of files,
and a run reads only the groups of its batch. Each run writes folders of its own and then commits
(see ``RunLog``). Readers see committed runs only: a run stopped partway leaves nothing visible
and the next run replaces what it wrote; a repeated run finds nothing new. One run at a time
may write to a target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.text import word_count
from tallyframe.session import materialize
from tallyframe.sources.access_log import HIT_COLUMNS, HIT_SCHEMA, bad_access_lines, parse_access_log
from tallyframe.sources.lines import distinct_lines
from tallyframe.streaming.changelog import RunLog

LINE_KEY = ["file", "offset"]
LINE_KEY_SCHEMA = "file STRING, offset BIGINT, file_group INT"
# Folders that a run's line keys are spread over, by file. Stored keys depend on this number.
FILE_GROUPS = 64
QUARANTINE_SCHEMA = "file STRING, offset BIGINT, line STRING, reason STRING"


def _file_group() -> Column:
    return F.pmod(F.hash("file"), F.lit(FILE_GROUPS)).alias("file_group")


def new_lines(log: RunLog, lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` that no committed run has folded in, stored.

    At most ``FILE_GROUPS`` group numbers are collected, so that Spark skips all other folders.
    """
    groups = [r["file_group"] for r in lines.select(_file_group()).distinct().collect()]
    done = log.read("lines", LINE_KEY_SCHEMA).where(F.col("file_group").isin(groups))
    return materialize(lines.join(done.select(*LINE_KEY), LINE_KEY, "left_anti"), "new-lines")


def write_line_keys(log: RunLog, run: int, lines: DataFrame) -> None:
    """Record the keys of the lines that ``run`` folds in."""
    keys = lines.select(*LINE_KEY, _file_group()).distinct()
    log.write(run, "lines", keys.hint("rebalance", "file_group"), ["file_group"])


def _latest(table: DataFrame, keys: list[str], value: str) -> DataFrame:
    return table.groupBy(*keys).agg(F.max_by(value, "run_id").alias(value))


# ---- hits table ----------------------------------------------------------------------------

def ingest_new_lines(spark: SparkSession, lines: DataFrame, target: str) -> int:
    """Add the parsed hits of every line of ``lines`` not yet ingested into ``target``.

    Hits go to ``target/hits`` by day, rejected lines to ``target/quarantine``; every ingested
    line is in one of them, and its key in ``target/lines``. Returns the number of new lines.
    """
    log = RunLog(spark, target)
    fresh = new_lines(log, lines)
    run = log.begin()
    log.write(run, "hits", parse_access_log(fresh).hint("rebalance", "day"), ["day"])
    log.write(run, "quarantine", bad_access_lines(fresh))
    write_line_keys(log, run, fresh)
    log.commit(run)
    return fresh.select(*LINE_KEY).distinct().count()


def ingested_hits(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of the hits table ``target/hits``."""
    return RunLog(spark, target).read("hits", HIT_SCHEMA).select(*HIT_COLUMNS)


def ingested_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The committed rejected lines, with the reason."""
    return RunLog(spark, target).read("quarantine", QUARANTINE_SCHEMA).drop("run_id")


# ---- daily unique visitors ------------------------------------------------------------------

UV_KEYS = ["day", "url"]
UV_SCHEMA = "day DATE, url STRING, uv BIGINT"
TRIPLE_SCHEMA = "day DATE, url STRING, ip STRING"


def current_daily_uv(spark: SparkSession, target: str) -> DataFrame:
    """The current ``(day, url, uv)`` table: the latest committed value of every key."""
    return _latest(RunLog(spark, target).read("uv", UV_SCHEMA), UV_KEYS, "uv")


def upsert_daily_uv(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Merge a batch of newly delivered access lines into the daily unique-visitor table.

    The table keeps the set of distinct ``(day, url, ip)`` seen so far, stored by day. A batch's
    triples that are not in it yet raise their key's ``uv`` by one each, so late lines update
    older days, and redelivered or repeated lines change nothing. The joins on the batch's days
    let Spark skip the folders of all other days.
    """
    log = RunLog(spark, target)
    run = log.begin()
    triples = materialize(parse_access_log(lines, dedup=False).select("day", "url", "ip").distinct(), "uv-batch")
    days = triples.select("day").distinct()
    seen = log.read("triples", TRIPLE_SCHEMA).join(days, "day", "left_semi").select("day", "url", "ip")
    fresh = materialize(triples.join(seen, ["day", "url", "ip"], "left_anti"), "uv-fresh")
    log.write(run, "triples", fresh.hint("rebalance", "day"), ["day"])
    added = fresh.groupBy(*UV_KEYS).agg(F.count(F.lit(1)).alias("_added"))
    current = _latest(log.read("uv", UV_SCHEMA).join(days, "day", "left_semi"), UV_KEYS, "uv")
    updated = added.join(current, UV_KEYS, "left").select(
        "day", "url", (F.coalesce(F.col("uv"), F.lit(0)) + F.col("_added")).cast("bigint").alias("uv")
    )
    log.write(run, "uv", updated.hint("rebalance", "day"), ["day"])
    log.commit(run)


# ---- word counts ----------------------------------------------------------------------------

WORD_SCHEMA = "word STRING, n BIGINT"
# Every so many runs, one stores the counts of all lines so far, and older runs are not read again.
RUNS_PER_TOTAL = 16


def current_word_count(spark: SparkSession, target: str) -> DataFrame:
    """The current ``(word, n)`` table: the last stored totals and what later runs added."""
    log = RunLog(spark, target)
    last = log.begin() - 1
    added = log.read("words", WORD_SCHEMA).where(F.col("run_id") >= last - last % RUNS_PER_TOTAL)
    return added.groupBy("word").agg(F.sum("n").alias("n"))


def add_word_counts(spark: SparkSession, lines: DataFrame, target: str) -> int:
    """Add the token counts of text lines not yet counted to the word-count table.

    The keys of counted lines are kept in ``target/lines``, so redelivered lines and repeated
    runs add nothing. A run stores only the counts of its new lines, or every ``RUNS_PER_TOTAL``
    runs the totals. Returns the number of newly counted lines.
    """
    log = RunLog(spark, target)
    fresh = distinct_lines(new_lines(log, lines))
    run = log.begin()
    counts = word_count(fresh)
    if run % RUNS_PER_TOTAL == 0:
        counts = counts.union(current_word_count(spark, target)).groupBy("word").agg(F.sum("n").alias("n"))
    log.write(run, "words", counts)
    write_line_keys(log, run, fresh)
    log.commit(run)
    return fresh.count()
