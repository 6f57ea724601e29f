"""Streaming and incremental jobs run over a folder of tables.

Each job consumes its whole input table and returns the table it maintains. The streaming
jobs read the table as a stream into a fresh folder under the shared checkpoint folder; the
incremental jobs run once and then again, and the second run must change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_path, table_path
from tallyframe.sources.lines import read_line_table
from tallyframe.streaming import incremental, reports


def stream_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily unique visitors per URL, maintained by a stream over the access log."""
    out = fresh_path(spark, "stream_daily_unique_visitors")
    return reports.stream_daily_unique_visitors(spark, table_path(tables_dir, "access_log"), out)


def stream_daily_referrer_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day, URL and referrer, maintained by a stream over the access log."""
    out = fresh_path(spark, "stream_daily_referrer_hits")
    return reports.stream_daily_referrer_hits(spark, table_path(tables_dir, "access_log"), out)


def stream_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client daily dwell, maintained by a stream over the access log."""
    out = fresh_path(spark, "stream_daily_dwell")
    return reports.stream_daily_dwell(spark, table_path(tables_dir, "access_log"), out)


def stream_log_ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits table written by a streaming ingest; a restart from the checkpoint adds nothing."""
    out = fresh_path(spark, "stream_log_ingest")
    source = table_path(tables_dir, "access_log")
    reports.stream_log_ingest(spark, source, out)
    return reports.stream_log_ingest(spark, source, out)


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts maintained by a stream over the text corpus."""
    out = fresh_path(spark, "stream_word_count")
    return reports.stream_word_count(spark, table_path(tables_dir, "text_lines"), out)


def stream_field_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-count audit counters maintained by a stream over the text corpus."""
    out = fresh_path(spark, "stream_field_count_audit")
    return reports.stream_field_count_audit(spark, table_path(tables_dir, "text_lines"), out)


def log_ingest_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole ingest: typed hits partitioned by day plus a quarantine; run twice, written once."""
    target = fresh_path(spark, "log_ingest_daily_table")
    lines = read_line_table(spark, tables_dir, "access_log")
    incremental.ingest_new_lines(spark, lines, target)
    incremental.ingest_new_lines(spark, lines, target)
    return incremental.ingested_hits(spark, target)


def log_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access lines that arrive in three deliveries, each with new lines of known files and all
    earlier lines again, added to the hits table."""
    target = fresh_path(spark, "log_incremental_ingest")
    lines = read_line_table(spark, tables_dir, "access_log")
    delivery = F.pmod(F.xxhash64("file", "offset"), F.lit(3))
    for last in range(3):
        incremental.ingest_new_lines(spark, lines.where(delivery <= last), target)
    return incremental.ingested_hits(spark, target)


def daily_uv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily unique visitors merged into a keyed table; merging the same lines again changes nothing."""
    target = fresh_path(spark, "daily_uv_upsert")
    lines = read_line_table(spark, tables_dir, "access_log")
    incremental.upsert_daily_uv(spark, lines, target)
    incremental.upsert_daily_uv(spark, lines, target)
    return incremental.current_daily_uv(spark, target)


def word_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts merged into a keyed table for newly arrived lines; a repeated run adds nothing."""
    target = fresh_path(spark, "word_count_incremental")
    lines = read_line_table(spark, tables_dir, "text_lines")
    incremental.add_word_counts(spark, lines, target)
    incremental.add_word_counts(spark, lines, target)
    return incremental.current_word_count(spark, target)
