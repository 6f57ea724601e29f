"""Streaming versions of the log and text reports, exactly once across stops and restarts.

Each job reads a folder (or file) of line-table parquet files as a stream. Redelivered
``(file, offset)`` rows are dropped by Spark's streaming de-duplication, whose state lives in
the job's checkpoint, so copies arriving in different batches count once. Late lines are
never dropped: no watermark evicts state, which is why the de-duplication state grows with
the number of distinct lines (a state store on local disks, such as RocksDB, suits it).

Aggregates run in update mode and every micro-batch's changed rows go to a changelog table
(``batch_id=<n>`` folders, replaced if a batch is replayed). The current result is the latest
row per key, which ``latest_rows`` reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import field_count, strip_cr, tokens
from tallyframe.operators import weblog as ops
from tallyframe.sources.access_log import HIT_SCHEMA, classify_access_lines, parse_access_log
from tallyframe.sources.lines import LINE_SCHEMA
from tallyframe.streaming.changelog import batch_writer, is_file, latest_rows, table_or_empty


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A line table read as a stream from parquet files under ``source`` (a folder, glob or one file)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def distinct_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line stream with redelivered ``(file, offset)`` rows dropped across all batches."""
    return line_stream(spark, source, max_files_per_trigger).dropDuplicates(["file", "offset"])


def run_to_end(df: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, resuming from ``checkpoint``, then stop."""
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_daily_unique_visitors(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``(day, url, uv)`` kept current while lines stream in; returns the current table.

    The state is the set of distinct ``(day, url, ip)`` seen; a redelivered line adds nothing.
    """
    hits = parse_access_log(line_stream(spark, source, max_files_per_trigger), dedup=False)
    uv = hits.select("day", "url", "ip").dropDuplicates().groupBy("day", "url").agg(F.count(F.lit(1)).alias("uv"))
    run_to_end(uv, batch_writer(f"{out}/uv"), f"{out}/_checkpoint")
    return latest_rows(spark, f"{out}/uv", ["day", "url"], "day DATE, url STRING, uv BIGINT")


def stream_daily_referrer_hits(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``(day, url, referrer, hits)`` kept current while lines stream in."""
    hits = parse_access_log(distinct_line_stream(spark, source, max_files_per_trigger), dedup=False)
    counts = ops.daily_referrer_hits(hits)
    run_to_end(counts, batch_writer(f"{out}/referrers"), f"{out}/_checkpoint")
    return latest_rows(
        spark, f"{out}/referrers", ["day", "url", "referrer"], "day DATE, url STRING, referrer STRING, hits BIGINT"
    )


def stream_word_count(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``(word, n)`` kept current while text lines stream in."""
    lines = distinct_line_stream(spark, source, max_files_per_trigger)
    counts = lines.select(F.explode(tokens("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_to_end(counts, batch_writer(f"{out}/words"), f"{out}/_checkpoint")
    return latest_rows(spark, f"{out}/words", ["word"], "word STRING, n BIGINT")


def stream_field_count_audit(
    spark: SparkSession, source: str, out: str, expected: int = 3, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row ``(too_long, too_short)`` kept current while text lines stream in."""
    lines = distinct_line_stream(spark, source, max_files_per_trigger)
    n = field_count(strip_cr(F.col("line")), " ")
    counts = lines.agg(F.count_if(n > expected).alias("too_long"), F.count_if(n < expected).alias("too_short"))
    run_to_end(counts, batch_writer(f"{out}/audit"), f"{out}/_checkpoint")
    return latest_rows(spark, f"{out}/audit", [], "too_long BIGINT, too_short BIGINT")


def _ingest_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # two tables are written from it, and its state is costly
        classified = classify_access_lines(batch)
        parsed = parse_access_log(batch, dedup=False)
        parsed.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/hits/batch_id={batch_id}")
        bad = classified.where(F.col("status") != "parsed").select(
            "file", "offset", "line", F.col("status").alias("reason")
        )
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    return write


def stream_log_ingest(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw access lines into a hits table partitioned by day plus a quarantine.

    Each distinct ``(file, offset)`` is written once: the de-duplication state and the
    progress are in the checkpoint, and a replayed batch replaces its own folder.
    Returns the hits table.
    """
    lines = distinct_line_stream(spark, source, max_files_per_trigger)
    run_to_end(lines, _ingest_batch(out), f"{out}/_checkpoint", mode="append")
    return ingested_hits(spark, out)


def ingested_hits(spark: SparkSession, out: str) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in HIT_SCHEMA.split(",")]
    return table_or_empty(spark, f"{out}/hits", HIT_SCHEMA).select(*cols)


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    schema = "file STRING, offset BIGINT, line STRING, reason STRING"
    return table_or_empty(spark, f"{out}/quarantine", schema).select("file", "offset", "line", "reason")


def _dwell_batch(spark: SparkSession, out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = parse_access_log(batch, dedup=False).select("ip", "ts", "url", "day")
        fresh.write.mode("overwrite").partitionBy("day").parquet(f"{out}/hits/batch_id={batch_id}")
        hits = table_or_empty(spark, f"{out}/hits", "ip STRING, ts TIMESTAMP_NTZ, url STRING, day DATE, batch_id INT")
        fresh = hits.where(F.col("batch_id") == batch_id).drop("batch_id")

        # First hit of every (client, day), kept as a changelog whose minimum is current.
        first = F.min(F.struct("ts", "url")).alias("first")
        fresh.groupBy("ip", "day").agg(first).write.mode("overwrite").parquet(f"{out}/days/batch_id={batch_id}")
        days = (
            table_or_empty(spark, f"{out}/days", "ip STRING, day DATE, first STRUCT<ts: TIMESTAMP_NTZ, url: STRING>, batch_id INT")
            .where(F.col("batch_id") <= batch_id)
            .groupBy("ip", "day")
            .agg(F.min("first").alias("first"))
        )
        # A client's active days in order: each day's dwell needs the first hit of the next.
        order = Window.partitionBy("ip").orderBy("day")
        days = days.select(
            "ip", "day", F.lag("day").over(order).alias("prev_day"),
            F.lead("day").over(order).alias("next_day"), F.lead("first").over(order).alias("next_first"),
        )
        touched = fresh.select("ip", "day").distinct()
        # A new hit changes its own day and, through the cross-day gap, the previous active day.
        affected_keys = touched.join(days, ["ip", "day"]).select(
            F.explode(F.array(F.col("day"), F.col("prev_day"))).alias("day"), "ip"
        ).where(F.col("day").isNotNull()).distinct()
        affected = days.join(affected_keys, ["ip", "day"], "left_semi").cache()

        history = (
            hits.where(F.col("batch_id") <= batch_id)
            .select("ip", "ts", "url", "day")
            .join(affected.select("ip", "day"), ["ip", "day"], "left_semi")
            .withColumn("_own", F.lit(True))
        )
        # The next active day's first hit closes the last gap of an affected day, unless that
        # day is itself affected and so already in the history.
        closers = (
            affected.where(F.col("next_first").isNotNull())
            .join(affected.select("ip", F.col("day").alias("next_day")), ["ip", "next_day"], "left_anti")
            .select("ip", F.col("next_first.ts").alias("ts"), F.col("next_first.url").alias("url"),
                    F.col("next_day").alias("day"), F.lit(False).alias("_own"))
        )
        pairs = ops.page_transitions(history.unionByName(closers), keep=("_own",))
        dwell = ops.daily_dwell(pairs.where("_own"))
        affected.select("ip", "day").write.mode("overwrite").parquet(f"{out}/touched/batch_id={batch_id}")
        dwell.write.mode("overwrite").parquet(f"{out}/dwell/batch_id={batch_id}")
        affected.unpersist()

    return write


def stream_daily_dwell(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``(ip, url, day, dwell_ms)`` kept current while lines stream in, out of order.

    A batch stores its distinct hits by day and recomputes only the (client, day) groups it
    can change: the days it adds hits to and, for each, the client's previous active day,
    whose last gap may now end at a new hit. Those days are read back by partition, and the
    first hit of the next active day (from a small per-day summary) closes each day's last
    gap, so a late hit splits the gap it falls into without re-reading a client's history.
    The current table holds, for each (client, day), the rows of the latest batch that
    recomputed it.
    """
    lines = distinct_line_stream(spark, source, max_files_per_trigger)
    run_to_end(lines, _dwell_batch(spark, out), f"{out}/_checkpoint", mode="append")
    schema = "ip STRING, url STRING, day DATE, dwell_ms BIGINT"
    touched = table_or_empty(spark, f"{out}/touched", "ip STRING, day DATE, batch_id INT")
    last = touched.groupBy("ip", "day").agg(F.max("batch_id").alias("batch_id"))
    dwell = table_or_empty(spark, f"{out}/dwell", f"{schema}, batch_id INT")
    return dwell.join(last, ["ip", "day", "batch_id"], "left_semi").select("ip", "url", "day", "dwell_ms")
