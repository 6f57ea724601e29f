"""Line tables: one row per physical line, named by its file and byte offset.

A line table has the columns ``file STRING, offset BIGINT, line STRING``. A chunk of a file
can be delivered twice, so the same ``(file, offset)`` may appear on several rows; those rows
are equal in every column, and ``distinct_lines`` keeps one of each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import path_exists, table_path

LINE_SCHEMA = "file STRING, offset BIGINT, line STRING"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    A small input stored as one file is read by one task; spreading it round-robin lets every
    core parse. Inputs that already have enough splits are returned unchanged, so large scans
    never pay for an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_line_table(spark: SparkSession, tables_dir: str, name: str, spread_out: bool = True) -> DataFrame:
    """The line table ``name`` of a folder of tables, or the raw text files in its folder ``name``."""
    path = table_path(tables_dir, name)
    raw = os.path.join(tables_dir, name)
    df = spark.read.parquet(path) if path_exists(spark, path) or not path_exists(spark, raw) else read_text_files(spark, raw)
    return spread(df) if spread_out else df


def _offsets_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the bytes between each line and the first one that a task reads of the same split."""
    split, end = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names, blocks = batch.column("file"), batch.column("block").to_numpy()
        changed = pc.not_equal(names.slice(1), names.slice(0, len(names) - 1)).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.concatenate([[True], changed | (blocks[1:] != blocks[:-1])]))
        sizes = batch.column("bytes").to_numpy()
        before = np.cumsum(sizes) - sizes
        start = before[first]
        if split == (names[0].as_py(), blocks[0]):
            start[0] -= end
        offsets = before - np.repeat(start, np.diff(np.append(first, len(before))))
        split, end = (names[-1].as_py(), blocks[-1]), offsets[-1] + sizes[-1]
        yield pa.RecordBatch.from_arrays([names, batch.column("block"), pa.array(offsets), batch.column("line")], ["file", "block", "offset", "line"])


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw text files, folders or globs as a line table; only LF ends a line.

    Every line has its own byte offset, so equal lines of a file stay apart. Large files are read in
    splits by several tasks. A task counts bytes from the start of its split, and the bytes of the splits
    before it, one number for each split, are added.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    read = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.octet_length("value") + 1).cast("long").alias("bytes"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = read.groupBy("file", "block").agg(F.sum("bytes").alias("bytes")).withColumn("start", F.sum("bytes").over(earlier))
    later = F.broadcast(splits.where("start IS NOT NULL").select("file", "block", "start"))
    placed = read.mapInArrow(_offsets_in_split, "file string, block long, offset long, line string")
    offset = (F.coalesce("start", F.lit(0)) + F.col("offset")).alias("offset")
    return placed.join(later, ["file", "block"], "left").select("file", offset, "line")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per ``(file, offset)``: redelivered copies are dropped.

    Copies of a ``(file, offset)`` are equal in every column, and so is anything computed
    from them, so a plain ``distinct`` is exact. It plans as a hash aggregate with a map-side
    combine, where ``dropDuplicates`` on the key would sort to keep the other string columns.
    """
    return lines.distinct()


def file_name(file: str | Column = "file") -> Column:
    """The part of a path after its last ``/``."""
    c = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(c, "[^/]*\\z", 0)


def tag_by_file_name(lines: DataFrame, rules: Sequence[tuple[str, str]], column: str = "tag") -> DataFrame:
    """Tag each line by its file name: the first rule ``(prefix, tag)`` whose prefix starts the name.

    Lines of files that match no rule get a NULL tag. Only the file name decides, never the line.
    """
    name = file_name("file")
    tag = F.lit(None).cast("string")
    for prefix, value in reversed(list(rules)):
        tag = F.when(name.startswith(prefix), F.lit(value)).otherwise(tag)
    return lines.withColumn(column, tag)
