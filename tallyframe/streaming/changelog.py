"""Tables written batch by batch, safe to replay: per-batch folders and a log of committed runs.

A streaming ``foreachBatch`` sink writes each micro-batch into its own ``batch_id=<n>``
folder, replacing it if Spark replays the batch after a failure, so every batch lands once.
Batch jobs that run repeatedly record each finished run in a small commit log; rows of runs
that stopped before committing are never read, and the next run replaces them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import path_exists


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (not a folder or a glob)."""
    if any(ch in path for ch in "*?[{"):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def batch_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<n>``, replaceably."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """For each key, the row of the latest batch that updated it; the current table of a changelog."""
    log = table_or_empty(spark, path, f"{schema}, batch_id INT")
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), "batch_id").alias("latest")
    rows = log.groupBy(*keys).agg(latest).where("latest IS NOT NULL")
    return rows.select(*keys, "latest.*").select(*(c for c in log.columns if c != "batch_id"))


class RunLog:
    """Tables under ``root`` that a repeated batch job writes, and the log of its finished runs.

    ``begin`` gives the number of the next run. The job writes each table's rows with ``write``,
    into a folder of that run, and then calls ``commit``. ``read`` gives the rows of committed
    runs only. A run that never committed leaves its number, and thus its folders, to the next.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> DataFrame:
        return table_or_empty(self.spark, f"{self.root}/_runs", "run_id INT")

    def begin(self) -> int:
        """The number of the run that starts now."""
        return (self._committed().agg(F.max("run_id")).first()[0] or 0) + 1

    def write(self, run_id: int, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write this run's rows of ``table``, in place of what a stopped run left."""
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/{table}/run_id={run_id}")

    def commit(self, run_id: int) -> None:
        """Make the run's rows visible."""
        self.spark.range(1).select(F.lit(run_id).cast("int").alias("run_id")).write.mode("append").parquet(f"{self.root}/_runs")

    def read(self, table: str, schema: str) -> DataFrame:
        """The committed rows of ``table``, with their ``run_id``."""
        rows = table_or_empty(self.spark, f"{self.root}/{table}", f"{schema}, run_id INT")
        return rows.join(self._committed().distinct(), "run_id", "left_semi")


def table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The parquet table at ``path``, or an empty one with ``schema`` if nothing was written yet.

    The schema is given, not inferred, since a batch without rows leaves no file to infer from.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
