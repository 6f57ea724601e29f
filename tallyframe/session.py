"""Where jobs keep intermediate tables, stream state and written outputs.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``, so a
lost executor never takes a job's state with it. Only a local-mode session without that
setting falls back to a fresh temporary folder, since there the machine is the cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, taken from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="tallyframe-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the work folder, for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet under the work folder and return a scan of it.

    Cuts the lineage like a checkpoint, but the rows are stored compressed and columnar, so
    later reads prune columns and push filters down; a lost executor re-reads the files.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


ROWS_PER_TASK = 500_000


def partitions_for(*tables: DataFrame) -> int:
    """A partition count that grows with the rows of stored ``tables``, and is at least one per core.

    Spark sizes shuffle partitions by their compressed bytes, which may be millions of short rows. For a
    step that holds its rows in memory, this count bounds them to about ``ROWS_PER_TASK`` a task.
    """
    rows = sum(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism if it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
