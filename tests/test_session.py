"""Work-folder helpers: fresh output paths, stored tables and partition settings."""

import os

from tallyframe.session import ROWS_PER_TASK, fresh_path, materialize, partitions_for, shuffle_partitions, work_dir


def test_fresh_paths_are_new_and_under_the_work_folder(spark):
    root = work_dir(spark)
    a, b = fresh_path(spark, "report"), fresh_path(spark, "report")
    assert a != b
    assert a.startswith(root + "/report-") and b.startswith(root + "/report-")
    assert not os.path.exists(a.removeprefix("file:"))


def test_materialize_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    stored = materialize(df, "roundtrip")
    assert sorted(stored.collect()) == sorted(df.collect())
    assert "FileScan parquet" in stored._jdf.queryExecution().executedPlan().toString()


def test_shuffle_partitions_setting(spark):
    assert shuffle_partitions(spark) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partitions_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert partitions_for(spark.range(3)) == cores
    assert partitions_for(spark.range(cores * ROWS_PER_TASK), spark.range(1)) == cores + 1
