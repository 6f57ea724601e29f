"""Writing a job's report: stored once, then written as text from the stored copy.

A report is far smaller than the job's input, so the job stores the typed report as parquet,
writes the text lines from that copy and returns a scan of it. Reading the result afterwards
never runs the job a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import fresh_path, materialize, path_exists
from tallyframe.sinks.text import write_delimited


def output_folder(spark: SparkSession, name: str, out: str | None) -> str:
    """``out``, or a fresh folder of the work folder if the caller names none.

    A folder that already exists is refused here, before the job does any work, and stays as it is.
    """
    if out is None:
        return fresh_path(spark, name)
    if path_exists(spark, out):
        raise FileExistsError(f"the output folder {out} already exists")
    return out


def written_report(
    report: DataFrame, spark: SparkSession, name: str, out: str | None = None, columns: Sequence[str] = ()
) -> DataFrame:
    """Store ``report``, write it (or its ``columns``) as tab-separated text, return the stored rows.

    The text goes to the new folder ``out``; see ``output_folder``.
    """
    folder = output_folder(spark, name, out)
    stored = materialize(report, f"{name}_table")
    write_delimited(stored.select(*columns) if columns else stored, folder)
    return stored
