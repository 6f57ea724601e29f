"""Plain text output: one line per row, fields joined by a separator.

Writes refuse an existing output folder, so a finished report is never overwritten by mistake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, ArrayType):
        c = F.array_join(c.cast("array<string>"), ",", "")
    return F.coalesce(c.cast("string"), F.lit(""))


def format_delimited(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` line per row: every column as text, NULL as empty text, joined by ``sep``.

    Dates print as ``yyyy-MM-dd`` and arrays as comma-joined items. A single column has no separator.
    """
    return df.select(F.concat_ws(sep, *[_as_text(df, c) for c in df.columns]).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write ``df`` as a folder of text lines; fails if ``path`` already exists."""
    format_delimited(df, sep).write.mode("errorifexists").text(path)


def initial_bucket(word: str | Column) -> Column:
    """``a`` to ``z`` for a word whose first character is an ASCII letter (either case), else ``other``."""
    c = F.col(word) if isinstance(word, str) else word
    first = F.substring(c, 1, 1)
    return F.when(first.rlike("^[A-Za-z]\\z"), F.lower(first)).otherwise(F.lit("other"))


def write_by_initial(df: DataFrame, key: str, path: str, sep: str = ",") -> None:
    """Write ``key,value...`` lines into one folder per initial: ``bucket=a`` to ``bucket=z``, ``bucket=other``.

    Rows are clustered by bucket first so each task writes few files; the clustering uses
    the bucket and the key, so one big bucket is still spread over many tasks.
    """
    lines = df.select(
        initial_bucket(key).alias("bucket"),
        F.concat_ws(sep, *[_as_text(df, c) for c in df.columns]).alias("value"),
    )
    (
        lines.repartitionByRange("bucket", "value")
        .sortWithinPartitions("bucket")
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .text(path)
    )


def write_in_order(df: DataFrame, folder: str, order: Sequence[str], text: str, path: str) -> None:
    """Write the column ``text`` as lines into one folder per value of ``folder``; fails if ``path`` exists.

    A folder's files, read by name, have its lines in ``order``. Folders of any size are spread over many
    tasks. Names keep their order for up to 100,000 tasks.
    """
    lines = df.repartitionByRange(folder, *order).sortWithinPartitions(folder, *order)
    lines.select(folder, F.col(text).alias("value")).write.mode("errorifexists").partitionBy(folder).text(path)
