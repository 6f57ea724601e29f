"""Comma-separated line tables turned into typed rows, with the rejected lines kept aside.

Fields are split on the ASCII separator only, with trailing empty fields dropped, and text
fields are kept exactly as written. Integers follow ``strict_int``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import split_fields, strict_int, strip_cr, with_struct_columns
from tallyframe.sources.lines import distinct_lines


def with_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Distinct lines with ``_f``, their fields after one trailing CR is removed (split once per line)."""
    record = F.struct(split_fields(strip_cr(F.col("line")), sep).alias("_f"))
    return with_struct_columns(distinct_lines(lines), record, list(lines.columns))


def field(i: int):
    return F.get(F.col("_f"), i)


def or_fail(ok: Column) -> Column:
    """``ok``, but a line where it does not hold makes the job fail, naming its file and offset."""
    place = F.concat(F.lit("bad line in "), "file", F.lit(" at offset "), F.col("offset").cast("string"))
    return F.when(ok, True).otherwise(F.raise_error(place).cast("boolean"))


def read_delimited(
    lines: DataFrame,
    names: Sequence[str],
    int_fields: Sequence[str] = (),
    sep: str = ",",
    min_fields: int | None = None,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split lines into columns by position; return ``(rows, rejected)``.

    A line is accepted when it has at least ``min_fields`` fields (default: one per name)
    and every ``int_fields`` column parses as a strict 32-bit integer. Extra fields are
    ignored. ``rows`` keeps ``file`` and ``offset``; ``rejected`` holds the other lines as
    ``(file, offset, line)``, so each line is in exactly one output. With ``strict``, reading
    ``rows`` fails if a line is rejected, and names its file and offset.
    """
    need = len(names) if min_fields is None else min_fields
    parsed = with_fields(lines, sep)
    cols = []
    for i, name in enumerate(names):
        c = field(i)
        cols.append((strict_int(c) if name in int_fields else c).alias(name))
    typed = parsed.select("file", "offset", "line", F.size("_f").alias("_n"), *cols)
    ok = F.col("_n") >= need
    for name in int_fields:
        ok = ok & F.col(name).isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    rows = typed.where(or_fail(ok) if strict else ok).select("file", "offset", *names)
    rejected = typed.where(~ok).select("file", "offset", "line")
    return rows, rejected


def integer_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(value INT)`` for every distinct line that is a strict 32-bit integer.

    Other lines are skipped; with ``strict`` the first one found makes the job fail.
    """
    values = distinct_lines(lines).select("file", "offset", strict_int(strip_cr(F.col("line"))).alias("value"))
    ok = F.col("value").isNotNull()
    return values.where(or_fail(ok) if strict else ok).select("value")


def non_integer_lines(lines: DataFrame) -> DataFrame:
    """``(file, offset, line)`` of every distinct line that is not a strict 32-bit integer."""
    return distinct_lines(lines).where(strict_int(strip_cr(F.col("line"))).isNull()).select("file", "offset", "line")
