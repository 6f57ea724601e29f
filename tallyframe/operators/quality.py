"""Data-quality operators: drop malformed lines, and count lines with too many or too few fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import split_fields, strict_int, strip_cr, with_struct_columns
from tallyframe.operators.text import field_count_audit

__all__ = ["drop_malformed", "field_count_audit"]


def drop_malformed(
    df: DataFrame, col: str = "line", min_fields: int = 1, sep: str = " ", int_fields: Sequence[int] = ()
) -> DataFrame:
    """Rows whose ``col`` has at least ``min_fields`` fields and whose fields at the positions
    ``int_fields`` are strict 32-bit integers; other rows are dropped. Columns are unchanged."""

    def checks(c):
        f = split_fields(strip_cr(c), sep)
        ok = F.size(f) >= min_fields
        for i in int_fields:
            ok = ok & strict_int(F.get(f, i)).isNotNull()
        return F.struct(F.coalesce(ok, F.lit(False)).alias("_ok"))

    checked = with_struct_columns(df, checks(F.col(col)), list(df.columns))
    return checked.where("_ok").drop("_ok")
