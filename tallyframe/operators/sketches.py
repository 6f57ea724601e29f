"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), which stay exact while
a group holds few values and merge across partitions. Quantiles use ``percentile_approx``,
whose summaries merge with a rank error of at most ``1/accuracy``. Heavy hitters use
``approx_top_k``, which keeps a fixed number of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 12


def approx_distinct(df: DataFrame, keys: list[str], col: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(keys..., out)``: estimated distinct ``col`` values per key from an HLL sketch.

    With ``lg_k = 12`` the relative standard error is about 1.6%; groups with few values are
    counted exactly, since the sketch keeps a plain list of hashes until it fills.
    """
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(out))


def approx_quantiles(
    df: DataFrame, key: str, col: str, probs: dict[str, float], count_as: str, accuracy: int = 10000
) -> DataFrame:
    """``(key, count_as, <name>...)``: the exact count and approximate quantiles per key.

    Each quantile is a value of ``col`` whose rank is within ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(F.col(col), [float(p) for p in probs.values()], accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_as), q.alias("_q"))
    return agg.select(key, count_as, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def heavy_hitters(df: DataFrame, col: str, report_share: float, tracked: int = 10_000) -> DataFrame:
    """``(col, n)``: items whose estimated count exceeds ``report_share`` of all non-NULL rows.

    One pass with Spark's frequent-items sketch, which keeps at most ``tracked`` counters however many
    items there are. Estimates are never below the exact count, and above it by at most ``3.5 / tracked``
    of all rows.
    """
    most = min(tracked, int(1 / report_share) * 2 + 1)
    summary = df.where(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("rows"), F.call_function("approx_top_k", F.col(col), F.lit(most), F.lit(tracked)).alias("top"))
    items = summary.select("rows", F.inline("top"))
    return items.where(F.col("count") > report_share * F.col("rows")).select(F.col("item").alias(col), F.col("count").alias("n"))
