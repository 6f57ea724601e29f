"""Generated float vectors: ``n`` uniform values in [0, 1) cut into ``chunks`` rows.

The values are computed from a hash of the seed and the position, so the same parameters give
the same vectors however Spark partitions the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_vectors(spark: SparkSession, n: int = 100, chunks: int = 2, seed: int = 42) -> DataFrame:
    """``(start BIGINT, values ARRAY<FLOAT>)``: chunks of ``n // chunks`` values, the last one
    taking the remainder; ``start`` is the position of a chunk's first value."""
    if not 1 <= chunks <= n:
        raise ValueError("need 1 <= chunks <= n")
    size = n // chunks
    ids = spark.range(n)
    # The first 24 bits of md5("seed:position"), scaled to [0, 1).
    bits = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"))), 1, 6), 16, 10)
    value = (bits.cast("double") / F.lit(float(1 << 24))).cast("float")
    chunk = F.least(F.floor(F.col("id") / F.lit(size)), F.lit(chunks - 1))
    items = ids.select(chunk.alias("chunk"), F.struct(F.col("id"), value.alias("v")).alias("item"))
    grouped = items.groupBy("chunk").agg(F.sort_array(F.collect_list("item")).alias("_items"))
    return grouped.select(
        (F.col("chunk") * F.lit(size)).cast("bigint").alias("start"),
        F.transform("_items", lambda s: s["v"]).alias("values"),
    )
