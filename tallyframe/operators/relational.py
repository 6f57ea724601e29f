"""Relational operators: filters, sorts, top-k, grouping, joins, unions and maxima.

Joins are left to Catalyst and adaptive execution, which pick broadcast or sort-merge from
runtime sizes and split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.sequence import KeyedSequence
from tallyframe.session import materialize


def filter_above(df: DataFrame, col: str, threshold: int = 3) -> DataFrame:
    """Rows whose ``col`` is strictly above ``threshold``; duplicates kept."""
    return df.where(F.col(col) > threshold)


def sort_values(df: DataFrame, col: str) -> DataFrame:
    """All rows in ascending order of ``col`` across the whole result (range-partitioned sort)."""
    return df.orderBy(F.asc(col))


def top_k_distinct(df: DataFrame, col: str, k: int = 3) -> DataFrame:
    """``(rank, col)``: the ``k`` largest distinct non-NULL values, in descending order.

    Repeats are dropped in each partition first, and only ``k`` values per partition reach the
    final step.
    """
    top = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(F.desc(col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(col))).cast("int")
    return top.select(rank.alias("rank"), col).orderBy("rank")


def group_list_sum(df: DataFrame, key: str, value: str, order_by: Sequence[str]) -> DataFrame:
    """``(key, <value>s, total)``: every value of a key in ``order_by`` order, and their BIGINT sum.

    The list is one row per key by definition, so a key's list must fit one row; the sum is
    computed separately with a map-side combine.
    """
    item = F.struct(*[F.col(c) for c in order_by], F.col(value).alias("_v"))
    agg = df.groupBy(key).agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.sum(F.col(value).cast("bigint")).alias("total"),
    )
    return agg.select(key, F.transform("_items", lambda s: s["_v"]).alias(f"{value}s"), "total")


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, total: str = "total") -> DataFrame:
    """``(keys..., total, lines)``: BIGINT sum of ``value`` and row count per key."""
    return df.groupBy(*keys).agg(
        F.sum(F.col(value).cast("bigint")).alias(total), F.count(F.lit(1)).alias("lines")
    )


def join_tables(left: DataFrame, right: DataFrame, left_on: str, right_on: str, select: Sequence[Column]) -> DataFrame:
    """Inner equi-join, many-to-many, on one key per side; returns the ``select`` columns."""
    return left.join(right, left[left_on] == right[right_on], "inner").select(*select)


def look_up(df: DataFrame, side: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """``df`` with the columns of every matching row of a side table, or NULLs if there is none.

    Spark gives a small side table to every task and joins a large one by a shuffle.
    """
    return df.join(side, on, "left")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate datasets by column name, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def global_max(df: DataFrame, col: str) -> DataFrame:
    """``(max_value, max_number)`` over all elements of an array column.

    ``max_value`` ranks NaN above every number; ``max_number`` ignores NaN. Each row first
    reduces its own array, then a two-phase aggregate combines the row maxima.
    """
    arr = F.col(col)
    numbers = F.filter(arr, lambda x: ~F.isnan(x))
    return df.agg(
        F.max(F.array_max(arr)).alias("max_value"),
        F.max(F.array_max(numbers)).alias("max_number"),
    )


def secondary_sort(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Each key's rows together in one partition, ordered by ``order_by`` within the key."""
    return df.repartition(key).sortWithinPartitions(key, *order_by)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Each distinct record once (over ``cols``, or all columns)."""
    return (df.select(*cols) if cols else df).distinct()


def chained_filter_sum(
    df: DataFrame, key: str, value: str, cap: int = 10000, below: int = 100, key_len_below: int = 3
) -> DataFrame:
    """``(key, total)``: values at most ``cap``, then below ``below``, summed per exact key as
    BIGINT; keys kept when their length, trimmed of U+0000..U+0020 at both ends, is under
    ``key_len_below``. The output shows the untrimmed key.

    Written as four steps; Catalyst merges the two value filters and moves the key filter
    below the aggregate, so rejected keys are dropped before the shuffle.
    """
    kept = df.where(F.col(value) <= cap).where(F.col(value) < below)
    sums = kept.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias("total"))
    trimmed = F.regexp_replace(F.col(key), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
    return sums.where(F.length(trimmed) < key_len_below)


def rank_by_average(rows: DataFrame, group: str, name: str, value: str, count: str, members: str) -> DataFrame:
    """``(group, name, count, average, rank, members)``: each name's average of an integer, ranked in its group.

    The highest average has rank 1, equal ones share a rank, and the ranks behind them are skipped.
    Averages are compared exactly: by their whole part, then by the rest as a fraction of the count.
    Names are counted per average first, and a group with very many averages is cut into ranges.
    """
    sums = rows.groupBy(group, name).agg(F.count(F.lit(1)).alias(count), F.sum(value).alias("_total"))
    rest = F.pmod("_total", F.col(count))
    # Two fractions whose counts are below a billion differ by at least one part in 10**18.
    parts = F.expr(f"CAST(_rest AS DECIMAL(10, 0)) * 1000000000000000000 div `{count}`")
    whole = F.expr(f"(_total - _rest) div `{count}`")
    averages = materialize(sums.withColumn("_rest", rest).withColumns({"_whole": -whole, "_part": -parts}).drop("_rest"), "averages")
    level = [group, "_whole", "_part"]
    levels = KeyedSequence(averages.groupBy(*level).agg(F.count(F.lit(1)).alias("_n")), group, level[1:])
    ranks = levels.with_running_sum("_n", "_through").result().select(*level, (F.col("_through") - F.col("_n") + 1).alias("rank"))
    sizes = averages.groupBy(group).agg(F.count(F.lit(1)).alias(members))
    ranked = averages.join(ranks, level).join(sizes, group)
    return ranked.select(group, name, count, (F.col("_total") / F.col(count)).alias("average"), "rank", members)
