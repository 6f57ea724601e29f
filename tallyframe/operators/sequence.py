"""Ordered scans per key (next row, previous row, carry a value forward, running sum) that stay balanced under skew.

A window partitioned by key sends every row of a key to one task, so a client with a third of
all hits would make one task do a third of the job. Here the rows are first laid out in ranges of
``(key, order)``, which cut a key of any size wherever a range is full. Windows run per key and
range, and each range gets what it needs from the ones before or after it: one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import materialize


class KeyedSequence:
    """Rows of ``df`` ordered by ``order`` within each value of ``key``.

    The ranges are stored in the work folder, so that every later step sees the same ones. Rows
    that are equal in ``key`` and ``order`` stay in one range. ``partitions`` is the number of ranges and
    of the tasks that scan them; without it, Spark chooses both.
    """

    def __init__(self, df: DataFrame, key: str, order: Sequence[str], partitions: int | None = None):
        self.key = key
        self.order = list(order)
        self.partitions = partitions
        laid_out = df.repartitionByRange(*([partitions] if partitions else []), key, *order).withColumn("_range", F.spark_partition_id())
        self.rows = materialize(laid_out, "sequence")

    @property
    def window(self) -> Window:
        return Window.partitionBy(self.key, "_range").orderBy(*self.order)

    def _together(self) -> DataFrame:
        """The rows, those of a range and key in one task."""
        return self.rows.repartition(self.partitions, self.key, "_range") if self.partitions else self.rows

    def _complete(self, near: Column, value: Column, pick, across) -> DataFrame:
        """The rows with ``_near``: the window value ``near``, or if it is NULL, that of another range.

        ``pick`` (min or max) takes the first or last ``value`` of a range in order, and ``across`` the one
        to hand to each range from the picked ones of all ranges. It counts for rows of its own key only.
        """
        edge = F.struct(F.col(self.key).alias("key"), F.struct(*self.order).alias("at"), value.alias("value"))
        picked = self.rows.groupBy("_range").agg(pick(F.when(value.isNotNull(), edge)).alias("_edge"))
        handed = F.broadcast(picked.select("_range", across("_edge").alias("_edge")))
        same_key = F.when(F.col("_edge.key").eqNullSafe(F.col(self.key)), F.col("_edge.value"))
        rows = self._together().withColumn("_near", near).join(handed, "_range")
        return rows.withColumn("_near", F.coalesce("_near", same_key)).drop("_edge")

    def with_neighbor(self, carry: Sequence[str], prefix: str, previous: bool = False) -> KeyedSequence:
        """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the key's next row in order
        (or previous row with ``previous=True``), NULL on the key's last (first) row.
        """
        shift, pick = (F.lag, F.max) if previous else (F.lead, F.min)
        value, ranges = F.struct(*carry), Window.orderBy("_range")
        rows = self._complete(shift(value).over(self.window), value, pick, lambda edge: shift(edge).over(ranges))
        self.rows = rows.withColumns({prefix + c: F.col("_near")[c] for c in carry}).drop("_near")
        return self

    def with_filled(self, value: str, name: str) -> KeyedSequence:
        """Add ``name``: the last non-NULL ``value`` at or before each row of its key."""
        so_far = self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        last = F.last(value, ignorenulls=True).over(so_far)
        rows = self._complete(last, F.col(value), F.max, lambda edge: F.last(edge, ignorenulls=True).over(before))
        self.rows = rows.withColumnRenamed("_near", name)
        return self

    def with_running_sum(self, value: str, name: str) -> KeyedSequence:
        """Add ``name``: the sum of ``value`` over the key's rows up to and including each row.

        Keys are never null. Each range hands on one sum per key in it.
        """
        sums = self.rows.groupBy(self.key, "_range").agg(F.sum(value).alias("_sum"))
        earlier = Window.partitionBy(self.key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        before = sums.select(self.key, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
        here = F.sum(value).over(self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        rows = self._together().withColumn(name, here).join(before, [self.key, "_range"])
        self.rows = rows.withColumn(name, F.col(name) + F.col("_before")).drop("_before")
        return self

    def result(self) -> DataFrame:
        return self.rows.drop("_range")
