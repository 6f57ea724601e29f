"""Vectors of whole numbers, and exact sums of them per group, for clustering without rounding."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From vectors, one a row, to parts of them and the number of the group that each part is in.
Assign = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, ``array<long>``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_complete(vector: Column, size: int) -> Column:
    """Whether the vector has exactly ``size`` components, all of them finite numbers."""
    infinity = F.lit(float("inf"))
    return (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity))


def as_matrix(vectors: pa.Array, size: int, below: int) -> np.ndarray:
    """The vectors of an Arrow column as rows; larger components than exact sums allow are an error."""
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    if len(matrix) and (matrix.max() >= below or matrix.min() <= -below):
        raise ValueError(f"a scaled vector component is not within {below}, so distances would overflow")
    return matrix


def group_sums(groups: np.ndarray, parts: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sizes of ``number`` groups, in 64-bit integers."""
    sizes = np.bincount(groups, minlength=number)
    sums = np.zeros((number, parts.shape[1]), np.int64)
    found = np.flatnonzero(sizes)
    if len(found):
        starts = np.cumsum(sizes)[found] - sizes[found]
        sums[found] = np.add.reduceat(parts[np.argsort(groups, kind="stable")], starts)
    return sums, sizes


def total_by_group(vectors: DataFrame, read: Callable[[pa.Array], np.ndarray], assign: Assign, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sizes over all rows of ``vectors``, for ``shape`` = (groups, components).

    Every task adds up its own rows first, so a group with most rows costs no more than others,
    and the driver gets one number per group and component.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(shape, np.int64), np.zeros(shape[0], np.int64)
        for batch in batches:
            if batch.num_rows:
                parts, groups = assign(read(batch.column("vector")))
                more, members = group_sums(groups, parts, shape[0])
                sums, sizes = sums + more, sizes + members
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()), pa.array(np.repeat(sizes, shape[1]))], ["place", "total", "n"])

    totals = vectors.select("vector").mapInArrow(add, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    rows = totals.toPandas().sort_values("place")
    if rows.empty:
        return np.zeros(shape, np.int64), np.zeros(shape[0], np.int64)
    return rows["total"].to_numpy(np.int64).reshape(shape), rows["n"].to_numpy(np.int64).reshape(shape)[:, 0]


def moved(centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The floor of each group's mean; a centre without members stays where it is."""
    return np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centres)
