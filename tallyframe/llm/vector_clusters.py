"""Clusters of vectors around centroids, searched from coarse to fine.

The Walsh-Hadamard transform keeps distances, up to a factor, and needs only additions. Its first
coefficients say most about smooth differences. A search adds up squared differences of these first
and gives up a centroid as soon as its sum is above the whole distance of another one.
Components are whole numbers, so every distance and every mean is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.integer_vectors import as_matrix, is_complete, moved, total_by_group, whole_numbers
from tallyframe.session import materialize, table_path


@dataclass(frozen=True)
class Clustering:
    """How vectors are scaled and clustered; ``size`` is a power of two."""

    size: int = 64
    clusters: int = 40
    scale: int = 256
    rounds: int = 5
    seed: int = 2

    @property
    def below(self) -> int:
        """Scaled components stay under this, so that squared distances of transforms fit into 63 bits."""
        return 1 << (61 - 2 * (self.size.bit_length() - 1)) // 2


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, by additions only; applied twice it gives the row times its length."""
    n, size = rows.shape
    step = 1
    while step < size:
        halves = rows.reshape(n, size // (2 * step), 2, step)
        a, b = halves[:, :, 0], halves[:, :, 1]
        rows = np.stack((a + b, a - b), axis=2).reshape(n, size)
        step *= 2
    return rows


def coarse_to_fine(size: int) -> np.ndarray:
    """Places of the transform's coefficients, ordered by how often their pattern changes its sign."""
    patterns = walsh_hadamard(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=0) != 0).sum(0), kind="stable")


def coefficients(vectors: np.ndarray) -> np.ndarray:
    return walsh_hadamard(vectors)[:, coarse_to_fine(vectors.shape[1])]


def components(coarse_first: np.ndarray) -> np.ndarray:
    """The vectors with these coefficients."""
    size = coarse_first.shape[1]
    return walsh_hadamard(coarse_first[:, np.argsort(coarse_to_fine(size))]) // size


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the nearest centroid (the lowest of equals) and the squared distance.

    Both are given by their coefficients, coarse ones first. The centroid that leads after the first
    few bounds the distance. Only centroids whose sum is strictly above that bound are given up, and
    all coefficients count for the others.
    """
    size = vectors.shape[1]
    seen = min(4, size)
    partial = sum((np.subtract.outer(vectors[:, i], centroids[:, i]) ** 2 for i in range(1, seen)), np.subtract.outer(vectors[:, 0], centroids[:, 0]) ** 2)
    bound = ((vectors - centroids[partial.argmin(1)]) ** 2).sum(1)
    row, centroid = np.nonzero(partial <= bound[:, None])
    distance = partial[row, centroid]
    while seen < size:
        more = slice(seen, 2 * seen)
        distance = distance + ((vectors[:, more][row] - centroids[:, more][centroid]) ** 2).sum(1)
        left = distance <= bound[row]
        row, centroid, distance = row[left], centroid[left], distance[left]
        seen *= 2
    complete = np.full(partial.shape, np.iinfo(np.int64).max)
    complete[row, centroid] = distance
    return complete.argmin(1), complete.min(1) // size


def cluster_vectors(rows: DataFrame, how: Clustering = Clustering()) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of each vector, and the centroids, all of them scaled.

    The first centroids are those vectors whose ids have the smallest hashes, so reruns agree; of fewer
    vectors than clusters, each is one. Rows are left out if ``embedding`` is null, has another size than
    ``how.size``, or holds a null or a number that is not finite. Repeated rows count as often as they
    stand there, null ids stay, an empty table gives an empty one, and other columns are not read. A
    component so large that distances would overflow is an error.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = coefficients(as_matrix(batch.column("vector"), how.size, how.below))
            offsets = np.arange(0, matrix.size + 1, how.size, dtype=np.int32)
            vectors = pa.ListArray.from_arrays(offsets, matrix.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), vectors], ["vec_id", "vector"])

    usable = rows.where(is_complete(F.col("embedding"), how.size))
    scaled = usable.select("vec_id", whole_numbers(F.col("embedding"), how.scale).alias("vector"))
    id_type = scaled.schema["vec_id"].dataType.simpleString()
    vectors = materialize(scaled.mapInArrow(transform, f"vec_id {id_type}, vector array<long>"), "cluster-vectors")

    order = F.sha2(F.concat(F.lit(f"{how.seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(how.clusters).collect()
    centroids = components(np.array([r["vector"] for r in first], np.int64).reshape(-1, how.size))

    def read(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, how.size)

    for _ in range(how.rounds if first else 0):

        def assign(matrix: np.ndarray, targets: np.ndarray = coefficients(centroids)) -> tuple[np.ndarray, np.ndarray]:
            return matrix, nearest_centroids(matrix, targets)[0]

        sums, sizes = total_by_group(vectors, read, assign, centroids.shape)
        centroids = moved(centroids, components(sums), sizes)
    targets = coefficients(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest_centroids(read(batch.column("vector")), targets)
                columns = [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(label, f"vec_id {id_type}, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector in the table ``embeddings``, with its distance and the sums of distances."""
    rows, centroids = cluster_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    rows = materialize(rows, "vector-clusters")
    sums = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = (hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist())
    about = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
