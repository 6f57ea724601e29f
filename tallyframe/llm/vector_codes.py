"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers and every distance is exact. Dot products come from floating-point
matrix products, which are fast but exact only below 2**53. So each number is split into two
limbs of 15 bits, whose products stay below that, and the limbs' products are put together in
64-bit integers.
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

LIMB_BITS = 15


@dataclass(frozen=True)
class CodeLayout:
    """How vectors are scaled and cut, and how codebooks are learned.

    ``entries`` is at most 256, since a code has one byte for each part.
    """

    size: int = 64
    parts: int = 8
    entries: int = 16
    scale: int = 4096
    rounds: int = 6

    @property
    def width(self) -> int:
        return self.size // self.parts

    @property
    def below(self) -> int:
        """Scaled components stay under this, so that a vector's squared distance fits into 63 bits."""
        return 1 << min(2 * LIMB_BITS, (61 - self.size.bit_length()) // 2)


def limbs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Low and high limb of numbers within 2**30, as floats; ``low + high * 2**15`` is the number."""
    return (numbers & (1 << LIMB_BITS) - 1).astype(np.float64), (numbers >> LIMB_BITS).astype(np.float64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of ``a`` with those of ``b``, exact while they fit into 64 bits.

    A product of limbs is at most 2**30, so sums of up to 2**23 of them are exact in floats.
    """
    low_a, high_a = limbs(a)
    low_b, high_b = limbs(b)
    low, high = (low_a @ low_b.T).astype(np.int64), (high_a @ high_b.T).astype(np.int64)
    middle = (low_a @ high_b.T).astype(np.int64) + (high_a @ low_b.T).astype(np.int64)
    return low + (middle << LIMB_BITS) + (high << 2 * LIMB_BITS)


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the number of the nearest entry (the lowest of equals) and the squared distance.

    ``codebooks`` has the axes part, entry and component.
    """
    parts = vectors.reshape(len(vectors), len(codebooks), -1)
    codes = np.empty(parts.shape[:2], np.int64)
    errors = np.empty(parts.shape[:2], np.int64)
    for p, book in enumerate(codebooks):
        part = parts[:, p]
        distances = (book * book).sum(1) - 2 * exact_products(part, book)
        codes[:, p] = distances.argmin(1)
        errors[:, p] = distances.min(1) + (part * part).sum(1)
    return codes, errors


def learn_codebooks(vectors: DataFrame, layout: CodeLayout) -> np.ndarray:
    """Codebooks that start as the vectors with the smallest ids and move to their parts' means.

    ``vectors`` has ``vec_id`` and ``vector``. Of fewer vectors than entries, all are entries.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(layout.entries).collect()
    start = np.array([r["vector"] for r in first], np.int64).reshape(len(first), layout.parts, layout.width)
    codebooks = start.transpose(1, 0, 2)
    shape = (layout.parts * len(first), layout.width)
    for _ in range(layout.rounds if first else 0):

        def assign(matrix: np.ndarray, books: np.ndarray = codebooks) -> tuple[np.ndarray, np.ndarray]:
            codes, _ = nearest_entries(matrix, books)
            return matrix.reshape(-1, layout.width), (codes + np.arange(layout.parts) * books.shape[1]).ravel()

        sums, sizes = total_by_group(vectors, lambda a: as_matrix(a, layout.size, layout.below), assign, shape)
        codebooks = moved(codebooks.reshape(shape), sums, sizes).reshape(codebooks.shape)
    return codebooks


def compress_vectors(rows: DataFrame, layout: CodeLayout = CodeLayout()) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` of each vector, and the codebooks.

    ``code`` has one byte for each part, and ``error`` is the squared distance of the scaled vector
    to what its code stands for. Rows are left out if ``embedding`` is null, has another size than
    ``layout.size``, or holds a null or a number that is not finite. Repeated rows count as often as
    they stand there, null ids and labels stay, an empty table gives an empty one, and other columns
    are not read. A component so large that distances would overflow is an error.
    """
    usable = rows.where(is_complete(F.col("embedding"), layout.size))
    scaled = usable.select("vec_id", "label", whole_numbers(F.col("embedding"), layout.scale).alias("vector"))
    vectors = materialize(scaled, "code-vectors")
    codebooks = learn_codebooks(vectors, layout)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = nearest_entries(as_matrix(batch.column("vector"), layout.size, layout.below), codebooks)
                code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
                columns = [batch.column("vec_id"), batch.column("label"), code, pa.array(errors.sum(1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id {vec_id}, label {label}, code binary, error long"), codebooks


def restore_vectors(codes: DataFrame, codebooks: np.ndarray, layout: CodeLayout = CodeLayout()) -> DataFrame:
    """``codes`` with the approximate vector that each code stands for, in the column ``embedding``."""
    books = codebooks / layout.scale

    @F.arrow_udf("array<double>")
    def restore(code: pa.Array) -> pa.Array:
        return pa.array([None if c.as_py() is None else books[np.arange(len(books)), list(c.as_py())].ravel() for c in code], pa.list_(pa.float64()))

    return codes.withColumn("embedding", restore("code"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector in the table ``embeddings``, with its error and that of its label."""
    codes, codebooks = compress_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    codes = materialize(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
