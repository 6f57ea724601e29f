"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The driver reads the rank file and broadcasts its bytes (under 1 MB), so executors need no copy.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import table_path

# What the rank files are made for: contractions, then letters, digits or other signs, each
# with at most one space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the split pattern has a space or newline after another sign, so a text can be
# cut there, and each part encoded alone, without changing any id.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
PART_CHARS = 100_000


@lru_cache(maxsize=2)
def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding for the content of a tiktoken rank file, without special tokens."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``part_chars`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > part_chars:
        cut = SAFE_BOUNDARY.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of the whole text, special strings read as ordinary text."""
    if len(text) <= PART_CHARS:
        return encoding.encode_ordinary(text)
    return [i for part in safe_parts(text) for i in encoding.encode_ordinary(part)]


def encoder(spark: SparkSession, rank_file: str):
    """A column function from a text to its ids, ``array<int>``; a null text has no ids."""
    ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks.value)
        # As an array at once: the numbers of a whole batch would take ten times the space in lists.
        ids = [np.array(encode_text(encoding, t.as_py() or ""), np.int32) for t in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode


def decoder(spark: SparkSession, rank_file: str):
    """A column function from ids to the bytes they stand for; null ids give no bytes."""
    ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks.value)
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        parts = (values[a:b].tolist() for a, b in zip(offsets, offsets[1:]))
        return pa.array((encoding.decode_bytes(part) for part in parts), pa.binary())

    return decode


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` (the ids turned back into bytes) of each row.

    A null or empty text has an empty list and no bytes. Repeated rows and null ids stay as
    they are, an empty table gives an empty one, and other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    encoded = docs.select("doc_id", encoder(spark, rank_file)("text").alias("token_ids"))
    return encoded.withColumn("decoded", decoder(spark, rank_file)("token_ids"))


def token_id_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_documents(docs, rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
