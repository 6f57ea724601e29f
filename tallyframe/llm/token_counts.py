"""Token counts without token ids: pieces are counted once per distinct pre-token.

A byte-level BPE tokenizer never merges across a space that follows another sign. The text from
one such space to the next, a word with what is attached to it, is therefore a pre-token whose
number of pieces does not depend on its surroundings. A text's token count is the sum, over its
distinct pre-tokens, of their frequency times their number of pieces.

One pass over the texts gathers all distinct pre-tokens, and each is given to the tokenizer once.
A second pass takes the frequencies of each document and looks up the ``FREQUENT`` most common
pre-tokens, which every task holds. What is left, mostly names and numbers, is joined to the stored
piece counts by a shuffle. No key of that join is frequent.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.session import materialize, table_path

PRE_TOKEN_START = re.compile(r"(?<=\S)(?= )")
# Pre-tokens that every task holds, at most so many and none longer than so many characters.
FREQUENT = 262_144
FREQUENT_LENGTH = 64
# Characters of text whose pre-tokens are gathered before they are passed on.
GATHERED_CHARS = 1 << 20
TEXTS_AT_ONCE = 1000
TOKENS_AT_ONCE = 10_000
TOKEN_LIMIT = 512
GATHERED = pa.schema({"token": pa.string(), "n": pa.int64()})


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pre-tokens with their frequency, each once per ``GATHERED_CHARS`` of text."""
    counts, chars = Counter(), 0
    for batch in batches:
        for value in batch["text"]:
            text = value.as_py()
            counts.update(PRE_TOKEN_START.split(text))
            chars += len(text)
            if chars >= GATHERED_CHARS:
                yield pa.RecordBatch.from_pydict({"token": list(counts), "n": list(counts.values())}, GATHERED)
                counts, chars = Counter(), 0
    yield pa.RecordBatch.from_pydict({"token": list(counts), "n": list(counts.values())}, GATHERED)


def count_pieces(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(token, n, pieces)``: every distinct pre-token of the column ``text``, its frequency and pieces.

    The driver broadcasts the tokenizer file, whose size the vocabulary bounds.
    """
    content = texts.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every core has a task already; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for start in range(0, batch.num_rows, TOKENS_AT_ONCE):
                part = batch.slice(start, TOKENS_AT_ONCE)
                encoded = tokenizer.encode_batch_fast(part["token"].to_pylist(), add_special_tokens=False)
                yield part.append_column("pieces", pa.array([len(e) for e in encoded], pa.int64()))

    distinct = texts.select("text").mapInArrow(_gather, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(tokenize, "token string, n long, pieces long")


def least_frequency(pieces: DataFrame, most: int) -> int:
    """The smallest frequency ``n`` that, with all higher ones, at most ``most`` rows of ``pieces`` have.

    Only how many rows have each frequency is brought together, so no task ranks the rows.
    """
    rows, least = 0, 1 << 62
    for n, count in pieces.groupBy("n").count().orderBy(F.desc("n")).limit(most).collect():
        rows += count
        if rows > most:
            break
        least = n
    return least


def split_counts(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """``texts`` with ``known``, the pieces of frequent pre-tokens, and the others with their frequencies.

    These are in the arrays ``rare`` and ``times``. At most ``FREQUENT`` short rows of ``pieces`` are collected.
    """
    short = pieces.where(F.length("token") <= FREQUENT_LENGTH)
    chosen = short.where(F.col("n") >= least_frequency(short, FREQUENT)).select("token", "pieces").toArrow()
    frequent = texts.sparkSession.sparkContext.broadcast(dict(zip(chosen["token"].to_pylist(), chosen["pieces"].to_pylist(), strict=True)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = frequent.value
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            known, rare, times = [], [], []
            for text in batch["text"].to_pylist():
                counts = Counter(PRE_TOKEN_START.split(text))
                others = [t for t in counts if t not in pieces_of]
                rare.append(others)
                times.append([counts.pop(t) for t in others])
                known.append(sum([n * pieces_of[t] for t, n in counts.items()]))
            found = {"known": pa.array(known, pa.int64()), "rare": pa.array(rare, pa.list_(pa.string())), "times": pa.array(times, pa.list_(pa.int64()))}
            columns = {name: batch[name] for name in batch.schema.names if name != "text"} | found
            yield pa.RecordBatch.from_pydict(columns)

    kept = [f for f in texts.schema.fields if f.name != "text"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return texts.mapInArrow(look_up, f"{schema}, known long, rare array<string>, times array<long>")


def count_document_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each row.

    A null or empty text counts 0 bytes and 0 tokens. Repeated rows and null ids stay as they
    are, an empty table gives an empty one, and other columns of ``docs`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = materialize(count_pieces(docs.select(text.alias("text")), tokenizer_file), "piece-counts")
    # Rows are numbered before they are stored, so repeated ids stay apart and keep their number.
    row, n_bytes = F.monotonically_increasing_id(), F.octet_length(text).cast("long")
    sized = docs.select(row.alias("row"), "doc_id", n_bytes.alias("n_bytes"), text.alias("text"))
    rows = materialize(split_counts(sized, pieces), "pre-token-frequencies")
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("t")).select("row", F.col("t.rare").alias("token"), "t.times")
    sums = rare.join(pieces.select("token", "pieces"), "token").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("others"))
    n_tokens = F.col("known") + F.coalesce("others", F.lit(0))
    counted = rows.select("row", "doc_id", "n_bytes", "known").join(sums, "row", "left")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 512 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_document_tokens(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_file)
