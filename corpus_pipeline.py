"""From raw documents to token ids of a training mix, one stored stage after the other.

Toxic documents go, of equal and of similar texts one stays, sources are mixed to their target
weights, and what is taken is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, exact_dedup, mixing, shingle_join, toxicity
from tallyframe.session import materialize, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, learned from the table ``labels``."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    return shingle_join.drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, up to 3 times."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document taken, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", "source", "text", bpe.encoder(spark, ranks)("text").alias("token_ids"))
    exact = bpe.decoder(spark, ranks)("token_ids") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", "token_ids", exact.alias("decodes_exactly"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
