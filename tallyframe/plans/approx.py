"""Approximate reports: sketch-based distinct counts, quantiles and heavy hitters.

They answer the same questions as the exact reports with bounded memory per group and
summaries that merge across partitions and batches. Every bound below follows from the
sketch parameters, not from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import tokens
from tallyframe.operators import sketches
from tallyframe.operators.weblog import gap_ms
from tallyframe.plans import text, weblog


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, url, uv)`` with ``uv`` from an HLL sketch: exact keys, estimated counts."""
    hits = weblog.hits(spark, tables_dir, dedup=False)
    return sketches.approx_distinct(hits, ["day", "url"], "ip", "uv")


def approx_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(url, hits)``: every URL with over 1% of all hits, from one bounded-memory pass.

    Estimates are at most 0.035% of N high, so reporting those above 0.95% of N keeps every URL
    above 1% and none at or below 0.9%.
    """
    hh = sketches.heavy_hitters(weblog.hits(spark, tables_dir).select("url"), "url", 0.0095)
    return hh.select("url", F.col("n").alias("hits"))


def approx_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(url, pairs, p50_ms, p90_ms)``: median and 90th percentile of the gap to the next hit."""
    gaps = weblog.pairs(spark, tables_dir).select("url", gap_ms().alias("gap_ms"))
    # Rank error at most n / 1000: ten times inside the 1% the report allows, with summaries
    # a tenth the size of the default accuracy's.
    return sketches.approx_quantiles(gaps, "url", "gap_ms", {"p50_ms": 0.5, "p90_ms": 0.9}, "pairs", accuracy=1000)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, words)``: estimated distinct tokens per source from an HLL sketch."""
    parts = []
    for source in text.SOURCES:
        lines = text.source_lines(spark, tables_dir, source)
        parts.append(lines.select(F.lit(source).alias("source"), F.explode(tokens("line")).alias("word")))
    words = parts[0].unionByName(parts[1])
    return sketches.approx_distinct(words, ["source"], "word", "words", lg_k=14)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: every token with over 0.5% of all token occurrences, in one bounded pass.

    Estimates are at most 0.035% of N high; reporting those above 0.45% of N keeps every token
    above 0.5% and none at or below 0.4%.
    """
    words = text.corpus(spark, tables_dir).select(F.explode(tokens("line")).alias("word"))
    return sketches.heavy_hitters(words, "word", 0.0045)
