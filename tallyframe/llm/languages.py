"""Language of a text: the nearest of several centroids per language.

A text becomes a vector of its runs of one to three letters, hashed into a fixed number of places
and weighted by how few labelled texts have them. A language is seldom one cloud of such vectors
(short and long texts, prose and lists differ), so it has several centroids, found by clustering its
labelled texts. The nearest centroid by cosine names the language. A text that is further from it
than the labelled texts around it were is marked as rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import table_path

UNKNOWN = "und"
BLOCK_LETTERS = 1 << 20
ROWS_AT_ONCE = 256
SAMPLE_SHARES = 60
MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageSettings:
    """``features`` is a power of two; ``sample``, a multiple of 60, bounds the labelled texts per language that are clustered.

    Weights of letter runs are counted over all labelled texts. ``outliers`` is the share of a
    centroid's own texts that its radius leaves out.
    """

    features: int = 4096
    centroids: int = 4
    sample: int = 600
    rounds: int = 10
    outliers: float = 0.005


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter or a mark on one."""
    return np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)])


def letter_runs(text: str, features: int) -> np.ndarray:
    """How often the text has each run of one to three letters, by hashed place.

    Case is ignored, and whatever stands between words counts as one space. Long texts are
    counted block by block; the last two signs of a block begin the next one, so no run is lost.
    """
    counts = np.zeros(features, np.int64)
    shift = np.uint32(33 - features.bit_length())
    last = np.full(1, 32, np.uint32)
    for start in range(0, len(text) + 1, BLOCK_LETTERS):
        block = text[start : start + BLOCK_LETTERS].lower() + " " * (start + BLOCK_LETTERS > len(text))
        signs = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        signs = np.concatenate([last, np.where(letter_table()[signs], signs, np.uint32(32))])
        repeated = (signs[1:] == 32) & (signs[:-1] == 32)
        repeated[: len(last) - 1] = False
        signs = np.concatenate([signs[:1], signs[1:][~repeated]])
        runs = np.zeros(len(signs), np.uint32)
        for n, mixer in enumerate(MIXERS):
            runs = runs[: len(signs) - n] + signs[n:] * mixer
            new = runs[max(0, len(last) - n) :]
            counts += np.bincount((new ^ new >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> shift, minlength=features)
        last = signs[-2:]
    return counts


def text_vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """One vector of length 1 per text; frequent runs count by the logarithm of their number."""
    vectors = np.array([np.log1p(letter_runs(t, len(weights))) * weights for t in texts], np.float32).reshape(-1, len(weights))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of letter runs, and for each centroid its language, vector and least cosine."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def run_weights(texts: DataFrame, features: int) -> np.ndarray:
    """Inverse document frequencies over all ``texts``; every task adds up its own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, number = np.zeros(features, np.int64), 0
        for batch in batches:
            number += len(batch)
            for text in batch["text"]:
                found += letter_runs(text, features) > 0
        yield pd.DataFrame({"place": np.arange(features + 1), "n": np.append(found, number)})

    rows = texts.select("text").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(features + 1, np.int64)
    found[rows["place"]] = rows["n"]
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1


def cluster_language(vectors: np.ndarray, settings: LanguageSettings) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of one language's vectors, and the cosine that all but a few members reach."""
    centroids = vectors[: settings.centroids]
    for _ in range(settings.rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.array([vectors[nearest == c].sum(0) for c in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(1)
    radii = [np.quantile(cosines[nearest == c, c], settings.outliers) if (nearest == c).any() else 1.0 for c in range(len(centroids))]
    return centroids, np.array(radii)


def learn_languages(labelled: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """A model from the columns ``text`` and ``lang``; rows without a letter or a language teach nothing.

    Up to ``settings.sample`` different texts per language are clustered, chosen by their hashes. Without labelled rows the model knows no language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text", F.xxhash64("text").alias("hash"))
    weights = run_weights(labelled, settings.features)
    # Every share of the hashes gives its smallest ones, so that no task has to rank all of a language.
    smallest = F.row_number().over(Window.partitionBy("lang", F.pmod("hash", F.lit(SAMPLE_SHARES))).orderBy("hash"))
    ranked = labelled.select("lang", "hash").distinct().withColumn("n", smallest)
    chosen = ranked.where(F.col("n") <= settings.sample // SAMPLE_SHARES).drop("n")
    sample = labelled.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [v.tobytes() for v in text_vectors(batch["text"].tolist(), weights)]
            yield pd.DataFrame({"lang": batch["lang"], "hash": batch["hash"], "vector": found})

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hash")
        found = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(len(rows), -1)
        centroids, radii = cluster_language(found, settings)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centroids], "radius": radii})

    learned = sample.mapInPandas(vectors, "lang string, hash long, vector binary").groupBy("lang")
    rows = learned.applyInPandas(cluster, "lang string, centroid binary, radius double").toPandas().sort_values(["lang", "centroid"])
    centroids = np.frombuffer(b"".join(rows["centroid"]), np.float32).reshape(-1, settings.features)
    return LanguageModel(weights, rows["lang"].tolist(), centroids, rows["radius"].to_numpy(np.float64))


def name_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language`` (``language``, ``cosine``, ``rejected``) in place of their other columns but ``doc_id``.

    A text that is null or has no letter, or any text if the model knows no language, has the language
    ``und``, cosine 0 and is rejected. Otherwise ``language`` is that of the nearest centroid, also if it
    is rejected for being too far away. Rows, repeated ones and null ids too, stay as they are.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, cosine double, rejected boolean")
    def name(texts: pd.Series) -> pd.DataFrame:
        learned = known.value
        found = np.full(len(texts), -1)
        cosines = np.zeros(len(texts))
        readable = np.flatnonzero(texts.notna()) if learned.languages else []
        for start in range(0, len(readable), ROWS_AT_ONCE):
            rows = readable[start : start + ROWS_AT_ONCE]
            near = text_vectors(texts.iloc[rows].tolist(), learned.weights) @ learned.centroids.T
            found[rows], cosines[rows] = near.argmax(1), near.max(1)
        languages = np.array([*learned.languages, UNKNOWN], object)[found]
        rejected = cosines < np.append(learned.radii, 2.0)[found]
        return pd.DataFrame({"language": languages, "cosine": np.clip(cosines, 0, 1), "rejected": rejected})

    return docs.select("doc_id", name(F.when(has_letter(F.col("text")), F.col("text"))).alias("named")).select("doc_id", "named.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return name_languages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("cosine").alias("score"), "rejected")
