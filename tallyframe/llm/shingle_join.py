"""Similarity self-join on word shingles: a grouped prefix join.

Two documents link when their sets of distinct shingles have a Jaccard similarity of at least
``percent`` / 100. In any fixed order of all shingles, two such sets share one of their first
few, their prefixes. Documents with equal prefixes and set sizes form one group; groups that
share prefix shingles are paired, pairs that share too few of them are dropped, and the members
of the rest are verified on their whole texts. Shared shingles are rare where the order puts
frequent ones last. The order decides how much work there is, never which documents link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.graph import connected_components
from tallyframe.llm.columns import free_name
from tallyframe.session import materialize, table_path

# At most this many shingles are ordered by their frequency, the most frequent ones; the table
# of them that every task gets is 16 bytes for each. A shingle in fewer documents is rare.
FREQUENT_SHINGLES = 1 << 20
FREQUENT_FROM = 10
# A task sends its shingles on for counting when it has this many.
PACK_KEYS = 1 << 24
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Words in a shingle, and the least similarity of linked documents in percent."""

    words: int = 5
    percent: int = 80

    def prefix_size(self, n: int) -> int:
        """Of ``n`` shingles, how many must include one that a similar set has too."""
        return n - -(-self.percent * n // 100) + 1


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z and a-z are equal.

    A text with fewer words than a shingle has one, all its words; without words it has none.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def parity(hashes: np.ndarray) -> np.ndarray:
    """512 bits: whether an odd number of the hashes falls into each of 512 ranges.

    Two sets differ in at least as many shingles as these bits do.
    """
    counts = np.bincount((hashes >> np.uint64(55)).astype(np.int64), minlength=512)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of hashes have at least this Jaccard similarity."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def pack_keys(keys: np.ndarray) -> pa.RecordBatch:
    """32-bit keys as one row per upper half, holding the lower halves, so that each takes two bytes."""
    keys = np.sort(keys)
    ranges, sizes = np.unique(keys >> 16, return_counts=True)
    ends = np.concatenate([[0], np.cumsum(2 * sizes)]).astype(np.int32)
    lower = pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(ends), pa.py_buffer((keys & 0xFFFF).astype(np.uint16))])
    return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), lower], ["upper", "lower"])


def count_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, n)`` of keys that come ``FREQUENT_FROM`` times or more; rows come in order of ``upper``.

    Only the counts of one upper half are kept from batch to batch, at most 65,536 of them.
    """

    def frequent(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        often = counts >= FREQUENT_FROM
        return pa.RecordBatch.from_arrays([pa.array(keys[often]), pa.array(counts[often])], ["key", "n"])

    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        upper, lower = batch.column("upper").to_numpy().astype(np.int64), batch.column("lower")
        sizes = pc.binary_length(lower).to_numpy() // 2
        values = np.frombuffer(b"".join(lower.to_pylist()), np.uint16)
        found, more = np.unique(np.repeat(upper << 16, sizes) | values, return_counts=True)
        keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, np.concatenate([counts, more]))
        done = keys >> 16 < upper[-1]
        yield frequent(keys[done], total[done])
        keys, counts = keys[~done], total[~done]
    yield frequent(keys, counts)


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The upper 32 bits of the most frequent shingles, in order, and in how many rows they stand.

    All shingles of all rows are counted. Shingles with the same 32 bits are counted as one, which
    can only move them back in the order.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, number = [], 0
        for batch in batches:
            for text in batch.column("text"):
                waiting.append((shingles(text.as_py() or "", words) >> np.uint64(32)).astype(np.uint32))
                number += len(waiting[-1])
                if number >= PACK_KEYS:
                    yield pack_keys(np.concatenate(waiting))
                    waiting, number = [], 0
        if number:
            yield pack_keys(np.concatenate(waiting))

    packed = docs.select("text").mapInArrow(pack, "upper int, lower binary").repartition("upper").sortWithinPartitions("upper")
    counted = packed.mapInArrow(count_packed, "key long, n long")
    top = counted.orderBy(F.desc("n"), "key").limit(FREQUENT_SHINGLES).toPandas().sort_values("key")
    return top["key"].to_numpy(np.int64).astype(np.uint64), top["n"].to_numpy(np.int64)


def prefix(hashes: np.ndarray, size: int, frequent: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The first ``size`` hashes in order: rare ones, then by frequency."""
    rank = np.zeros(len(hashes), np.int64)
    if len(frequent):
        keys = hashes >> np.uint64(32)
        at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        rank = np.where(frequent[at] == keys, frequencies[at], rank)
    return hashes[np.lexsort((hashes, rank))[:size]]


def profiles(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key``, ``prefix_key``, ``parity`` and ``prefix`` of each row.

    The keys are equal for equal sets, and for sets of equal size and prefix.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, like.words))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingles(text or "", like.words)
                first = prefix(hashes, like.prefix_size(len(hashes)), *frequent.value)
                sized = len(hashes).to_bytes(8, "big") + first.tobytes()
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), xxhash.xxh3_128_digest(sized), parity(hashes), first.view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "prefix_key", "parity", "prefix"], index=batch.index)
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    schema = "doc_id long, n_shingles long, set_key binary, prefix_key binary, parity array<long>, prefix array<long>"
    return docs.select("doc_id", "text").mapInPandas(profile, schema)


def shared_postings(groups: DataFrame) -> DataFrame:
    """``(shingle, place, group, n, first)``: prefix shingles that several groups have.

    ``first`` (``group``, ``n``) is the smallest of these groups. Most shingles are in one group
    only and end here, after the only shuffle of all prefixes.
    """
    postings = groups.select(F.posexplode("prefix").alias("place", "shingle"), "group", F.col("n_shingles").alias("n"))
    same = Window.partitionBy("shingle")
    first = F.min(F.struct("group", "n")).over(same)
    return postings.select("*", first.alias("first"), F.count(F.lit(1)).over(same).alias("groups")).where("groups > 1").drop("groups")


def star_pairs(members: DataFrame, postings: DataFrame, like: Similarity) -> DataFrame:
    """At most two pairs per document: with the first of its group, and with a group before it.

    The latter is the first group of most of its prefix shingles. In a large set of near copies
    these pairs link nearly all, so that few are left to compare with each other. Pairs whose parity
    bits rule out a link are dropped, which most pairs are that share a shingle by chance.
    """
    near = 100 * F.least("n", "first.n") >= like.percent * F.greatest("n", "first.n")
    counted = postings.where((F.col("group") != F.col("first.group")) & near).groupBy("group", F.col("first.group").alias("to")).agg(F.count(F.lit(1)).alias("c"))
    best = counted.groupBy("group").agg(F.max_by("to", F.struct("c", "to")).alias("to"))
    own = members.where(F.col("node") != F.col("group")).select(F.col("node").alias("a"), F.col("group").alias("b"))
    stars = own.union(members.join(best, "group").select("node", "to")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    sets = members.select("node", F.struct("n_shingles", "parity").alias("set"))
    known = stars.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    sizes = F.col("set_a.n_shingles") + F.col("set_b.n_shingles")
    return known.where(differing_bits("set_a.parity", "set_b.parity") <= sizes - 2 * least_common(sizes, like)).select("a", "b")


def least_common(sizes: Column, like: Similarity) -> Column:
    """How many shingles two similar sets have in common at least, by the sum of their sizes."""
    return F.ceil(like.percent * sizes / (100 + like.percent))


def differing_bits(a: str, b: str) -> Column:
    """In how many of their ``parity`` bits two sets differ; they differ in at least as many shingles."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(8)), F.lit(0))


def remaining_pairs(members: DataFrame, postings: DataFrame, like: Similarity) -> DataFrame:
    """All pairs ``(a, b)`` that may be similar and are not in one ``component`` yet.

    Sets of ``n`` and ``m`` shingles need some number in common. If that is ``c``, they share one
    among the first ``n - c + 1`` and ``m - c + 1`` of their order, and differ in at most
    ``n + m - 2 * c``; other pairs are dropped.
    """
    # A group whose members are in several components differs from every other group.
    bounds = [f(c).alias(f"{side}{c}") for side, f in (("low_", F.min), ("high_", F.max)) for c in ("component", "parity")]
    spans = members.groupBy("group").agg(*bounds).withColumnsRenamed({"low_component": "low", "high_component": "high"})
    part = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(-1 - F.col("group"))
    # The parity bits hold for a group only if all its members have the same.
    bits = F.when(F.col("low_parity") == F.col("high_parity"), F.col("low_parity"))
    labelled = postings.join(spans.select("group", part.alias("part"), bits.alias("parity")), "group")
    same = Window.partitionBy("shingle")
    mixed = labelled.select("shingle", "place", "group", "n", "part", "parity", (F.min("part").over(same) != F.max("part").over(same)).alias("mixed"))
    mixed = materialize(mixed.where("mixed").drop("mixed"), "shingle-mixed")
    a, b = mixed.alias("a"), mixed.alias("b")
    common = least_common(F.col("a.n") + F.col("b.n"), like)
    early = (F.col("a.place") <= F.col("a.n") - common) & (F.col("b.place") <= F.col("b.n") - common)
    apart = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") != F.col("b.part")) & (F.col("a.group") < F.col("b.group"))
    close = F.coalesce(differing_bits("a.parity", "b.parity") <= F.col("a.n") + F.col("b.n") - 2 * common, F.lit(True))
    pairs = a.join(b, apart & early & close).select(F.col("a.group").alias("g"), F.col("b.group").alias("h")).distinct()
    within = spans.where("low != high").select(F.col("group").alias("g"), F.col("group").alias("h"))

    def side(group: str, node: str, component: str) -> DataFrame:
        return members.select(F.col("group").alias(group), F.col("node").alias(node), F.col("component").alias(component))

    return (
        pairs.union(within)
        .join(side("g", "a", "c"), "g")
        .join(side("h", "b", "d"), "h")
        .where((F.col("c") != F.col("d")) & ((F.col("g") != F.col("h")) | (F.col("a") < F.col("b"))))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )


def component_links(rows: DataFrame, sets: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Links ``(a, b)`` that connect what the links between all ``sets`` connect.

    ``rows`` are profiles with shingles, and ``sets`` has the ``node``, ``prefix_key``,
    ``n_shingles`` and ``parity`` of each distinct set. Pairs that verified links connect already are not compared, since they could
    not change a component.
    """
    prefixes = rows.groupBy("n_shingles", "prefix").agg(F.min("doc_id").alias("group"))
    postings = materialize(shared_postings(prefixes), "shingle-postings")
    groups = sets.groupBy("prefix_key").agg(F.min("node").alias("group"))
    members = materialize(sets.join(groups, "prefix_key").select("group", "node", "n_shingles", "parity"), "shingle-members")
    links = materialize(verified_pairs(star_pairs(members, postings, like), docs, like), "shingle-stars")
    components = connected_components(links, "a", "b")
    labelled = members.join(components, "node", "left").select("group", "node", "parity", F.coalesce("component", "node").alias("component"))
    rest = remaining_pairs(materialize(labelled, "shingle-labelled"), postings, like)
    return links.union(verified_pairs(rest, docs, like))


def verified_pairs(pairs: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """The pairs whose whole texts are similar.

    Only texts that stand in a pair are brought together, so the rest of ``docs`` stays where it is.
    """
    pairs = materialize(pairs, "shingle-pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    @F.pandas_udf("boolean")
    def verify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = lru_cache(maxsize=64)(lambda text: shingles(text, like.words))
        for left, right in batches:
            yield pd.Series([similar(known(a), known(b), like.percent) for a, b in zip(left, right, strict=True)], dtype=bool)

    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(paired, "doc_id", "left_semi")
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").where(verify("text_a", "text_b")).select("a", "b")


def link_similar(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) per row.

    Equal sets are collapsed before the join, so copies cost nothing there. Rows of one id are
    one document, linked by any of its texts. Rows without an id have no component, and link
    nothing; a text without words links with nothing. Other columns of ``docs`` are not read.
    """
    rows = materialize(profiles(docs, like), "shingle-profiles")
    comparable = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = materialize(comparable.groupBy("set_key", "prefix_key", "n_shingles", "parity").agg(F.min("doc_id").alias("node")), "shingle-sets")
    links = component_links(comparable, sets, docs, like)
    nodes = rows.select("doc_id", "n_shingles", "set_key").join(sets.select("set_key", "node"), "set_key", "left")
    nodes = materialize(nodes.select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "shingle-nodes")
    # An id with several different texts links the sets of all of them.
    several = nodes.groupBy("doc_id").agg(F.collect_set("node").alias("nodes")).where("size(nodes) > 1 AND doc_id IS NOT NULL")
    edges = links.union(several.select("doc_id", F.explode("nodes")))
    components = materialize(connected_components(materialize(edges, "shingle-links"), "a", "b"), "shingle-components")
    joined = nodes.join(components, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))


def drop_similar(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; all columns stay.

    Rows without an id stay.
    """
    keep_id = free_name(docs, "keep_id")
    keepers = link_similar(docs, like).where("doc_id = component_id").select(F.col("doc_id").alias(keep_id)).distinct()
    return docs.join(keepers, F.col("doc_id") == F.col(keep_id), "left_semi").unionByName(docs.where("doc_id IS NULL"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles are at least 85% the same."""
    return link_similar(spark.read.parquet(table_path(tables_dir, "documents")), Similarity(4, 85))
