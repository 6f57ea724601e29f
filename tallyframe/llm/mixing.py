"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source_size`` times on average. The whole
part is taken as it is. The fraction left is a probability: two documents at a time, words are
moved at random from one to the other until one of them is taken wholly or not at all, so that
the expected number of copies stays, and the number of words too. What is left of a pair meets
the next document. Documents are paired in small chunks, the one undecided document of each
chunk goes on to a chunk of the next level, and at most one per source is left at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.columns import free_name
from tallyframe.session import materialize, table_path

MAX_COPIES = 3
CHUNK = 64


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``n``, ``source_size`` and ``target`` words, one row per source.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share all words by
    weight. A target stops at 3 times its source's size; what exceeds that is shared among the
    others by weight, until no target is above. Ranks need one narrow row per source together.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    totals = materialize(totals.withColumn("weight", (rank - 1) % 3 + 1), "source-totals")
    limit = MAX_COPIES * F.col("source_size")
    left = totals.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        # Every source under its limit gets its weight times the share; the share only grows.
        full = F.col("weight") * F.lit(share) >= limit
        row = totals.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        grown = (left - (row[0] or 0)) / row[1] if row[1] else share
        if grown <= share:
            break
        share = grown
    return totals.withColumn("target", F.least(F.col("weight") * F.lit(share), limit).cast("double")).drop("weight")


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def item_type(id_type: str) -> str:
    """Type of a document to round: whole copies, and the probability ``p`` of one more."""
    return f"struct<random: bigint, doc_id: {id_type}, size: bigint, copies: bigint, p: double>"


def _with_p(item: Column, p: Column) -> Column:
    return item.withField("p", p)


def round_pairs(items: Column, kind: str) -> Column:
    """Decide all but at most one of ``items`` (of type ``kind``).

    Gives a struct of ``done``, where ``p`` is 0 or 1, and ``rest``.
    """
    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.lit(None).cast(kind).alias("rest"))

    def pair(state: Column, b: Column) -> Column:
        a = state["rest"]
        up = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])  # words that can move from b to a
        down = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])  # and from a to b
        to_a = _uniform(a["random"], b["random"]) * (up + down) < down
        # The side whose limit is met becomes exactly 0 or 1.
        a_full, b_empty = (1 - a["p"]) * a["size"] <= b["p"] * b["size"], (1 - a["p"]) * a["size"] >= b["p"] * b["size"]
        a_empty, b_full = a["p"] * a["size"] <= (1 - b["p"]) * b["size"], a["p"] * a["size"] >= (1 - b["p"]) * b["size"]
        new_a = F.when(to_a, F.when(a_full, 1.0).otherwise(a["p"] + up / a["size"])).otherwise(F.when(a_empty, 0.0).otherwise(a["p"] - down / a["size"]))
        new_b = F.when(to_a, F.when(b_empty, 0.0).otherwise(b["p"] - up / b["size"])).otherwise(F.when(b_full, 1.0).otherwise(b["p"] + down / b["size"]))
        both = F.array(_with_p(a, new_a), _with_p(b, new_b))
        return F.struct(
            F.concat(state["done"], F.filter(both, lambda x: x["p"].isin(0.0, 1.0))).alias("done"),
            F.get(F.filter(both, lambda x: ~x["p"].isin(0.0, 1.0)), 0).alias("rest"),
        )

    def step(state: Column, item: Column) -> Column:
        first = F.struct(state["done"].alias("done"), item.alias("rest"))
        return F.when(state["rest"].isNull(), first).otherwise(pair(state, item))

    return F.aggregate(items, start, step)


def mix_sources(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``sizes`` (``doc_id``, ``source``, ``size`` in words).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to 3).
    Null sources are one source, repeated rows are rounded one by one, and rows without words
    are taken 0 times. An empty table gives an empty one. The same rows give the same result.
    """
    kind = item_type(sizes.schema["doc_id"].dataType.simpleString())
    # Repeated rows get numbers, so that they differ and spread over chunks like any others.
    repeats = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = materialize(repeats.select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1), "n")).alias("repeat")), "sizes")
    targets = materialize(source_targets(sizes), "targets")
    key = [F.coalesce("source", F.lit("")), F.col("source").isNull()]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    about = ["source", "source_size", "target"]
    joined = sizes.select(*(k.alias(f"k{i}") for i, k in enumerate(key)), "doc_id", "size", "repeat").join(
        targets.select(*(k.alias(f"k{i}") for i, k in enumerate(key)), *about, "n", rate.alias("rate")), ["k0", "k1"]
    )
    random = F.xxhash64(F.lit(seed), "doc_id", "size", "repeat")
    item = F.struct(
        random.alias("random"), "doc_id", "size", F.floor("rate").alias("copies"), (F.col("rate") - F.floor("rate")).alias("p")
    ).cast(kind)
    items = joined.select(*about, F.ceil(F.col("n") / CHUNK).alias("chunks"), item.alias("item"))
    undecided = (F.col("item.p") > 0) & (F.col("item.size") > 0)
    done = [items.where(~undecided).select(*about, "item")]
    # Chunks are random and hold about CHUNK rows.
    chunk = F.pmod(F.xxhash64("item.random", F.lit("chunk")), F.col("chunks"))
    rest = items.where(undecided).select(*about, "chunks", chunk.alias("chunk"), "item")
    largest = targets.agg(F.max("n")).first()[0] or 0
    chunks = -(-largest // CHUNK)
    while True:
        level = rest.groupBy(*about, "chunks", "chunk").agg(round_pairs(F.array_sort(F.collect_list("item")), kind).alias("r"))
        level = materialize(level, "rounded")
        done.append(level.select(*about, F.explode("r.done").alias("item")))
        rest = level.where("r.rest IS NOT NULL").select(
            *about, F.ceil(F.col("chunks") / CHUNK).alias("chunks"), F.floor(F.col("chunk") / CHUNK).alias("chunk"), F.col("r.rest").alias("item")
        )
        if chunks <= 1:
            break
        chunks = -(-chunks // CHUNK)
    last = (_uniform(F.col("item.random"), F.lit("last")) < F.col("item.p")).cast("double")
    done.append(rest.select(*about, _with_p(F.col("item"), last).alias("item")))
    decided = done[0]
    for part in done[1:]:
        decided = decided.unionByName(part)
    copies = F.when(F.col("item.size") > 0, F.col("item.copies") + F.when(F.col("item.p") == 1, 1).otherwise(0)).otherwise(0)
    return decided.select("item.doc_id", "source", "item.size", "source_size", "target", copies.cast("long").alias("copies"))


def take_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, 0 to 3 times; all columns stay.

    Rows with the same id, source and text are one document here, taken as often as all of them.
    """
    key, copies, copy = (free_name(docs, n) for n in ("key", "copies", "copy"))
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text", "source").alias("text")))
    mixed = mix_sources(keyed.select(F.col(key).alias("doc_id"), "source", word_count(F.col("text")).alias("size")), seed)
    total = mixed.groupBy(F.col("doc_id").alias(key)).agg(F.sum("copies").cast("int").alias(copies))
    taken = materialize(total.where(F.col(copies) > 0), "taken")
    rows = keyed.join(taken, key).dropDuplicates([key])
    return rows.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
