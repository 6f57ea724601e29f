"""Graph operators: parent hierarchies, transitive ancestors, connected components and PageRank.

The iterative ones run a fixed, small number of Spark jobs per round and checkpoint their
state to the shared checkpoint folder every round, so lineage stays short and a lost
executor only costs the current round. The driver sees one summary row per round (to test
for convergence), never the data.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import fresh_path, shuffle_partitions, work_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def bucketed_table(df: DataFrame, key: str | list[str], buckets: int, name: str):
    """``df`` written once as a table bucketed by ``key`` into ``buckets`` buckets.

    Joins of the table on ``key`` with data hash-partitioned into the same number of
    partitions read each bucket in place, so an iterative job shuffles the table once, not
    every round. The table's files live in a fresh folder under the work folder; only its
    catalog entry is dropped on exit.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", fresh_path(spark, name)).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def parent_pairs(persons: DataFrame) -> DataFrame:
    """``(child_id, child_name, parent_id, parent_name)``: one row per pair of person rows
    ``(c, p)`` with ``c.parent_id = p.id`` as exact text. Unknown parents give no row."""
    c = persons.alias("c")
    p = persons.alias("p")
    return c.join(p, F.col("c.parent_id") == F.col("p.id"), "inner").select(
        F.col("c.id").alias("child_id"),
        F.col("c.name").alias("child_name"),
        F.col("c.parent_id").alias("parent_id"),
        F.col("p.name").alias("parent_name"),
    )


def grandparent_pairs(persons: DataFrame) -> DataFrame:
    """``(child_id, child_name, grandparent_id, grandparent_name)`` over chains ``c -> p -> g``."""
    c, p, g = persons.alias("c"), persons.alias("p"), persons.alias("g")
    return (
        c.join(p, F.col("c.parent_id") == F.col("p.id"), "inner")
        .join(g, F.col("p.parent_id") == F.col("g.id"), "inner")
        .select(
            F.col("c.id").alias("child_id"),
            F.col("c.name").alias("child_name"),
            F.col("g.id").alias("grandparent_id"),
            F.col("g.name").alias("grandparent_name"),
        )
    )


def parent_links(persons: DataFrame) -> DataFrame:
    """Distinct ``(id, parent)`` links whose parent id is on some person row."""
    ids = persons.select(F.col("id").alias("parent")).distinct()
    links = persons.where(F.col("parent_id").isNotNull()).select("id", F.col("parent_id").alias("parent")).distinct()
    return links.join(ids, "parent", "left_semi").select("id", "parent")


def ancestors(persons: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(id, ancestor_id, depth)``: every ancestor at any depth, with the fewest links to it.

    Path doubling: after round ``r`` the table holds every pair joined by a shortest path of
    at most ``2**r`` links, since a shortest path splits into two shortest halves. A hierarchy
    of depth ``d`` needs about ``log2(d)`` rounds; loops end once no pair is added and no depth
    shrinks. Members of a loop reach themselves at depth equal to the loop length.
    """
    closure = _checkpoint(
        parent_links(persons).select("id", F.col("parent").alias("ancestor_id"), F.lit(1).alias("depth"))
    )
    size = closure.agg(F.count(F.lit(1)), F.sum("depth")).first()
    for _ in range(max_rounds):
        a, b = closure.alias("a"), closure.alias("b")
        longer = a.join(b, F.col("a.ancestor_id") == F.col("b.id"), "inner").select(
            F.col("a.id").alias("id"),
            F.col("b.ancestor_id").alias("ancestor_id"),
            (F.col("a.depth") + F.col("b.depth")).alias("depth"),
        )
        merged = _checkpoint(
            closure.unionByName(longer).groupBy("id", "ancestor_id").agg(F.min("depth").alias("depth"))
        )
        new_size = merged.agg(F.count(F.lit(1)), F.sum("depth")).first()
        closure = merged
        if tuple(new_size) == tuple(size):
            return closure
        size = new_size
    raise RuntimeError(f"ancestors did not converge in {max_rounds} rounds")


def loops(ancestor_pairs: DataFrame) -> DataFrame:
    """``(id, loop_length)``: persons that are their own ancestor, with the shortest loop."""
    return ancestor_pairs.where(F.col("id") == F.col("ancestor_id")).select(
        "id", F.col("depth").cast("int").alias("loop_length")
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """``(node, component)``: each node with the smallest node of its undirected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014): every round is a few aggregates and joins over the edge
    list, and the number of rounds grows with the logarithm of the graph size rather than
    its diameter. Nodes with only self-loops form their own component.
    """
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    e = edges.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v")).where("u <> v").distinct()
    e = _checkpoint(e)

    def both_ways(x: DataFrame) -> DataFrame:
        return x.select("u", "v").union(x.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def large_star(x: DataFrame) -> DataFrame:
        # m(u): smallest of u and its neighbours; each larger neighbour v links to m(u).
        adj = both_ways(x)
        m = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        return (
            adj.where(F.col("v") > F.col("u"))
            .join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where("u <> v")
            .distinct()
        )

    def small_star(x: DataFrame) -> DataFrame:
        # For each u: its smaller neighbours and u itself link to the smallest of them.
        adj = both_ways(x).where(F.col("v") < F.col("u"))
        m = adj.groupBy("u").agg(F.min("v").alias("m"))
        linked = adj.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
        return (
            linked.union(own)
            .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
            .where("u <> v")
            .distinct()
        )

    def signature(x: DataFrame):
        return tuple(x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    sig = signature(e)
    for _ in range(max_rounds):
        e = _checkpoint(small_star(_checkpoint(large_star(e))))
        new_sig = signature(e)
        if new_sig == sig:
            break
        sig = new_sig
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Converged: every edge is (component minimum, member).
    labels = e.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "w",
    damping: float = 0.85,
    rel_tol: float = 1e-5,
    max_rounds: int = 1000,
    rounds_per_job: int = 8,
    partitions: int | None = None,
    hot_out_edges: int = 1_000_000,
    max_hot_nodes: int = 64,
) -> DataFrame:
    """``(node, rank)``: weighted PageRank by power iteration.

    The ranks solve ``r(v) = (1-d)/N + d * (sum over a of r(a) w(a,v) / out(a) + D / N)``,
    where ``D`` is the rank held by nodes without out-edges. Since ``D`` only adds a multiple
    of the uniform vector, ``r`` is proportional to the solution ``x`` of
    ``x(v) = 1/N + d * sum over a of x(a) w(a,v) / out(a)``, which needs no global value per
    round; the ranks are ``x`` scaled to sum to 1. Rounds run ``rounds_per_job`` at a time in
    one Spark job, the last three iterates of a job give a per-node Aitken extrapolation, and
    iteration stops when a round moves no value by more than ``rel_tol`` of itself.

    The edge list and node list are stored bucketed by node, so a round reads them in place
    and shuffles only the flow into each target. The out-edges of the ``max_hot_nodes``
    heaviest sources above ``hot_out_edges`` edges are salted by target across all buckets
    and their values repeated per salt, so one source with a huge out-degree is spread over
    every task; then the node values, never the edges, are shuffled each round.
    """
    spark = edges.sparkSession
    parts = partitions or shuffle_partitions(spark)
    out = edges.groupBy(F.col(src).alias("node")).agg(F.sum(weight).alias("_out"), F.count(F.lit(1)).alias("_deg"))
    hot = [
        r["node"]
        for r in out.where(F.col("_deg") > hot_out_edges)
        .orderBy(F.desc("_deg"), F.asc("node"))
        .limit(max_hot_nodes)
        .select("node")
        .collect()
    ]
    node_list = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    link_list = edges.join(out, edges[src] == out["node"]).select(
        F.col(src).alias("node"), F.col(dst).alias("to"), (F.col(weight) / F.col("_out")).alias("p")
    )
    salts = None
    link_keys: list[str] = ["node"]
    if hot:
        # A heavy source's edges get one of `parts` salts by target, so they fill every
        # bucket; its value is repeated for each salt through a broadcast of at most
        # max_hot_nodes * parts rows.
        salt = F.when(F.col("node").isin(hot), F.pmod(F.xxhash64("to"), F.lit(parts))).otherwise(F.lit(0))
        link_list = link_list.withColumn("salt", salt.cast("int"))
        salts = spark.createDataFrame([(h, i) for h in hot for i in range(parts)], ["node", "salt"])
        salts = salts.select(F.col("node").cast(edges.schema[src].dataType), F.col("salt").cast("int"))
        link_keys = ["node", "salt"]
    with bucketed_table(node_list, "node", parts, "pagerank_nodes") as nodes, bucketed_table(
        link_list, link_keys, parts, "pagerank_links"
    ) as links:
        return _power_iteration(nodes, links, salts, damping, rel_tol, max_rounds, rounds_per_job)


def _power_iteration(
    nodes: DataFrame,
    links: DataFrame,
    salts: DataFrame | None,
    damping: float,
    rel_tol: float,
    max_rounds: int,
    rounds_per_job: int,
) -> DataFrame:
    n = nodes.count()

    def step(x: DataFrame, carry: tuple[str, ...] = (), keep_as: str | None = None) -> DataFrame:
        if salts is None:
            flow = links.join(x, "node")
        else:
            spread = x.join(F.broadcast(salts), "node", "left").withColumn("salt", F.coalesce("salt", F.lit(0)))
            flow = links.join(spread, ["node", "salt"])
        inflow = flow.groupBy(F.col("to").alias("node")).agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
        new = F.lit(1.0 / n) + damping * F.coalesce(F.col("_in"), F.lit(0.0))
        if keep_as is None:
            return nodes.join(inflow, "node", "left").select("node", new.alias("x"))
        # x is partitioned by node like nodes, so carrying its columns along adds no shuffle.
        return x.join(inflow, "node", "left").select("node", *carry, F.col("x").alias(keep_as), new.alias("x"))

    x = nodes.withColumn("x", F.lit(1.0 / n))
    done = 0
    while done < max_rounds:
        for _ in range(rounds_per_job - 2):
            x = step(x)
        x = step(x, keep_as="_x1")
        block = _checkpoint(step(x, carry=("_x1",), keep_as="_x2"))
        done += rounds_per_job
        change = block.agg(F.max(F.abs(F.col("x") - F.col("_x2")) / F.col("x"))).first()[0]
        if change is None or change < rel_tol:
            x = block.select("node", "x")
            break
        # Aitken extrapolation from the last three iterates: where the per-node steps shrink
        # geometrically (ratio q in (0, 1)), jump ahead by the remaining sum d * q / (1 - q).
        d1 = F.col("_x2") - F.col("_x1")
        d2 = F.col("x") - F.col("_x2")
        q = F.try_divide(d2, d1)
        jump = F.when((q > 0) & (q < 1), d2 * q / (1 - q)).otherwise(F.lit(0.0))
        x = block.select("node", (F.col("x") + F.coalesce(jump, F.lit(0.0))).alias("x"))
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return _checkpoint(x.select("node", (F.col("x") / F.lit(total)).alias("rank")))
