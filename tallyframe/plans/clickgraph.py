"""Jobs over the site's click graph: PageRank of pages and connected components of URLs.

The graph comes from the page transitions of the access log: an edge from a URL to the URL
the same client opened next, weighted by how often that happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import graph
from tallyframe.operators import weblog as ops
from tallyframe.plans import weblog


def url_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(url, rank)``: weighted PageRank (damping 0.85) over the click graph, self-loops included."""
    edges = ops.url_transition_counts(weblog.pairs(spark, tables_dir))
    ranks = graph.pagerank(edges, src="url", dst="next_url", weight="n")
    return ranks.select(F.col("node").alias("url"), "rank")


def site_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(url, component)``: URLs grouped by undirected connectivity, named by their smallest URL."""
    edges = weblog.pairs(spark, tables_dir).select("url", "next_url").distinct()
    comps = graph.connected_components(edges, src="url", dst="next_url")
    return comps.select(F.col("node").alias("url"), "component")


SITE_LINK_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
    SELECT DISTINCT url AS a, next_url AS b FROM {weblog.PAIRS_SQL}
    UNION SELECT DISTINCT next_url, url FROM {weblog.PAIRS_SQL}
), reach(node, comp) USING KEY (node) AS (
    SELECT a, min(b) FILTER (WHERE b < a) FROM e GROUP BY a HAVING min(b) < a
    UNION
    SELECT e.a, min(r.comp) FROM reach r JOIN e ON e.b = r.node
    LEFT JOIN recurring.reach seen ON seen.node = e.a
    WHERE r.comp < e.a AND (seen.comp IS NULL OR r.comp < seen.comp)
    GROUP BY e.a
)
SELECT n.a AS url, coalesce(r.comp, n.a) AS component
FROM (SELECT DISTINCT a FROM e) n LEFT JOIN reach r ON r.node = n.a
"""
