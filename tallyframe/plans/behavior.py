"""Behaviour jobs over the access log: automated clients, client clusters and hit forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import behavior
from tallyframe.operators import weblog as ops
from tallyframe.plans import weblog
from tallyframe.session import materialize
from tallyframe.sources.access_log import parse_access_log


def hits_with_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hits with the user agent of their line."""
    lines = weblog.access_lines(spark, tables_dir).withColumn("agent", behavior.agent_of("line"))
    return parse_access_log(lines, keep=("agent",))


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client behaviour profiles, stored once: k-means and the flags read them repeatedly."""
    hits = hits_with_agent(spark, tables_dir)
    pairs = ops.page_transitions(hits.select("ip", "ts", "url"))
    return materialize(behavior.client_profiles(hits, pairs), "client_profiles")


def bot_client_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: behaviour profile, the automation signals it shows, a score and ``is_bot``."""
    return behavior.flag_automated(profiles(spark, tables_dir))


def visitor_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: behaviour profile and a k-means cluster of browsing pattern (k = 4)."""
    return behavior.cluster_clients(profiles(spark, tables_dir), k=4)


def url_hits_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: forecast hits for the day after the log ends, from a 7-day linear trend."""
    daily = ops.daily_page_hits(weblog.hits(spark, tables_dir))
    out = behavior.forecast_next_day(daily, "url", "day", "hits", window_days=7)
    return out.select("url", "day", F.col("forecast").alias("forecast_hits"), F.col("recent_mean").alias("recent_mean_hits"))
