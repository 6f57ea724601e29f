"""Client behaviour: per-client profiles, automated-client flags, clusters and hit forecasts.

Profiles are plain aggregates per client (partial aggregation keeps a busy client from
landing whole in one task); thresholds that depend on the whole population come from
approximate percentiles, never from collecting clients on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.wallclock import wall_seconds

# Static assets: images, styles, scripts, fonts and icons.
ASSET_PATTERN = "(?i)(^/static/|\\.(css|js|png|jpe?g|gif|svg|ico|woff2?|ttf|map)(\\?|$))"
# User agents that announce an automated client, or carry no agent at all.
BOT_AGENT_PATTERN = "(?i)(bot|crawl|spider|probe|fetch|scrap|curl|wget|python|pyget|java/|^-?$)"
# The agent is the second-to-last quoted field of a combined-format line with a trailing field.
AGENT_PATTERN = '"([^"]*)" "[^"]*"\\s*$'


def agent_of(line: str = "line"):
    return F.regexp_extract(F.col(line), AGENT_PATTERN, 1)


def client_profiles(hits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per client: hits, pages, active days and hours, asset and referrer shares, bot-agent
    share, and the mean and spread of the gaps between consecutive hits.

    ``hits`` needs ``ip, ts, url, referrer, agent``; ``pairs`` is ``page_transitions``.
    """
    per_ip = hits.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("url").alias("pages"),
        F.count_distinct("day").alias("days"),
        F.count_distinct(F.hour("ts")).alias("hours"),
        F.avg(F.col("url").rlike(ASSET_PATTERN).cast("double")).alias("asset_share"),
        F.avg((F.col("referrer").isNotNull() & (F.col("referrer") != "-")).cast("double")).alias("referred_share"),
        F.avg(F.col("agent").rlike(BOT_AGENT_PATTERN).cast("double")).alias("bot_agent_share"),
    )
    gap = (wall_seconds("next_ts") - wall_seconds("ts")).cast("double")
    gaps = pairs.groupBy("ip").agg(
        F.sum(gap).alias("dwell_s"),
        F.avg(gap).alias("gap_mean_s"),
        F.stddev_pop(gap).alias("gap_sd_s"),
    )
    return per_ip.join(gaps, "ip", "left").select(
        "ip", "hits", "pages", "days", "hours", "asset_share", "referred_share", "bot_agent_share",
        F.coalesce("dwell_s", F.lit(0.0)).alias("dwell_s"),
        "gap_mean_s",
        # All hits within one second are as regular as can be.
        F.when(F.col("gap_mean_s") == 0, 0.0).otherwise(F.try_divide(F.col("gap_sd_s"), F.col("gap_mean_s"))).alias("gap_cv"),
    )


def flag_automated(profiles: DataFrame, volume_quantile: float = 0.99, min_hits: int = 50) -> DataFrame:
    """Profiles with signal flags, a ``score`` (number of signals) and ``is_bot``.

    Signals: hits per active day above the population's ``volume_quantile``; activity in 20
    or more hours of the day; regular timing (gap spread under half the mean gap); hardly
    any referred or asset hits; and a user agent that announces automation on most hits.
    Timing and share signals need ``min_hits`` hits. A client is flagged with two signals.
    """
    rate = F.col("hits") / F.col("days")
    cut = profiles.agg(F.percentile_approx(rate, volume_quantile, 10000)).first()[0]
    enough = F.col("hits") >= min_hits
    flagged = profiles.select(
        *profiles.columns,
        (rate > F.lit(cut if cut is not None else float("inf"))).alias("high_volume"),
        (enough & (F.col("hours") >= 20)).alias("round_the_clock"),
        (enough & (F.col("gap_cv") < 0.5)).alias("regular_timing"),
        (enough & (F.col("referred_share") < 0.05) & (F.col("asset_share") < 0.05)).alias("no_browsing"),
        (F.col("bot_agent_share") > 0.5).alias("bot_agent"),
    )
    signals = ["high_volume", "round_the_clock", "regular_timing", "no_browsing", "bot_agent"]
    score = sum(F.col(s).cast("int") for s in signals)
    return flagged.withColumn("score", score.cast("int")).withColumn("is_bot", F.col("score") >= 2)


CLUSTER_FEATURES = ["hits", "pages", "dwell_s", "hours", "asset_share", "referred_share", "days"]


def cluster_clients(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Profiles with a ``cluster`` id from k-means on standardized, log-scaled behaviour.

    Counts and durations are log-scaled so a few very busy clients do not set the scale.
    k-means runs distributed in Spark ML; only the ``k`` centres travel to the driver.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    logged = profiles.select(
        "*", *[F.log1p(F.col(c).cast("double")).alias(f"_x_{c}") for c in CLUSTER_FEATURES]
    ).fillna(0.0, subset=[f"_x_{c}" for c in CLUSTER_FEATURES])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_x_{c}" for c in CLUSTER_FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select(*profiles.columns, F.col("cluster").cast("int").alias("cluster"))


def forecast_next_day(daily: DataFrame, key: str, day: str, value: str, window_days: int = 7) -> DataFrame:
    """``(key, day, forecast, recent_mean)``: next-day value per key from a least-squares line.

    The line is fitted to the last ``window_days`` days up to the latest day of the whole
    table, with days without rows counted as zero; a key without any recent row gets zero. Those zeros are never materialized: the
    fit needs only the sums of ``y`` and ``x*y`` over the days that have rows, and the sums
    over ``x`` are constants of the window. The forecast is never below zero.
    """
    last = daily.agg(F.max(day)).first()[0]
    if last is None:
        return daily.sparkSession.createDataFrame([], f"{key} STRING, day DATE, forecast DOUBLE, recent_mean DOUBLE")
    n = window_days
    x = (F.lit(n - 1) - F.datediff(F.lit(last), F.col(day))).cast("double")
    y = F.when(F.datediff(F.lit(last), F.col(day)) < n, F.col(value)).otherwise(0).cast("double")
    sums = daily.groupBy(key).agg(F.sum(y).alias("_sy"), F.sum(x * y).alias("_sxy"))
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    slope = (F.lit(n) * F.col("_sxy") - F.lit(sx) * F.col("_sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("_sy") - slope * F.lit(sx)) / F.lit(n)
    forecast = F.greatest(F.lit(0.0), intercept + slope * F.lit(float(n)))
    return sums.select(
        key,
        F.date_add(F.lit(last), 1).alias("day"),
        forecast.alias("forecast"),
        (F.col("_sy") / F.lit(n)).alias("recent_mean"),
    )
