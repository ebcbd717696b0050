"""Reports on the stored alert feed, counters and metadata."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.alerts import weight
from wardline.functions.times import DAY, seconds_between, utc_date

# Maps each inconsistency to a SQL predicate over an address's feed totals and stored rows.
_STORE_CONSISTENCY_CHECKS = {
    "no_counters": "alert_count IS NULL",
    "no_metadata": "has_metadata IS NULL",
    "counters_behind": "alert_count < feed_alerts OR threat_score < feed_score",
    "last_seen_behind": (
        "has_metadata AND feed_alerts > 0 AND (last_seen IS NULL OR last_seen < feed_last)"
    ),
    "types_missing": (
        "has_metadata AND size(array_except(feed_types, coalesce(attack_types, array()))) > 0"
    ),
}


def rollup(feed: DataFrame) -> DataFrame:
    """Aggregate alerts, score and distinct sources by day, type and severity, with subtotals."""
    dimensions = ("alert_date", "attack_type", "severity")
    grain = (
        F.when(F.grouping("alert_date") == 1, "all")
        .when(F.grouping("attack_type") == 1, "day")
        .when(F.grouping("severity") == 1, "type")
        .otherwise("severity")
    )
    return (
        feed.withColumn("alert_date", utc_date("detected_at"))
        .groupBy(*dimensions, "ip_source")
        .agg(F.count("*").alias("alerts"), F.sum(weight()).alias("score"))
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("alerts").alias("alerts"),
            F.sum("score").alias("score"),
            F.count_distinct("ip_source").alias("sources"),
        )
        .select("grain", *dimensions, "alerts", "score", "sources")
    )


def get_top_attackers(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` addresses by score, with their previous calendar day's score."""
    previous_day_window = (
        Window.partitionBy("ip_source")
        .orderBy(F.unix_date("alert_date"))
        .rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("alert_date").orderBy(
        F.desc("score"), F.desc("alerts"), "ip_source"
    )
    return (
        feed.where("ip_source IS NOT NULL")
        .groupBy(utc_date("detected_at").alias("alert_date"), "ip_source")
        .agg(F.sum(weight()).alias("score"), F.count("*").alias("alerts"))
        .withColumn(
            "previous_score",
            F.coalesce(F.sum("score").over(previous_day_window), F.lit(0)),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("alert_date", "place", "ip_source", "score", "alerts", "previous_score")
    )


def get_latest_alerts(
    feed: DataFrame, counters: DataFrame, metadata: DataFrame, max_per_address: int = 5
) -> DataFrame:
    """Return the latest alerts per address, with its stored `threat_score` and `last_seen`.

    Spark applies the limit in each task before the shuffle, which limits skew from hot keys.
    """
    recency_window = Window.partitionBy("ip_source").orderBy(
        F.desc("detected_at"), "alert_id"
    )
    return (
        feed.where("ip_source IS NOT NULL")
        .withColumn("recency", F.row_number().over(recency_window))
        .where(F.col("recency") <= max_per_address)
        .select(
            "ip_source", "recency", "alert_id", "attack_type", "severity", "detected_at"
        )
        .join(counters.select("ip_source", "threat_score"), "ip_source", "left")
        .join(metadata.select("ip_source", "last_seen"), "ip_source", "left")
    )


def compute_decayed_scores(
    feed: DataFrame, now: datetime, half_life_days: float = 7
) -> DataFrame:
    """Compute threat scores as of `now`, halving each alert's weight every `half_life_days`."""
    half_lives = seconds_between("detected_at", F.lit(now)) / (half_life_days * DAY)
    return (
        feed.where("ip_source IS NOT NULL")
        .withColumn("weight", weight())
        .groupBy("ip_source")
        .agg(
            F.sum("weight").alias("plain_score"),
            F.sum(F.col("weight") * F.pow(0.5, half_lives)).alias("decayed_score"),
            F.max("detected_at").alias("last_seen"),
        )
    )


def find_store_inconsistencies(
    feed: DataFrame, counters: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Find missing or stale counters and metadata, returning one row per address and problem.

    Feed rows expire, so stored values that exceed the feed totals are valid.
    """
    feed_totals = (
        feed.where("ip_source IS NOT NULL")
        .groupBy("ip_source")
        .agg(
            F.count("*").alias("feed_alerts"),
            F.sum(weight()).alias("feed_score"),
            F.max("detected_at").alias("feed_last"),
            F.collect_set("attack_type").alias("feed_types"),
        )
    )
    problems = [
        F.when(F.expr(predicate), name)
        for name, predicate in _STORE_CONSISTENCY_CHECKS.items()
    ]
    return (
        feed_totals.join(counters, "ip_source", "full")
        .join(metadata.withColumn("has_metadata", F.lit(True)), "ip_source", "full")
        .fillna(0, ["feed_alerts", "feed_score"])
        .withColumn("problem", F.explode(F.array(*problems)))
        .where("problem IS NOT NULL AND ip_source IS NOT NULL")
        .select("ip_source", "problem", "feed_alerts", "feed_score")
    )
