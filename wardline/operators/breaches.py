"""Detect successful brute force: an allowed connection soon after a burst of blocked attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.logs import is_allowed, is_blocked
from wardline.functions.times import MINUTE, add_seconds, floor_time, time_bucket_index
from wardline.operators.skew import Lookup
from wardline.rules import BRUTE_FORCE, WindowRule

FOLLOW_UP_SECONDS = 10 * MINUTE

_PAIR_KEY = ("source_ip", "dest_ip")


def get_connection_outcomes(logs: DataFrame) -> DataFrame:
    """Return blocked and allowed connections with a non-null timestamp and IP addresses.

    Each row has the IP pair, `timestamp`, `log_id`, `received_at`, `allowed` and a `rows` count.
    """
    return (
        logs.dropna(subset=["timestamp", *_PAIR_KEY])
        .where(is_blocked() | is_allowed())
        .select(
            *_PAIR_KEY,
            "timestamp",
            "log_id",
            "received_at",
            is_allowed().alias("allowed")
        )
        .withColumn("rows", F.lit(1).cast("bigint"))
    )


def preaggregate_outcomes(
    outcomes: DataFrame, rule: WindowRule = BRUTE_FORCE
) -> DataFrame:
    """Pre-aggregate outcomes without changing which breaches are detected.

    For each IP pair, blocked attempts are grouped by window and allowed connections by timestamp.
    """
    window_start = floor_time("timestamp", rule.seconds)
    time_bucket = (
        F.when(F.col("allowed"), F.col("timestamp"))
        .otherwise(window_start)
        .alias("slot")
    )
    return outcomes.groupBy(*_PAIR_KEY, "allowed", time_bucket).agg(
        F.max("timestamp").alias("timestamp"),
        F.min("log_id").alias("log_id"),
        F.max("received_at").alias("received_at"),
        F.sum("rows").alias("rows"),
    )


def find_breaches(
    outcomes: DataFrame,
    rule: WindowRule = BRUTE_FORCE,
    follow_up_seconds: int = FOLLOW_UP_SECONDS,
) -> DataFrame:
    """Join each brute-force window to the first qualifying allowed connection for its IP pair.

    A connection qualifies from the window's last attempt until `follow_up_seconds` after its end.
    The join key is the IP pair and time bucket, so each connection matches only a few recent
    alerts. While the alert table is small, allowed connections (most traffic) are not shuffled.
    """
    deadline = add_seconds("window_start", rule.seconds + follow_up_seconds)
    bursts = (
        outcomes.where("NOT allowed")
        .groupBy(
            floor_time("timestamp", rule.seconds).alias("window_start"), *_PAIR_KEY
        )
        .agg(F.sum("rows").alias("attempts"), F.max("timestamp").alias("last_attempt"))
        .where(F.col("attempts") >= rule.threshold)
        .withColumn("deadline", deadline)
    )
    time_buckets = F.sequence(
        time_bucket_index("window_start", rule.seconds),
        time_bucket_index("deadline", rule.seconds),
    )
    successes = outcomes.where("allowed").withColumn(
        "slot", time_bucket_index("timestamp", rule.seconds)
    )
    first_success = F.min(F.struct("timestamp", "log_id"))
    return (
        Lookup.build(bursts.withColumn("slot", F.explode(time_buckets)))
        .attach(successes, [*_PAIR_KEY, "slot"])
        .where("timestamp >= last_attempt AND timestamp < deadline")
        .groupBy("window_start", *_PAIR_KEY, "attempts")
        .agg(
            first_success["timestamp"].alias("success_time"),
            first_success["log_id"].alias("success_log_id"),
        )
    )
