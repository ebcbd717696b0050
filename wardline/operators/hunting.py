"""Threat-hunting queries for attacks that the three detectors miss.

Event times have one-second precision. Rows are pre-aggregated per second or coarser time bucket
before sorting, so window partition size is bounded by the time range rather than traffic volume.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.evaluation import pushdown_barrier
from wardline.functions.logs import byte_count, is_blocked, matched_types
from wardline.functions.numbers import clamp_to_bigint, exact_sum
from wardline.functions.text import ascii_lower, percent_decode
from wardline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    seconds_between,
    time_bucket_index,
    utc_date,
)
from wardline.operators.detectors import find_pattern_matches
from wardline.rules import BRUTE_FORCE, PATH_FAMILIES, RuleFamily, WindowRule

_VALID_CONTACT_FILTER = (
    "timestamp IS NOT NULL AND source_ip IS NOT NULL AND dest_ip IS NOT NULL"
)


def detect_encoded_attacks(
    logs: DataFrame, families: Sequence[RuleFamily] = PATH_FAMILIES
) -> DataFrame:
    """Detect requests that match a path family only after double URL-decoding and lowercasing."""
    normalized_path = ascii_lower(percent_decode(percent_decode(F.col("request_path"))))
    decoded_logs = logs.where("request_path RLIKE '[%A-Z]'").withColumn(
        "decoded_path", pushdown_barrier(normalized_path)
    )
    matches = find_pattern_matches(
        decoded_logs, [replace(family, field="decoded_path") for family in families]
    )
    matches_raw_path = F.array_contains(
        F.array(*matched_types(families)), F.col("alert_type")
    )
    return matches.where(~matches_raw_path.eqNullSafe(True)).select(
        "log_id", "alert_type", "severity", "source_ip", "request_path", "decoded_path"
    )


def detect_rolling_brute_force(
    logs: DataFrame, rule: WindowRule = BRUTE_FORCE
) -> DataFrame:
    """Find event times at which the rolling count of blocked attempts reaches the threshold.

    Attempts are counted per source-destination pair over the last `rule.seconds`. Each tumbling
    window is processed independently, with the previous window's rows replicated for lookback.
    """
    event_bucket = time_bucket_index("event_time", rule.seconds)
    attempt_counts = (
        logs.where(is_blocked() & F.isnotnull("timestamp"))
        .groupBy("source_ip", "dest_ip", F.col("timestamp").alias("event_time"))
        .agg(F.count("*").alias("rows"))
        .select(
            "*",
            F.posexplode(F.array(event_bucket, event_bucket + 1)).alias("copy", "slot"),
        )
    )
    bucket_window = Window.partitionBy("source_ip", "dest_ip", "slot").orderBy("micros")
    full_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expired_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -rule.seconds * MICROS_PER_SECOND
    )
    attempts = F.sum("rows").over(bucket_window) - F.coalesce(
        F.sum("rows").over(expired_window), F.lit(0)
    )
    max_bucket_count = F.greatest(
        *[
            F.sum(F.when(F.col("copy") == offset, F.col("rows"))).over(full_window)
            for offset in (0, 1)
        ]
    )
    return (
        attempt_counts.withColumn("micros", F.unix_micros("event_time"))
        .withColumns(
            {
                "attempts": attempts,
                "missed_by_minute": max_bucket_count < rule.threshold,
            }
        )
        .where((F.col("copy") == 0) & (F.col("attempts") >= rule.threshold))
        .select("source_ip", "dest_ip", "event_time", "attempts", "missed_by_minute")
    )


def detect_distributed_brute_force(logs: DataFrame, min_sources: int = 5) -> DataFrame:
    """Detect destinations that block at least `min_sources` distinct sources in one minute."""
    return (
        logs.where(_VALID_CONTACT_FILTER)
        .where(is_blocked())
        .groupBy(
            floor_time("timestamp", MINUTE).alias("window_start"),
            "dest_ip",
            "source_ip",
        )
        .count()
        .groupBy("window_start", "dest_ip")
        .agg(
            F.count("*").alias("sources"),
            F.sum("count").alias("attempts"),
            F.max("count").alias("max_source_attempts"),
        )
        .where(F.col("sources") >= min_sources)
    )


def detect_host_sweeps(logs: DataFrame, min_destinations: int = 10) -> DataFrame:
    """Detect sources that contact at least `min_destinations` distinct hosts in one minute."""
    return (
        logs.where(_VALID_CONTACT_FILTER)
        .groupBy(
            floor_time("timestamp", MINUTE).alias("window_start"),
            "source_ip",
            "dest_ip",
        )
        .agg(F.count("*").alias("rows"), F.count_if(is_blocked()).alias("blocked"))
        .groupBy("window_start", "source_ip")
        .agg(
            F.count("*").alias("destinations"),
            F.sum("rows").alias("log_rows"),
            F.sum("blocked").alias("blocked_rows"),
        )
        .where(F.col("destinations") >= min_destinations)
    )


def detect_beaconing(
    logs: DataFrame,
    min_contacts: int = 10,
    min_gap_seconds: float = 10,
    max_jitter: float = 0.1,
) -> DataFrame:
    """Detect source-destination pairs that connect at regular intervals within a day.

    Jitter is the coefficient of variation (standard deviation / mean) of the gaps between contacts.
    """
    group_keys = ("log_date", "source_ip", "dest_ip")
    pair_window = Window.partitionBy(*group_keys).orderBy("timestamp")
    gap = F.col("gap")
    gap_count, gap_sum = F.count(gap), F.sum(gap)
    # Sums of whole seconds are exact, which avoids rounding errors at the jitter threshold.
    scaled_stddev = F.sqrt(
        F.greatest(gap_count * F.sum(gap * gap) - gap_sum * gap_sum, F.lit(0.0))
    )
    return (
        logs.where(_VALID_CONTACT_FILTER)
        .select("source_ip", "dest_ip", "timestamp")
        .distinct()
        .withColumn("log_date", utc_date("timestamp"))
        .withColumn(
            "gap", seconds_between(F.lag("timestamp").over(pair_window), "timestamp")
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("contacts"),
            F.avg(gap).alias("mean_gap"),
            F.try_divide(scaled_stddev, gap_sum).alias("jitter"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(
            (F.col("contacts") >= min_contacts)
            & (F.col("mean_gap") >= min_gap_seconds)
            & (F.col("jitter") <= max_jitter)
        )
    )


def detect_volume_outliers(
    logs: DataFrame,
    baseline_hours: int = 72,
    min_active_hours: int = 6,
    factor: int = 20,
) -> DataFrame:
    """Detect hourly volumes above `factor` times the median of the source's recent active hours."""
    hourly_volumes = (
        logs.where("timestamp IS NOT NULL AND source_ip IS NOT NULL")
        .groupBy("source_ip", time_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(clamp_to_bigint(exact_sum(byte_count())).alias("hour_bytes"))
        .where("hour_bytes IS NOT NULL")
    )
    baseline_window = (
        Window.partitionBy("source_ip")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    twice_median = F.expr(
        "CAST(get(baseline, (size(baseline) - 1) div 2) AS decimal(21,0))"
        " + get(baseline, size(baseline) div 2)"
    )
    twice_bytes = F.col("hour_bytes").cast("decimal(21,0)") * 2
    return (
        hourly_volumes.withColumn(
            "baseline", F.collect_list("hour_bytes").over(baseline_window)
        )
        .where(F.size("baseline") >= min_active_hours)
        .withColumn("baseline", pushdown_barrier(F.sort_array("baseline")))
        .where((twice_median > 0) & (twice_bytes > twice_median * factor))
        .select(
            "source_ip",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "hour_bytes",
            F.size("baseline").cast("bigint").alias("baseline_hours"),
            (twice_median.cast("double") / 2).alias("baseline_median"),
        )
    )
