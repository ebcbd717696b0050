"""Evaluate the built-in detection rules and thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.logs import byte_count, is_blocked, is_threat, matches_family
from wardline.functions.numbers import exact_sum
from wardline.functions.patterns import contains_match
from wardline.functions.times import time_bucket_index
from wardline.operators.detectors import (
    aggregate_attempts,
    assign_windows,
    find_pattern_matches,
    volume_totals,
)
from wardline.operators.skew import Lookup
from wardline.rules import DEFAULT_RULES, FAMILIES, MEBIBYTE, RuleFamily, RuleSet
from wardline.session import run_concurrently

ATTEMPT_THRESHOLDS = tuple(range(2, 21))
VOLUME_THRESHOLDS = tuple(size * MEBIBYTE for size in (1, 2, 5, 10, 20, 50, 100))


def count_rule_hits(
    logs: DataFrame, families: Sequence[RuleFamily] = FAMILIES
) -> DataFrame:
    """Count each pattern rule's total hits, exclusive hits within its family, and benign hits.

    Individual rules are evaluated only on the few rows that match their rule family.
    """
    rule_numbers = F.coalesce(*[_matching_rule_numbers(family) for family in families])
    per_source = (
        find_pattern_matches(logs, families)
        .withColumn("numbers", rule_numbers)
        .withColumn("rule_no", F.explode_outer("numbers"))
        .groupBy("alert_type", "rule_no", "source_ip")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.size("numbers") == 1).alias("sole_hits"),
            F.count_if(~is_threat()).alias("benign_hits"),
        )
    )
    all_rules = [
        (family.alert_type, rule_no)
        for family in families
        for rule_no in range(1, len(family.patterns) + 1)
    ]
    return _sum_over_sources(per_source, "rule_no", all_rules)


def sweep_thresholds(
    logs: DataFrame,
    attempt_thresholds: Sequence[int] = ATTEMPT_THRESHOLDS,
    volume_thresholds: Sequence[int] = VOLUME_THRESHOLDS,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Count alerts and flagged sources per candidate threshold, aggregating windows only once."""

    def apply_thresholds(
        totals: DataFrame, total_col: str, alert_type: str, candidates: Sequence[int]
    ) -> DataFrame:
        thresholds = F.lit(sorted(set(candidates))).cast("array<bigint>")
        return (
            totals.withColumn("threshold", F.explode(thresholds))
            .where(f"{total_col} >= threshold")
            .select(F.lit(alert_type).alias("alert_type"), "threshold", "source_ip")
        )

    brute_force = rules.brute_force
    volume = rules.volume
    attempts = aggregate_attempts(assign_windows(logs, brute_force))
    volumes = volume_totals(assign_windows(logs, volume))
    per_source = (
        apply_thresholds(
            attempts, "attempts", brute_force.alert_type, attempt_thresholds
        )
        .union(
            apply_thresholds(
                volumes, "total_bytes", volume.alert_type, volume_thresholds
            )
        )
        .groupBy("alert_type", "threshold", "source_ip")
        .agg(F.count("*").alias("alerts"))
    )
    all_thresholds = [
        *[(brute_force.alert_type, threshold) for threshold in attempt_thresholds],
        *[(volume.alert_type, threshold) for threshold in volume_thresholds],
    ]
    return _sum_over_sources(per_source, "threshold", all_thresholds)


def detector_accuracy(logs: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Compute the confusion matrix, precision and recall per alert type and overall (`any`).

    Only labelled rows are evaluated. A window alert flags every row that contributes to it.
    """
    flags = {
        rules.brute_force.alert_type: F.col("in_brute_force"),
        rules.volume.alert_type: F.col("in_volume"),
        **{family.alert_type: matches_family(family) for family in rules.families},
    }
    flag_cols = [f"flag_{i}" for i in range(len(flags))]
    flag_counts = (
        _with_window_flags(logs, rules)
        .groupBy(
            is_threat().alias("threat"),
            *[
                flag.eqNullSafe(True).alias(name)
                for name, flag in zip(flag_cols, flags.values())
            ],
        )
        .count()
    )
    predictions = F.map_from_arrays(
        F.lit([*flags, "any"]), F.array(*flag_cols, F.greatest(*flag_cols))
    )
    # Add a zero-count row so that every alert type appears even when there are no logs.
    placeholder = logs.sparkSession.range(1, numPartitions=1).selectExpr("0L AS count")
    outcomes = {
        "true_positives": "flagged AND threat",
        "false_positives": "flagged AND NOT threat",
        "false_negatives": "NOT flagged AND threat",
        "true_negatives": "NOT flagged AND NOT threat",
    }
    return (
        flag_counts.unionByName(placeholder, allowMissingColumns=True)
        .select(
            "threat", "count", F.explode(predictions).alias("alert_type", "flagged")
        )
        .groupBy("alert_type")
        .agg(
            *[
                F.expr(f"sum(if({cond}, count, 0))").alias(name)
                for name, cond in outcomes.items()
            ]
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def _with_window_flags(logs: DataFrame, rules: RuleSet) -> DataFrame:
    """Return labelled rows, flagged `in_brute_force` or `in_volume` if part of such an alert."""
    attempt_bucket = time_bucket_index("timestamp", rules.brute_force.seconds).alias(
        "slot"
    )
    volume_bucket = time_bucket_index("timestamp", rules.volume.seconds).alias("slot")
    # Struct keys make the join null-safe, matching how window aggregations group null IPs.
    keyed_logs = logs.withColumns(
        {
            "attempt_key": F.when(
                is_blocked(), F.struct(attempt_bucket, "source_ip", "dest_ip")
            ),
            "volume_key": F.struct(volume_bucket, "source_ip"),
        }
    )

    def build_alert_lookup(
        key: str, total: Column, threshold: int, flag_col: str
    ) -> Lookup:
        grouped = keyed_logs.where(
            f"timestamp IS NOT NULL AND {key} IS NOT NULL"
        ).groupBy(key)
        return Lookup.build(
            grouped.agg((total >= threshold).alias(flag_col)).where(flag_col)
        )

    min_attempts = rules.brute_force.threshold
    min_bytes = rules.volume.threshold
    brute_force_windows, volume_windows = run_concurrently(
        logs.sparkSession,
        [
            lambda: build_alert_lookup(
                "attempt_key", F.count("*"), min_attempts, "in_brute_force"
            ),
            lambda: build_alert_lookup(
                "volume_key", exact_sum(byte_count()), min_bytes, "in_volume"
            ),
        ],
    )
    rows = brute_force_windows.attach(
        keyed_logs.where(is_threat().isNotNull()), ["attempt_key"], "left"
    )
    return volume_windows.attach(rows, ["volume_key"], "left")


def _matching_rule_numbers(family: RuleFamily) -> Column:
    rule_numbers = [
        F.when(
            contains_match(F.col(family.field), [pattern], family.ignore_case), rule_no
        )
        for rule_no, pattern in enumerate(family.patterns, start=1)
    ]
    return F.when(
        F.col("alert_type") == family.alert_type,
        F.array_compact(F.array(*rule_numbers)),
    )


def _sum_over_sources(
    per_source: DataFrame, key: str, expected_pairs: Sequence[tuple[str, int]]
) -> DataFrame:
    """Sum counts per alert type and `key`, zero-filling any `expected_pairs` that have no rows."""
    count_cols = [
        name
        for name in per_source.columns
        if name not in ("alert_type", key, "source_ip")
    ]
    alert_types = F.lit([alert_type for alert_type, _ in expected_pairs]).cast(
        "array<string>"
    )
    pairs = F.arrays_zip(
        alert_types, F.lit([key_value for _, key_value in expected_pairs])
    )
    placeholders = per_source.sparkSession.range(1, numPartitions=1).select(
        F.inline(pairs).alias("alert_type", key)
    )
    return (
        per_source.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("alert_type", key)
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.count("source_ip").alias("sources"),
        )
        .fillna(0, count_cols)
    )
