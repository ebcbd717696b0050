"""Single-pass implementation of all three detectors over decoded topic records.

A *signal* is one log row's contribution to a candidate alert: an attempt in a brute-force window,
a byte count in a volume window, or a match for a per-record pattern alert. Signals are summed by
`ALERT_KEY`, and an alert is active while its total meets the threshold. Totals are additive across
tasks and micro-batches, which the streaming jobs rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.alerts import alert_id, severity_of_type
from wardline.functions.logs import byte_count, is_blocked, matched_types
from wardline.functions.numbers import exact_sum
from wardline.functions.text import map_values
from wardline.functions.times import floor_time
from wardline.rules import DEFAULT_RULES, RuleSet
from wardline.schema import RECORD_ID

# `event_time` is the window start or record timestamp; `record` is set only for pattern alerts.
WINDOW_KEY = ("alert_type", "source_ip", "dest_ip", "event_time")
ALERT_KEY = (*WINDOW_KEY, "record")

# The `alert_type` of signals that only count rows and never trigger an alert.
ROW_COUNT = "row count"


def extract_signals(
    logs: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    keep: Sequence[Column | str] = (),
    row_id: Sequence[str] = RECORD_ID,
    count_rows: bool = False,
) -> DataFrame:
    """Explode log rows into signals with the `keep` columns, `ALERT_KEY` and an `amount`.

    If `count_rows` is set, each row also emits a `ROW_COUNT` signal to count rows in the same pass.
    """
    has_timestamp = F.isnotnull("timestamp")
    signal_types = F.array(
        F.lit(ROW_COUNT if count_rows else None),
        F.when(has_timestamp & is_blocked(), rules.brute_force.alert_type),
        F.when(has_timestamp, rules.volume.alert_type),
        *matched_types(rules.families),
    )
    alert_type = F.col("alert_type")
    is_brute_force = alert_type == rules.brute_force.alert_type
    is_volume = alert_type == rules.volume.alert_type
    is_pattern = alert_type.isin([family.alert_type for family in rules.families])
    event_time = (
        F.when(is_brute_force, floor_time("timestamp", rules.brute_force.seconds))
        .when(is_volume, floor_time("timestamp", rules.volume.seconds))
        .otherwise(F.col("timestamp"))
    )
    return (
        logs.withColumn("alert_type", F.explode(signal_types))
        .where("alert_type IS NOT NULL")
        .select(
            *keep,
            "alert_type",
            F.when(~is_row_count(), F.col("source_ip")).alias("source_ip"),
            F.when(is_brute_force, F.col("dest_ip")).alias("dest_ip"),
            event_time.alias("event_time"),
            F.when(is_pattern, F.concat_ws(":", *row_id)).alias("record"),
            F.when(is_volume, byte_count()).otherwise(1).alias("amount"),
        )
    )


def is_row_count() -> Column:
    """Return whether a signal or total has the `ROW_COUNT` type."""
    return F.col("alert_type") == ROW_COUNT


def aggregate_signals(signals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the `total` for each candidate alert and the row count, grouped by `scope`."""
    normalized = signals.withColumn(
        "event_time", F.when(~is_row_count(), F.col("event_time"))
    )
    return normalized.groupBy(*scope, *ALERT_KEY).agg(
        exact_sum(F.col("amount")).alias("total")
    )


def reaches_threshold(total: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Return whether `total` meets the threshold for the row's `alert_type`; never null."""
    thresholds = {
        rule.alert_type: rule.threshold for rule in (rules.brute_force, rules.volume)
    }
    meets_threshold = total >= map_values(F.col("alert_type"), thresholds, 1)
    return meets_threshold.eqNullSafe(True) & ~is_row_count()


def to_alerts(
    totals: DataFrame, rules: RuleSet = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `alert_id` and `severity` to rows that have the `ALERT_KEY` columns."""
    return totals.withColumns(
        {"alert_id": alert_id("record", *scope), "severity": severity_of_type(rules)}
    )
