"""Detection within fixed-size batches of the topic, and an audit of the alerts this misses.

A batch is a range of consecutive offsets in one partition, so it does not depend on how the
records are delivered and never exceeds the batch size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.alerts import DETECTORS, detector_of_type
from wardline.functions.numbers import clamp_to_bigint, floor_divide
from wardline.operators.decoding import decode_cleaned
from wardline.operators.signals import (
    ALERT_KEY,
    is_row_count,
    reaches_threshold,
    extract_signals,
    aggregate_signals,
)
from wardline.rules import DEFAULT_RULES, RuleSet

BATCH_SIZE = 100
BATCH = ("partition_id", "batch_no")


def with_batch_no(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add `batch_no` by bucketing record offsets into ranges of `batch_size`."""
    return records.withColumn("batch_no", floor_divide(F.col("msg_offset"), batch_size))


def compute_batch_totals(
    records: DataFrame, batch_size: int = BATCH_SIZE, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Compute each candidate alert's total and the row count per batch of cleaned records."""
    logs = with_batch_no(decode_cleaned(records), batch_size)
    return aggregate_signals(
        extract_signals(logs, rules, keep=BATCH, count_rows=True), scope=BATCH
    )


def compute_batch_metrics(
    records: DataFrame, batch_size: int = BATCH_SIZE, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Count each batch's input records, rows retained after cleaning, and alerts per detector."""
    detector = F.col("detector")
    totals = compute_batch_totals(records, batch_size, rules).select(
        *BATCH,
        F.when(is_row_count(), F.col("total").cast("bigint")).alias("rows"),
        detector_of_type(rules).alias("detector"),
        reaches_threshold(F.col("total"), rules).alias("raised"),
    )
    input_records = with_batch_no(records, batch_size).select(*BATCH)
    return (
        totals.unionByName(input_records, allowMissingColumns=True)
        .groupBy(*BATCH)
        .agg(
            F.count_if(detector.isNull()).alias("records"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_kept"),
            *[
                F.count_if(F.col("raised") & (detector == name)).alias(f"{name}_alerts")
                for name in DETECTORS
            ],
        )
        .withColumn("skipped", F.col("rows_kept") == 0)
    )


def batch_previews(
    records: DataFrame,
    batch_size: int = BATCH_SIZE,
    max_rows: int = 3,
    max_alerts: int = 5,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return each batch's first `max_rows` rows and `max_alerts` alerts per detector, by offset."""
    logs = with_batch_no(decode_cleaned(records), batch_size)
    row = F.struct("timestamp", "source_ip", "action").alias("row")
    signals = extract_signals(
        logs, rules, (*BATCH, "msg_offset", "request_path", row), count_rows=True
    )
    alert_window = Window.partitionBy(*BATCH, *ALERT_KEY)
    total = F.sum(F.col("amount").cast("decimal(38,0)")).over(alert_window)
    # Keep one row per alert: the signal with the lowest offset.
    is_alert = reaches_threshold(total, rules) & (
        F.col("msg_offset") == F.min("msg_offset").over(alert_window)
    )

    def build_preview_column(
        name: str, row_value: Column, alert_value: Column
    ) -> Column:
        return F.when(is_row_count(), row_value).otherwise(alert_value).alias(name)

    path = F.col("request_path")
    preview_items = (
        signals.repartition(*BATCH)
        .withColumn("is_alert", is_alert)
        .where(is_row_count() | F.col("is_alert"))
        .select(
            *BATCH,
            "msg_offset",
            build_preview_column("section", F.lit("received"), detector_of_type(rules)),
            build_preview_column(
                "event_time", F.col("row.timestamp"), F.col("event_time")
            ),
            F.col("row.source_ip").alias("source_ip"),
            build_preview_column("detail", F.col("row.action"), F.col("alert_type")),
            build_preview_column(
                "request_path", path, F.when(F.isnotnull("record"), path)
            ),
        )
    )
    section_window = Window.partitionBy(*BATCH, "section")
    section_limit = F.when(F.col("section") == "received", max_rows).otherwise(
        max_alerts
    )
    return preview_items.select(
        *BATCH,
        "section",
        F.row_number()
        .over(section_window.orderBy("msg_offset", "detail"))
        .alias("slot"),
        F.count("*").over(section_window).alias("found"),
        "event_time",
        "source_ip",
        "detail",
        "request_path",
    ).where(F.col("slot") <= section_limit)


def audit_batch_boundaries(
    records: DataFrame, batch_size: int = BATCH_SIZE, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Classify each true window alert as missed, caught or repeated by per-batch detection."""
    meets_threshold = reaches_threshold(F.col("total"), rules)
    alert_count = F.col("batch_alerts")
    return (
        compute_batch_totals(records, batch_size, rules.windows_only())
        .groupBy(
            "alert_type",
            F.col("event_time").alias("window_start"),
            "source_ip",
            "dest_ip",
        )
        .agg(
            clamp_to_bigint(F.sum("total")).alias("total"),
            F.count("*").alias("batches"),
            F.count_if(meets_threshold).alias("batch_alerts"),
        )
        .where(meets_threshold)
        .withColumn(
            "outcome",
            F.when(alert_count == 0, "missed")
            .when(alert_count == 1, "caught")
            .otherwise("repeated"),
        )
    )
