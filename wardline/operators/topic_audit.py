"""Audit issues the streaming jobs don't report: missing records and the effect of cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.alerts import severity_of_type, weight
from wardline.functions.numbers import exact_sum, floor_divide
from wardline.operators.decoding import decode_with_exact_time_flag
from wardline.operators.signals import ALERT_KEY, reaches_threshold, extract_signals
from wardline.operators.skew import Lookup
from wardline.rules import DEFAULT_RULES, RuleSet


def find_offset_gaps(records: DataFrame, block_size: int = 2**16) -> DataFrame:
    """Return each range of missing offsets between consecutive records in a partition.

    Offsets are first counted per block. Gaps between blocks come from their min and max offsets,
    so only records in blocks with missing offsets are shuffled and sorted, block by block.
    """
    block_keys = ("partition_id", "block")
    offsets = records.select(
        "partition_id",
        floor_divide(F.col("msg_offset"), block_size).alias("block"),
        "msg_offset",
        "appended_at",
    )
    blocks = Lookup.build(
        offsets.groupBy(*block_keys).agg(
            F.min("msg_offset").alias("low"),
            F.min_by("appended_at", "msg_offset").alias("low_at"),
            F.max("msg_offset").alias("high"),
            F.max_by("appended_at", "msg_offset").alias("high_at"),
            F.count("*").alias("records"),
        )
    )
    blocks_with_gaps = blocks.where("records <= high - low")
    record_spans = blocks_with_gaps.attach(offsets, block_keys).selectExpr(
        *block_keys,
        "msg_offset AS low",
        "appended_at AS low_at",
        "msg_offset AS high",
        "appended_at AS high_at",
    )
    return _find_gaps_between_spans(record_spans, *block_keys).union(
        _find_gaps_between_spans(blocks.table, "partition_id")
    )


def compare_decoders(records: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Return sources and alert types whose counts differ between lenient and cleaned decoding."""
    amount = F.col("amount")
    lenient_amount = F.when(F.col("exact_time") | F.isnotnull("record"), amount)
    cleaned_amount = F.when(F.isnotnull("event_time"), amount)
    return (
        extract_signals(
            decode_with_exact_time_flag(records), rules, keep=["exact_time"]
        )
        .groupBy(*ALERT_KEY)
        .agg(
            exact_sum(lenient_amount).alias("lenient"),
            exact_sum(cleaned_amount).alias("cleaned"),
        )
        .groupBy("source_ip", "alert_type")
        .agg(
            F.count_if(reaches_threshold(F.col("lenient"), rules)).alias(
                "lenient_alerts"
            ),
            F.count_if(reaches_threshold(F.col("cleaned"), rules)).alias(
                "cleaned_alerts"
            ),
        )
        .where("lenient_alerts != cleaned_alerts")
        .withColumn("severity", severity_of_type(rules))
        .withColumn(
            "score_change", F.expr("cleaned_alerts - lenient_alerts") * weight()
        )
        .drop("severity")
    )


def _find_gaps_between_spans(spans: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("low")
    return (
        spans.select(
            "*",
            F.lag("high").over(window).alias("before"),
            F.lag("high_at").over(window).alias("before_at"),
        )
        .where("before + 1 < low")
        .selectExpr(
            "partition_id",
            "before + 1 AS first_missing",
            "low - 1 AS last_missing",
            "low - before - 1 AS missing_records",
            "before_at",
            "low_at AS after_at",
        )
    )
