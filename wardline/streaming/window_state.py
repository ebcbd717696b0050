"""Window totals maintained across micro-batches in Spark's state store."""

from datetime import timedelta
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import exact_sum
from wardline.functions.times import floor_time
from wardline.operators.signals import ALERT_KEY, is_row_count, reaches_threshold
from wardline.rules import RuleSet
from wardline.streaming.watermarks import WATERMARK_COLUMN, with_watermark_column


def running_totals(
    signals_df: DataFrame,
    rules: RuleSet,
    delay: timedelta | None = None,
    arrival_col: str | None = None,
) -> DataFrame:
    """Return the running `total` of each candidate alert updated by a micro-batch, in update mode.

    `gross` is the total excluding negative amounts. Alerts whose gross is below the threshold have
    never reached it and are filtered out. Row counts reset in each micro-batch. State is retained
    indefinitely unless a watermark `delay` is set, in which case signals later than that are
    dropped. Signals from the same log row are always dropped together. `arrival_col` is the arrival
    timestamp column used to detect clock skew.
    """
    group_cols = ALERT_KEY
    if delay is not None:
        period_seconds = lcm(rules.brute_force.seconds, rules.volume.seconds)
        period_df = signals_df.withColumn(
            "period", floor_time("event_time", period_seconds)
        )
        signals_df = with_watermark_column(
            period_df, "period", delay + timedelta(seconds=period_seconds), arrival_col
        )
        group_cols = (*group_cols, WATERMARK_COLUMN)
    batch_timestamp = F.unix_micros(F.current_timestamp()).cast("string")
    totals_df = (
        signals_df.withColumn(
            "record", F.when(is_row_count(), batch_timestamp).otherwise(F.col("record"))
        )
        .withColumn("event_time", F.when(~is_row_count(), F.col("event_time")))
        .groupBy(*group_cols)
        .agg(
            exact_sum(F.col("amount")).alias("total"),
            exact_sum(F.greatest("amount", F.lit(0))).alias("gross"),
        )
    )
    return totals_df.where(
        reaches_threshold(F.col("gross"), rules) | is_row_count()
    ).drop(WATERMARK_COLUMN)


def with_window_totals(
    signals_df: DataFrame, rules: RuleSet, delay: timedelta | None, arrival_col: str
) -> DataFrame:
    """Union a micro-batch's signals, which have an `amount`, with its windows' `running_totals`.

    Each branch of the union scans the micro-batch separately.
    """
    window_signals_df = signals_df.where(
        "record IS NULL AND event_time IS NOT NULL AND amount IS NOT NULL"
    )
    totals_df = running_totals(window_signals_df, rules, delay, arrival_col)
    return signals_df.unionByName(totals_df, allowMissingColumns=True)
