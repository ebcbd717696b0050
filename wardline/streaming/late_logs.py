"""Capture rows that arrive too late for a watermarked detector, so they can be backfilled."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numbers import floor_divide
from wardline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket_index,
)
from wardline.operators.skew import Lookup
from wardline.schema import LOG_SCHEMA
from wardline.session import cached
from wardline.sinks.table_store import Delivery, Table
from wardline.sources.tables import get_max_timestamp
from wardline.streaming.final_windows import DEFAULT_LATENESS
from wardline.streaming.job import StreamJob

LATE_LOGS = Table(
    "late_logs", f"{LOG_SCHEMA}, high_mark timestamp, behind_seconds bigint"
)
# Two rows summarize all previous input: the maximum timestamp at the latest arrival time, and the
# maximum before it. Both are needed because rows with the same arrival time can span batches.
HIGH_WATER_MARKS = Table("high_marks", "received_at timestamp, timestamp timestamp")


class LateLogJob(StreamJob):
    """Writes the rows whose timestamp is more than `lateness` behind their high-water mark.

    A row's high-water mark is the maximum timestamp among the rows received strictly before it.
    """

    def __init__(
        self,
        logs: DataFrame,
        store: str,
        checkpoint: str,
        *,
        lateness: timedelta = DEFAULT_LATENESS,
    ) -> None:
        super().__init__(logs, store, checkpoint)
        self.lateness = lateness

    def late_logs(self) -> DataFrame:
        return self.store.read(LATE_LOGS)

    def transform(self, source: DataFrame) -> DataFrame:
        return source.where("timestamp IS NOT NULL")

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        arrivals = (
            batch.select(*HIGH_WATER_MARKS.columns)
            .union(self.store.read(HIGH_WATER_MARKS))
            .groupBy("received_at")
            .agg(F.max("timestamp").alias("timestamp"))
        )
        with cached(arrivals):
            is_latest = F.col("received_at") == get_max_timestamp(
                arrivals, "received_at"
            )
            high_water_marks = arrivals.groupBy(is_latest).agg(
                *[F.max(name).alias(name) for name in HIGH_WATER_MARKS.columns]
            )
            late_rows = _find_late_rows(batch, arrivals, self.lateness.total_seconds())
            self.store.commit(
                delivery,
                add={LATE_LOGS: late_rows},
                replace={HIGH_WATER_MARKS: high_water_marks},
            )


def _find_late_rows(
    logs: DataFrame, arrivals: DataFrame, lateness_seconds: float
) -> DataFrame:
    """Return the rows that are more than `lateness_seconds` behind their high-water mark.

    The global running maximum is computed in stages: within each 100 ms bucket, within each hour,
    and across hours. No task sorts more than a bucket's 100,000 arrival times or an hour's 36,000
    buckets. Full rows are shuffled only if they are late relative to the high-water mark at the
    end of their bucket.
    """
    bucket = floor_divide(F.unix_micros("received_at"), MICROS_PER_SECOND // 10).alias(
        "tenth"
    )
    buckets = arrivals.groupBy(
        time_bucket_index("received_at", HOUR).alias("hour"), bucket
    )
    buckets = buckets.agg(F.max("timestamp").alias("timestamp"))
    hourly_max = buckets.groupBy("hour").agg(F.max("timestamp").alias("timestamp"))
    max_before_hour = hourly_max.select(
        "hour", _max_preceding_timestamp("hour").alias("before_hour")
    )
    high_water_marks = buckets.join(max_before_hour, "hour").select(
        "tenth",
        F.col("timestamp").alias("highest"),
        F.greatest("before_hour", _max_preceding_timestamp("tenth", "hour")).alias(
            "inherited"
        ),
    )
    candidates = (
        Lookup.build(high_water_marks)
        .attach(logs.select("*", bucket), ["tenth"])
        .where(
            seconds_between("timestamp", F.greatest("highest", "inherited"))
            > lateness_seconds
        )
    )
    max_within_bucket = arrivals.select("*", bucket).select(
        "received_at", _max_preceding_timestamp("received_at", "tenth").alias("within")
    )
    lag_seconds = seconds_between("timestamp", "high_mark")
    return (
        candidates.join(max_within_bucket, "received_at")
        .withColumn("high_mark", F.greatest("inherited", "within"))
        .where(lag_seconds > lateness_seconds)
        .withColumn("behind_seconds", F.floor(lag_seconds))
    )


def _max_preceding_timestamp(order: str, *partition_by: str) -> Column:
    window_spec = (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("timestamp").over(window_spec)
