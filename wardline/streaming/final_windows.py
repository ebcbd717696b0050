"""Streaming window detectors that emit one final alert per window.

A window closes when event time passes its end by the allowed lateness. Its alert is then written
and its state evicted. Rows that arrive afterwards are dropped; `late_logs` can capture them.
Windows with invalid timestamps (far in the future or before 1970) stay open until the job finishes.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.logs import byte_count
from wardline.functions.numbers import exact_sum
from wardline.operators import detectors
from wardline.rules import BRUTE_FORCE, VOLUME, WindowRule
from wardline.session import cached
from wardline.sinks.table_store import Delivery, Table
from wardline.streaming.job import StreamJob
from wardline.streaming.watermarks import WATERMARK_COLUMN, with_watermark_column

DEFAULT_LATENESS = timedelta(minutes=10)

_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, source_ip string"
_ALERT_DETAILS_SCHEMA = "alert_type string, severity string, description string"
_LATEST_WINDOW_KEY = "newest_window_micros"
_CLOSED_THROUGH_KEY = "closed_through_micros"


class FinalWindowJob(StreamJob):
    """Aggregates rows into windows across batches and writes each window's alert when it closes.

    Spark's state store holds the totals of all open windows. The few that may raise an alert are
    also persisted to a table, from which they are evaluated when they close or the job finishes.
    """

    output_mode = "update"
    table: Table
    # Key columns that, together with the window, uniquely identify an alert.
    addresses: tuple[str, ...]
    slide_seconds: int | None = None

    def __init__(
        self,
        logs: DataFrame,
        store: str,
        checkpoint: str,
        rule: WindowRule,
        lateness: timedelta,
    ) -> None:
        super().__init__(logs, store, checkpoint)
        self.rule = rule
        self.lateness = lateness
        self._open_for = timedelta(seconds=rule.seconds) + lateness
        # Table schemas are split on ", ", so only commas between columns may precede a space.
        columns = [*map(" ".join, self.transform(logs).dtypes), "version bigint"]
        self._open = Table(f"open_{self.table.name}", ", ".join(columns), self._latest)

    @abstractmethod
    def totals(self, windowed: DataFrame) -> DataFrame:
        """Aggregate by window, `addresses` and `WATERMARK_COLUMN`, and add a `may_alert` flag.

        Once `may_alert` is true for a window, it must remain true.
        """

    @abstractmethod
    def judge(self, totals: DataFrame) -> DataFrame:
        """Return the alerts raised by the window totals."""

    def alerts(self) -> DataFrame:
        return self.store.read(self.table)

    def transform(self, source: DataFrame) -> DataFrame:
        windowed = detectors.assign_windows(source, self.rule, self.slide_seconds)
        return self.totals(
            with_watermark_column(
                windowed, "window.start", self._open_for, "received_at"
            )
        )

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        # Like Spark's watermark, this is based on previous batches only.
        previous_max = F.lit(self.store.mark(_LATEST_WINDOW_KEY)).cast("bigint")
        age = previous_max - F.unix_micros(WATERMARK_COLUMN)
        is_expired = (age >= self._open_for // timedelta(microseconds=1)).eqNullSafe(
            True
        )
        # In Spark 4.1, column pruning fails on a cached DataFrame with a known sort order.
        # Coalescing discards the ordering metadata without a shuffle.
        num_partitions = int(
            batch.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        with cached(batch.coalesce(num_partitions)) as batch:
            current_max = batch.agg(
                F.greatest(F.unix_micros(F.max(WATERMARK_COLUMN)), previous_max)
            ).first()[0]
            updates = batch.where("may_alert").selectExpr(
                "*", f"{self.store.version}L AS version"
            )
            totals = updates.union(self.store.read(self._open))
            appends, overwrites = {self._open: updates}, {}
            if not totals.where(is_expired).isEmpty():
                totals = self._latest(totals)
                appends = {
                    self.table: self._unwritten(self.judge(totals.where(is_expired)))
                }
                overwrites = {self._open: totals.where(~is_expired)}
            self.store.commit(
                delivery,
                add=appends,
                replace=overwrites,
                marks={_LATEST_WINDOW_KEY: current_max},
            )

    def close_windows(self) -> None:
        with cached(self._unwritten(self.judge(self.store.read(self._open)))) as alerts:
            max_start = F.unix_micros(F.max("window_start"))
            closed_through = F.lit(self.store.mark(_CLOSED_THROUGH_KEY))
            last_start = alerts.agg(F.greatest(max_start, closed_through)).first()[0]
            if last_start is not None:
                self.store.commit(
                    add={self.table: alerts}, marks={_CLOSED_THROUGH_KEY: last_start}
                )

    def _latest(self, totals: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*totals.columns), "version").alias("latest")
        return (
            totals.groupBy("window", WATERMARK_COLUMN, *self.addresses)
            .agg(latest)
            .select("latest.*")
        )

    def _unwritten(self, alerts: DataFrame) -> DataFrame:
        """Exclude alerts that have already been written.

        If a finished job is restarted, the windows that it closed early close a second time.
        """
        closed_through = self.store.mark(_CLOSED_THROUGH_KEY)
        if closed_through is None:
            return alerts
        key = F.struct("window_start", *self.addresses).alias("key")
        closed_early = F.col("window_start") <= F.timestamp_micros(
            F.lit(closed_through)
        )
        return alerts.select("*", key).join(
            self.alerts().where(closed_early).select(key), "key", "anti"
        )


class BruteForceJob(FinalWindowJob):
    """Writes final brute-force alerts."""

    table = Table(
        "brute_force_alerts",
        f"{_WINDOW_SCHEMA}, dest_ip string, attempts bigint, protocol string, {_ALERT_DETAILS_SCHEMA}",
    )
    addresses = ("source_ip", "dest_ip")

    def __init__(
        self,
        logs: DataFrame,
        store: str,
        checkpoint: str,
        *,
        lateness: timedelta = DEFAULT_LATENESS,
        rule: WindowRule = BRUTE_FORCE,
    ) -> None:
        super().__init__(logs, store, checkpoint, rule, lateness)

    def totals(self, windowed: DataFrame) -> DataFrame:
        totals = detectors.aggregate_attempts(windowed, WATERMARK_COLUMN)
        return totals.withColumn("may_alert", F.col("attempts") >= self.rule.threshold)

    def judge(self, totals: DataFrame) -> DataFrame:
        return detectors.apply_attempt_threshold(totals, self.rule)


class VolumeJob(FinalWindowJob):
    """Final volume alerts. With `slide_seconds` windows overlap, catching bursts on an edge."""

    table = Table(
        "volume_alerts",
        f"{_WINDOW_SCHEMA}, volume_transferred bigint, {_ALERT_DETAILS_SCHEMA}",
    )
    addresses = ("source_ip",)

    def __init__(
        self,
        logs: DataFrame,
        store: str,
        checkpoint: str,
        *,
        lateness: timedelta = DEFAULT_LATENESS,
        rule: WindowRule = VOLUME,
        slide_seconds: int | None = None,
    ) -> None:
        self.slide_seconds = slide_seconds
        super().__init__(logs, store, checkpoint, rule, lateness)

    def totals(self, windowed: DataFrame) -> DataFrame:
        positive_total = exact_sum(F.greatest("bytes", F.lit(0)))
        return (
            windowed.withColumn("bytes", byte_count())
            .groupBy("window", "source_ip", WATERMARK_COLUMN)
            .agg(
                exact_sum(F.col("bytes")).alias("total_bytes"),
                (positive_total >= self.rule.threshold).alias("may_alert"),
            )
        )

    def judge(self, totals: DataFrame) -> DataFrame:
        return detectors.apply_volume_threshold(totals, self.rule)
