"""Streaming job that reads the log topic, runs the three detectors and stores the alerts."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.alerts import DETECTORS, detector_of_type
from wardline.operators.decoding import DECODERS
from wardline.operators.signals import (
    ALERT_KEY,
    to_alerts,
    is_row_count,
    reaches_threshold,
    extract_signals,
)
from wardline.rules import DEFAULT_RULES, RuleSet
from wardline.schema import LOG_FIELDS, RECORD_ID
from wardline.session import cached
from wardline.sinks.alert_store import AlertStore
from wardline.sinks.database import DatabaseMirror
from wardline.sinks.table_store import Delivery, Table
from wardline.sources.topic import StartPosition, Topic
from wardline.streaming.job import StreamJob
from wardline.streaming.preview import Preview
from wardline.streaming.window_state import running_totals, with_window_totals

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one micro-batch: row count, new alerts per detector and duration.

    `late_rows` counts the rows excluded from their windows for exceeding the allowed lateness.
    """

    batch_id: int
    rows: int
    alerts: dict[str, int]
    withdrawn: int
    seconds: float
    late_rows: int = 0


def log_report(report: BatchReport) -> None:
    logger.info("%s", report)


class TopicJob(StreamJob):
    """Base class for jobs that read the log topic and maintain the alert store.

    `start` applies only to the first run. `batch_limit` caps the micro-batch size, in the topic's
    own unit. Every batch is reported to `on_batch` and displayed by `preview`, and its changes are
    published to `mirror`.
    """

    store_type = AlertStore
    store: AlertStore

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        store: str,
        checkpoint: str,
        *,
        start: StartPosition = "earliest",
        batch_limit: int | None = None,
        rules: RuleSet = DEFAULT_RULES,
        mirror: DatabaseMirror | None = None,
        on_batch: Callable[[BatchReport], None] = log_report,
        preview: Preview | None = None,
    ) -> None:
        super().__init__(
            topic.stream(spark, checkpoint, start, batch_limit), store, checkpoint
        )
        self.rules = rules
        self.mirror = mirror
        self.on_batch = on_batch
        self.preview = preview
        # A previous run may have stopped after its last commit but before publishing it.
        self._mirrored_version = max(self.store.version - 1, 0)

    def after_batch(self) -> None:
        if self.mirror and self._mirrored_version < self.store.version:
            self.mirror.publish(self.store, since=self._mirrored_version)
            self._mirrored_version = self.store.version

    def record_moves(
        self,
        updates: DataFrame,
        delivery: Delivery,
        logs: DataFrame | None = None,
        appends: Mapping[Table, DataFrame] | None = None,
        late_rows: int = 0,
    ) -> None:
        """Store and report the alerts that this batch raises or retracts.

        An alert's current status comes from `total` and its previous status from `stood`. It is
        retracted when negative byte counts bring its total back below the threshold. `updates`
        also holds the batch's row counts, and `logs` holds its log rows for the preview. A batch
        with no changes is not written.
        """
        was_active = F.col("stood")
        is_active = reaches_threshold(F.col("total"), self.rules)
        with cached(
            updates.where((is_active != was_active) | is_row_count())
        ) as updates:
            *counts, retracted_count, row_count = updates.agg(
                *(
                    F.count_if(is_active & (detector_of_type(self.rules) == name))
                    for name in DETECTORS
                ),
                F.count_if(was_active),
                F.sum(F.when(is_row_count(), F.col("total"))),
            ).first()
            alert_counts = dict(zip(DETECTORS, counts))
            alerts = updates.where(is_active)
            if any(counts) or retracted_count or (appends and row_count):
                retractions = updates.where(was_active) if retracted_count else None
                self.store.record_changes(alerts, retractions, delivery, appends)
            if self.preview and row_count:
                self.preview.of_received(delivery.number, logs)
                for detector in filter(alert_counts.get, DETECTORS):
                    self.preview.of_alerts(
                        delivery.number, detector, alerts, logs, self.rules
                    )
        seconds = round(time.monotonic() - self.batch_started, 3)
        self.on_batch(
            BatchReport(
                delivery.number,
                int(row_count or 0),
                alert_counts,
                retracted_count,
                seconds,
                late_rows,
            )
        )


class DetectionJob(TopicJob):
    """Runs stateful detection across batches and stores each alert in the batch that raises it.

    The stored result is independent of batch boundaries. `decoding` is "cleaned" or "lenient".
    Without `lateness`, no records are dropped as late and state grows with the number of windows
    and alerts. With it, state is bounded but late rows are missed. Setting `lateness` or `preview`
    requires the input rows alongside the aggregated state, so each batch is read twice.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        store: str,
        checkpoint: str,
        *,
        decoding: str = "cleaned",
        lateness: timedelta | None = None,
        **options,
    ) -> None:
        super().__init__(spark, topic, store, checkpoint, **options)
        self.decode = DECODERS[decoding]
        self.lateness = lateness

    def transform(self, source: DataFrame) -> DataFrame:
        extra_columns = ["appended_at"]
        if self.preview:
            extra_columns.append(
                F.when(is_row_count(), F.struct(*RECORD_ID, *LOG_FIELDS)).alias("log")
            )
        signals = extract_signals(
            self.decode(source, "appended_at"),
            self.rules,
            extra_columns,
            count_rows=True,
        )
        if self._needs_rows():
            return with_window_totals(signals, self.rules, self.lateness, "appended_at")
        return running_totals(signals.where("amount IS NOT NULL"), self.rules)

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        if not self._needs_rows():
            with cached(batch):
                self.record_moves(self._moves(batch), delivery)
            return
        is_input_row = F.isnull("total")
        with cached(
            batch.where(~is_input_row | F.isnotnull("record") | is_row_count())
        ) as batch:
            timestamped_count, aggregated_count = (
                batch.where(is_row_count())
                .agg(F.count("event_time"), F.sum("total"))
                .first()
            )
            windows = batch.where(~is_input_row & ~is_row_count()).groupBy(*ALERT_KEY)
            totals = windows.agg(F.max("total").alias("total")).union(
                batch.where(is_input_row).select(*ALERT_KEY, "amount")
            )
            logs = (
                batch.where(is_input_row & is_row_count()).select("log.*")
                if self.preview
                else None
            )
            late_rows = timestamped_count - int(aggregated_count or 0)
            self.record_moves(self._moves(totals), delivery, logs, late_rows=late_rows)

    def _needs_rows(self) -> bool:
        return self.lateness is not None or self.preview is not None

    def _moves(self, totals: DataFrame) -> DataFrame:
        """Convert totals to alert rows, flagging the previously active ones in `stood`.

        Each record arrives only once, so only windowed alerts can already be active.
        """
        windowed_types = (
            self.rules.brute_force.alert_type,
            self.rules.volume.alert_type,
        )
        alerts_with_status = self.store.with_standing(
            to_alerts(totals, self.rules), windowed_types
        )
        return alerts_with_status.withColumnRenamed("feed", "stood").drop("counters")
