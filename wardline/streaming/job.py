"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

import logging
import threading
import time
from abc import ABC, abstractmethod
from datetime import timedelta
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardline.files import StoragePath
from wardline.session import is_local, session_settings
from wardline.sinks.table_store import Delivery, TableStore

logger = logging.getLogger(__name__)

TRIGGER_SECONDS = 5

# Defaults for each stream's cloned session. Values set by the user take precedence.
_STREAM_DEFAULTS = {
    # Use RocksDB because state outgrows the heap. Changelogs keep commits proportional to the batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Let AQE coalesce a small cached batch so it is written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Batches are cached for only a few seconds, so compression isn't worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# On local disk, the default checkpoint file manager spawns several shell processes per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
# Start streams one at a time, as the defaults are set on the shared session while it is cloned.
_START_LOCK = threading.Lock()


class Stream(ABC):
    """Base class for a streaming query over `source`, with offsets and state in `checkpoint`.

    `dropped_as_late` counts the late state updates dropped during this run, and each batch that
    drops any logs a warning. Rows for the same window or event within a task count as one update.
    """

    lateness: timedelta | None = None

    def __init__(self, source: DataFrame, checkpoint: str) -> None:
        self.spark = source.sparkSession
        self.source = source
        self.checkpoint = checkpoint
        self.dropped_as_late = 0
        self._query: StreamingQuery | None = None
        self._reported_batch = -1

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the writer that defines the stream's transformations and sink."""

    def start(self, trigger_seconds: float = TRIGGER_SECONDS) -> StreamingQuery:
        """Run in the background until stopped, with a micro-batch every `trigger_seconds`."""
        return self._start(processingTime=f"{int(trigger_seconds * 1000)} milliseconds")

    def run_until_idle(self, trigger_seconds: float = TRIGGER_SECONDS) -> Self:
        """Run like `start`, but stop at the first trigger with no new data."""
        query = self.start(trigger_seconds)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        self._report_late_drops()
        return self

    def catch_up(self) -> Self:
        """Process all currently available data, then stop."""
        self._start(availableNow=True).awaitTermination()
        self._report_late_drops()
        return self

    def finish(self) -> Self:
        """Process the rest of an input that has ended, then flush pending results."""
        self.catch_up().close_windows()
        return self

    def close_windows(self) -> None:
        """Flush the results of windows that are still open, if the job buffers any."""

    def note_dropped(self, batch_id: int, dropped_count: int) -> None:
        """Count and log the late updates dropped by a batch, at most once per batch."""
        if dropped_count and batch_id > self._reported_batch:
            self._reported_batch = batch_id
            self.dropped_as_late += dropped_count
            logger.warning(
                "batch %d dropped %d updates as too late", batch_id, dropped_count
            )

    def _start(self, **trigger: Any) -> StreamingQuery:
        writer = (
            self.writer()
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with _START_LOCK, session_settings(
            self.spark, _get_stream_settings(self.spark, self.checkpoint)
        ):
            self._query = writer.start()
        return self._query

    def _report_late_drops(self) -> None:
        """Report watermark drops for the last completed batch, even if idle triggers followed."""
        last_progress = (
            self._query.lastProgress
            if self._query and self.lateness is not None
            else None
        )
        if last_progress is None:
            return
        for progress in (
            [last_progress]
            if "addBatch" in last_progress.durationMs
            else self._query.recentProgress
        ):
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            self.note_dropped(progress.batchId, dropped_count)


class StreamJob(Stream):
    """A stream that maintains tables in the `store` directory.

    Spark replays the last batch after a crash. The store tracks committed batches, so writes are
    idempotent.
    """

    output_mode = "append"
    store_type = TableStore

    def __init__(self, source: DataFrame, store: str, checkpoint: str) -> None:
        super().__init__(source, checkpoint)
        self.store = self.store_type(self.spark, store)
        self.batch_started = time.monotonic()

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, which may be stateful."""
        return source

    @abstractmethod
    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        """Write a micro-batch of `transform` output to the store in at most one commit."""

    def after_batch(self) -> None:
        """Hook called after a batch is stored, and again if the batch is replayed."""

    def writer(self) -> DataStreamWriter:
        stream_writer = self.transform(self.source).writeStream.outputMode(
            self.output_mode
        )
        return stream_writer.foreachBatch(self._handle)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.batch_started = time.monotonic()
        # Include the query ID so batches from a new checkpoint aren't mistaken for replays.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        delivery = Delivery(f"stream {query_id}", batch_id, in_order=True)
        self._report_late_drops()
        # Spark disables adaptive execution for stateful streams, but these are batch queries.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            if self.store.has_applied(delivery):
                # Force evaluation, since streaming state only advances when the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                self.write_batch(batch, delivery)
            self.after_batch()


def _get_stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = dict(_STREAM_DEFAULTS)
    if StoragePath(spark, checkpoint).is_on_local_disk():
        settings.update(_LOCAL_DISK_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition opens a state store, and these are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
