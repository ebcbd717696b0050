"""Archive the log topic to a cleaned, deduplicated table partitioned by date."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.times import utc_date
from wardline.operators.decoding import decode_cleaned
from wardline.schema import EVENT_SCHEMA, LOG_FIELDS
from wardline.sinks.table_store import Delivery, Table
from wardline.streaming.job import StreamJob
from wardline.streaming.watermarks import WATERMARK_COLUMN, with_watermark_column

LOG_ARCHIVE = Table(
    "log_archive", f"log_date date, {EVENT_SCHEMA}", partition_by="log_date"
)


class ArchiveJob(StreamJob):
    """Deduplicates events on all ten log fields, writing each in the batch where it first arrives.

    An event stays in state until the watermark, which trails event time by `lateness`, passes it.
    Events behind the watermark are dropped, duplicate or not, and counted in `dropped_as_late`.
    """

    output_mode = "update"

    def __init__(
        self,
        records: DataFrame,
        store: str,
        checkpoint: str,
        *,
        lateness: timedelta = timedelta(days=4),
    ) -> None:
        super().__init__(records, store, checkpoint)
        self.lateness = lateness

    def archive(self) -> DataFrame:
        return self.store.read(LOG_ARCHIVE)

    def transform(self, source: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines bursts of duplicates before the shuffle.
        # current_timestamp() is constant within a batch, so it identifies newly seen events.
        events = decode_cleaned(source, "appended_at")
        return (
            with_watermark_column(events, "timestamp", self.lateness, "appended_at")
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(WATERMARK_COLUMN, *LOG_FIELDS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
            .select(utc_date("timestamp").alias("log_date"), *LOG_FIELDS)
        )

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        self.store.commit(
            delivery, add={LOG_ARCHIVE: batch.hint("rebalance", "log_date")}
        )
