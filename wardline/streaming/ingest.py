"""Ingest the log topic into the log table, and quarantine the records dropped by cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardline.jobs.snapshots import QUARANTINE
from wardline.operators.decoding import get_dropped_records, decode_to_log_rows
from wardline.sinks.table_store import Delivery
from wardline.streaming.job import Stream, StreamJob


class IngestJob(Stream):
    """Appends every record to the log table at `path`, which the batch queries and `watch` read.

    The output is a single append-only table, so Spark's file sink provides exactly-once writes.
    """

    def __init__(self, records: DataFrame, path: str, checkpoint: str) -> None:
        super().__init__(records, checkpoint)
        self.path = path

    def writer(self) -> DataStreamWriter:
        return (
            decode_to_log_rows(self.source)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


class QuarantineJob(StreamJob):
    """Quarantines the records dropped by cleaning, unmodified and with the rejection reason."""

    def transform(self, source: DataFrame) -> DataFrame:
        return get_dropped_records(source)

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        self.store.commit(delivery, add={QUARANTINE: batch})
