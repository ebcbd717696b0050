"""The log topic, backed by either Kafka or a folder of Parquet files.

Both backends read and write `RECORD_SCHEMA` records, so every job can run against either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.files import StoragePath
from wardline.functions.times import to_micros
from wardline.schema import RECORD_ID, RECORD_SCHEMA
from wardline.sources.tables import get_max_timestamp, stream_parquet

# Starting position for a job's first run: the earliest offset, the latest offset or a timestamp.
StartPosition = Literal["earliest", "latest"] | datetime

# Maximum records or files per batch when processing a backlog without a `batch_limit`.
BACKLOG_RECORDS = 10_000_000
BACKLOG_FILES = 1000


class Topic(Protocol):
    """Interface that jobs use to read from and write to a topic."""

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_limit: int | None,
    ) -> DataFrame:
        """Stream records from `start`, or resume from an existing `checkpoint`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def send(self, records: DataFrame) -> None:
        """Append records, preserving offset order within each partition and key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; `batch_limit` counts records. Requires Spark's Kafka connector.

    Offsets that the broker has already expired are skipped unless `options` sets
    `failOnDataLoss`. Use `topic_audit.find_offset_gaps` to identify the missing offsets.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_limit: int | None,
    ) -> DataFrame:
        options = self.read_options(start, batch_limit or BACKLOG_RECORDS)
        return records_from_kafka(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(
            **self.read_options("earliest", None)
        )
        return records_from_kafka(reader.load())

    def send(self, records: DataFrame) -> None:
        records_to_kafka(records).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(
        self, start: StartPosition, batch_limit: int | None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            # Records are keyed by source, so split a hot key's partition across several tasks.
            "maxRecordsPerPartition": "100000",
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(-(-to_micros(start) // 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        if batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "topic": self.name,
            **self.options,
        }


def records_from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `RECORD_SCHEMA`."""
    return messages.selectExpr(
        "CAST(partition AS bigint) AS partition_id",
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS appended_at",
    )


def records_to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to key/value rows for Spark's Kafka sink.

    Kafka preserves order only per producer, so records with the same partition and key are
    written by the same task.
    """
    return (
        records.repartition("partition_id", "msg_key")
        .sortWithinPartitions(*RECORD_ID)
        .selectExpr("msg_key AS key", "msg_value AS value")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files; `batch_limit` counts files."""

    path: str

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_limit: int | None,
    ) -> DataFrame:
        folder = StoragePath(spark, self.path)
        if not folder.exists():
            # A job may be started before the first record is sent.
            folder.make_folder()
        records = stream_parquet(
            spark, self.path, RECORD_SCHEMA, batch_limit or BACKLOG_FILES
        )
        start_file = StoragePath(spark, f"{checkpoint}/first-start.json")
        if not start_file.exists():
            start_file.create_json(
                {"appended_from_micros": self._first_micros(spark, start)}
            )
        start_micros = start_file.read_json()["appended_from_micros"]
        if start_micros is None:
            return records
        return records.where(
            F.col("appended_at") >= F.timestamp_micros(F.lit(start_micros))
        )

    def send(self, records: DataFrame) -> None:
        """Append records with their original partition and offset, so ordering needs no shuffle."""
        timestamped = records.select(
            *RECORD_ID,
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("appended_at"),
        )
        timestamped.sortWithinPartitions(*RECORD_ID).write.mode("append").parquet(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def _first_micros(self, spark: SparkSession, start: StartPosition) -> int | None:
        if start == "earliest":
            return None
        if start == "latest":
            return to_micros(get_max_timestamp(self.read(spark), "appended_at")) + 1
        return to_micros(start)


def resolve_topic(uri: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return the topic for a `kafka://host:port[,host:port]/name` URI or a folder path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    parts = urlsplit(uri)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/name, got {uri}")
    return KafkaTopic(parts.netloc, parts.path.strip("/"), options or {})
