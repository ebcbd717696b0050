"""Tests for the inputs to the Kafka and database connectors. Hosts and secrets are fake."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import START, make_df, record, collect_rows, table
from wardline.schema import RECORD_SCHEMA
from wardline.sinks.database import DatabaseMirror
from wardline.sources.topic import (
    FolderTopic,
    KafkaTopic,
    records_to_kafka,
    records_from_kafka,
    resolve_topic,
)

TOPIC = KafkaTopic("one.example:9092,two.example:9092", "logs")


def test_resolve_topic_accepts_kafka_url_or_directory():
    assert resolve_topic("kafka://one.example:9092,two.example:9092/logs") == TOPIC
    assert resolve_topic("hdfs:///logs") == FolderTopic("hdfs:///logs")
    with pytest.raises(ValueError, match="expected kafka://"):
        resolve_topic("kafka://one.example:9092")


def test_start_position_and_batch_limit_map_to_reader_options():
    assert TOPIC.read_options("latest", 100) == {
        "kafka.bootstrap.servers": TOPIC.servers,
        "subscribe": "logs",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "100000",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
    }
    timestamp_options = TOPIC.read_options(START + timedelta(microseconds=1), None)
    assert timestamp_options["startingTimestamp"] == str(
        int(START.timestamp()) * 1000 + 1
    )
    assert not {"startingOffsets", "maxOffsetsPerTrigger"} & timestamp_options.keys()


def test_custom_options_override_defaults_and_are_hidden_from_repr():
    topic = KafkaTopic(
        "one.example:9092", "logs", {"failOnDataLoss": "true", "password": "hush"}
    )
    assert topic.read_options("earliest", None)["failOnDataLoss"] == "true"
    assert topic.write_options()["password"] == "hush"
    mirror = DatabaseMirror("jdbc", {"dbtable": "{table}", "password": "hush"})
    assert "hush" not in repr((topic, mirror))


def test_kafka_messages_are_converted_to_record_schema(spark):
    messages = table(
        spark, key=[b"k"], value=[b"v"], partition=[3], offset=[9], timestamp=[START]
    )
    records = records_from_kafka(
        messages.withColumn("partition", F.col("partition").cast("int"))
    )
    assert ", ".join(map(" ".join, records.dtypes)) == RECORD_SCHEMA
    assert list(collect_rows(records)[0].values()) == [3, 9, b"k", b"v", START]


def test_records_with_same_key_are_produced_in_offset_order(spark):
    records = [record(b"%03d" % offset, offset) for offset in range(100, 0, -1)]
    messages = records_to_kafka(make_df(spark, "topic_records", records))
    sent = collect_rows(messages.withColumn("task", F.spark_partition_id()))
    assert [message["value"] for message in sent] == sorted(
        row["msg_value"] for row in records
    )
    assert len({message["task"] for message in sent}) == 1


def test_database_mirror_requires_per_table_destination():
    with pytest.raises(ValueError, match="must contain"):
        DatabaseMirror("jdbc", {"dbtable": "everything"})
