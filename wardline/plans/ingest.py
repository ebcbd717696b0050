"""Log ingestion from CSV exports and topic records, with data quality checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.jobs.csv_load import LOADED_LOGS, load_logs
from wardline.jobs.replay import replay
from wardline.jobs.snapshots import write_quarantine
from wardline.operators.csv_lines import audit_files
from wardline.operators.decoding import (
    decode_cleaned,
    decode_lenient,
    recover_dropped_logs,
)
from wardline.operators.quality import build_quality_report
from wardline.operators.topic_audit import compare_decoders, find_offset_gaps
from wardline.schema import PAYLOAD_SCHEMA, RECORD_ID
from wardline.session import new_workspace_path
from wardline.sinks.table_store import TableStore
from wardline.sources.tables import read_table
from wardline.sources.topic import FolderTopic


def replay_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all CSV exports as keyed JSON records and return each record's key and fields."""
    workspace = new_workspace_path(spark, "replay")
    topic = FolderTopic(f"{workspace}/topic")
    replay(
        read_table(spark, data_dir, "csv_lines"), topic, TableStore(spark, workspace)
    )
    payload = F.from_json(F.col("msg_value").cast("string"), PAYLOAD_SCHEMA)
    return topic.read(spark).select(
        F.col("msg_key").cast("string"), F.inline(F.array(payload))
    )


def replay_first_records(
    spark: SparkSession, data_dir: str, cap: int = 1000
) -> DataFrame:
    """Smoke-test a source by replaying only the first `cap` records of each export."""
    workspace = new_workspace_path(spark, "trial-replay")
    topic = FolderTopic(f"{workspace}/topic")
    lines_df = read_table(spark, data_dir, "csv_lines")
    files_df = replay(lines_df, topic, TableStore(spark, workspace), cap).files
    offset_window = Window.partitionBy("partition_id").orderBy("msg_offset")
    return (
        topic.read(spark)
        .withColumn("record_no", F.row_number().over(offset_window).cast("bigint"))
        .join(files_df, "partition_id")
        .selectExpr(
            "file_name",
            "record_no",
            "msg_offset AS line_no",
            "CAST(msg_key AS string) AS msg_key",
        )
    )


def load_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed, date-partitioned table, handling quotes and headers."""
    store = TableStore(spark, new_workspace_path(spark, "csv-load"))
    load_logs(read_table(spark, data_dir, "csv_lines"), store)
    return store.read(LOADED_LOGS)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV export before replay for bad headers, wrong field counts and header lines."""
    return audit_files(read_table(spark, data_dir, "csv_lines"))


def parse_records_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into a log row, with nulls for unparseable fields."""
    return decode_lenient(read_table(spark, data_dir, "topic_records"))


def parse_records_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records, normalizing timestamps and dropping records without a valid one."""
    return decode_cleaned(read_table(spark, data_dir, "topic_records"))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records dropped by cleaning to a quarantine table and return the reason for each."""
    store = TableStore(spark, new_workspace_path(spark, "quarantine"))
    quarantine_df = write_quarantine(
        read_table(spark, data_dir, "topic_records"), store
    )
    payload_bytes = F.octet_length("msg_value").cast("bigint").alias("payload_bytes")
    return quarantine_df.select(*RECORD_ID, "reason", "timestamp_text", payload_bytes)


def salvage_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dropped records with fractional seconds, a time zone or another ISO time format."""
    return recover_dropped_logs(read_table(spark, data_dir, "topic_records"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the topic, which indicate lost records."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def parse_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources whose alerts differ between lenient and cleaned decoding."""
    return compare_decoders(read_table(spark, data_dir, "topic_records"))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that cause missed detections, per day and log type."""
    return build_quality_report(read_table(spark, data_dir, "network_logs"))
