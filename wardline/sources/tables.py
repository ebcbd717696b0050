"""Readers for tables stored as `<name>.parquet` files or folders in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.files import StoragePath
from wardline.functions.times import from_micros
from wardline.schema import LOG_SCHEMA, RECORD_SCHEMA

TABLE_SCHEMAS = {
    "network_logs": LOG_SCHEMA,
    "topic_records": RECORD_SCHEMA,
    "csv_lines": "file_name string, line_no bigint, line string",
    "alert_feed": (
        "alert_id string, ip_source string, attack_type string, severity string, "
        "detected_at timestamp"
    ),
    "ip_counters": "ip_source string, threat_score bigint, alert_count bigint",
    "ip_metadata": "ip_source string, last_seen timestamp, attack_types array<string>",
    "site_rules": (
        "rule_id bigint, alert_type string, target_field string, pattern string, "
        "severity string, enabled boolean"
    ),
    "network_ranges": "cidr string, network_name string, trusted boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_logs")


def read_alert_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the feed, counters and metadata tables written by previous runs."""
    names = ("alert_feed", "ip_counters", "ip_metadata")
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table's existing files, followed by new files as they arrive."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], max_files
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder, oldest files first, up to `max_files` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if StoragePath(spark, path).is_file():
        # The file source only accepts folders and globs, so express a single file as a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


def get_max_timestamp(rows: DataFrame, column: str) -> datetime:
    """Return the maximum value of a timestamp column, or the Unix epoch if there is none."""
    return from_micros(rows.agg(F.unix_micros(F.max(column))).first()[0] or 0)
