"""Idempotent snapshot jobs that each recompute and overwrite a table."""

from pyspark.sql import DataFrame

from wardline.operators.batches import BATCH_SIZE, compute_batch_metrics
from wardline.operators.decoding import get_dropped_records
from wardline.operators.detectors import run_all_detectors
from wardline.operators.sketches import build_source_sketches
from wardline.rules import DEFAULT_RULES, RuleSet
from wardline.schema import ALERT_SCHEMA, RECORD_SCHEMA
from wardline.sinks.table_store import Table, TableStore

ALERTS = Table("alerts", ALERT_SCHEMA)
QUARANTINE = Table(
    "quarantine", f"{RECORD_SCHEMA}, reason string, timestamp_text string"
)
BATCH_METRICS = Table(
    "batch_metrics",
    "partition_id bigint, batch_no bigint, records bigint, rows_kept bigint, "
    "brute_force_alerts bigint, volume_alerts bigint, pattern_alerts bigint, skipped boolean",
)
SOURCE_SKETCHES = Table(
    "source_sketches", "dest_ip string, log_date date, log_rows bigint, sketch binary"
)


def write_alerts(
    logs: DataFrame, store: TableStore, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Run all three detectors on stored logs, write the alerts and return the table."""
    return _overwrite_table(store, ALERTS, run_all_detectors(logs, rules))


def write_quarantine(records: DataFrame, store: TableStore) -> DataFrame:
    """Quarantine records dropped during cleaning for later replay, and return the table."""
    return _overwrite_table(store, QUARANTINE, get_dropped_records(records))


def write_batch_metrics(
    records: DataFrame, store: TableStore, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write per-batch counts of records, valid rows and alerts, and return the table."""
    return _overwrite_table(
        store, BATCH_METRICS, compute_batch_metrics(records, batch_size)
    )


def write_source_sketches(logs: DataFrame, store: TableStore) -> DataFrame:
    """Write a sketch of source IPs per destination and day, and return the table."""
    return _overwrite_table(store, SOURCE_SKETCHES, build_source_sketches(logs))


def _overwrite_table(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    store.commit(replace={table: df})
    return store.read(table)
