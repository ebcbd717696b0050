"""Incrementally maintain an alert table as late logs arrive, without reprocessing old logs.

Alongside the alerts, the store holds totals for every window, including those below their
threshold. Each run merges its rows into those totals, re-evaluates the affected windows, and
writes only the alerts that changed. The totals and alerts are partitioned by date, and a run
reads only the partitions its input touches.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.alerts import alert_id
from wardline.operators import detectors
from wardline.operators.pruning import partition_date, may_match
from wardline.rules import DEFAULT_RULES, RuleSet
from wardline.schema import ALERT_SCHEMA, LOG_SCHEMA
from wardline.session import cached, materialize
from wardline.sinks.table_store import Delivery, Table, TableStore

_WINDOW_KEYS = ("window_start", "window_end", "log_date", "source_ip")
_WINDOW_SCHEMA = (
    "log_date date, window_start timestamp, window_end timestamp, source_ip string"
)


def _merge_attempts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_WINDOW_KEYS, "dest_ip").agg(
        F.sum("attempts").alias("attempts"), F.min("protocol").alias("protocol")
    )


def _merge_volumes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_WINDOW_KEYS).agg(F.sum("total_bytes").alias("total_bytes"))


def _get_latest_alerts(rows: DataFrame) -> DataFrame:
    """Return the latest version of each alert.

    Pattern alerts are immutable, so only the much smaller set of window alerts is shuffled.
    """
    newest_first = Window.partitionBy("log_date", "alert_id").orderBy(F.desc("version"))
    ranked_alerts = rows.where("window_start IS NOT NULL").withColumn(
        "age", F.row_number().over(newest_first)
    )
    return rows.where("window_start IS NULL").union(
        ranked_alerts.where("age = 1").drop("age")
    )


ATTEMPT_TOTALS = Table(
    "attempt_totals",
    f"{_WINDOW_SCHEMA}, dest_ip string, attempts bigint, protocol string",
    _merge_attempts,
    partition_by="log_date",
)
VOLUME_TOTALS = Table(
    "volume_totals",
    f"{_WINDOW_SCHEMA}, total_bytes decimal(38,0)",
    _merge_volumes,
    partition_by="log_date",
)
MAINTAINED_ALERTS = Table(
    "maintained_alerts",
    f"{ALERT_SCHEMA}, change string, version bigint, log_date date",
    _get_latest_alerts,
    partition_by="log_date",
)
ADDED_FILES = Table("added_files", "path string")


def add_new_files(
    input_dir: str, store: TableStore, rules: RuleSet = DEFAULT_RULES
) -> bool:
    """Ingest unprocessed Parquet log files from `input_dir`; return False if there are none."""
    reader = store.spark.read.schema(LOG_SCHEMA)
    input_files = (
        reader.parquet(input_dir).selectExpr("_metadata.file_path AS path").distinct()
    )
    new_paths = [
        path for (path,) in input_files.subtract(store.read(ADDED_FILES)).collect()
    ]
    if not new_paths:
        return False
    logs = reader.parquet(*map(unquote, new_paths))
    added_files = logs.selectExpr("_metadata.file_path AS path").distinct()
    return add_logs(logs, store, None, rules, {ADDED_FILES: added_files})


def add_logs(
    logs: DataFrame,
    store: TableStore,
    delivery: Delivery | None,
    rules: RuleSet = DEFAULT_RULES,
    add: Mapping[Table, DataFrame] | None = None,
) -> bool:
    """Bring the stored alerts up to date with `logs`, unless `delivery` was applied before.

    The rows of `add` are committed along with them.
    """
    if delivery and store.has_applied(delivery):
        return False
    attempts = _flatten_window(
        detectors.aggregate_attempts(detectors.assign_windows(logs, rules.brute_force))
    )
    volumes = _flatten_window(
        detectors.volume_totals(detectors.assign_windows(logs, rules.volume))
    )
    with cached(attempts), cached(volumes):
        if store.has_table(MAINTAINED_ALERTS):
            window_changes = _compute_window_changes(store, attempts, volumes, rules)
        else:
            window_changes = _detect_window_alerts(attempts, volumes, rules).withColumn(
                "change", F.lit("inserted")
            )
        pattern_alerts = detectors.build_normalized_pattern_alerts(logs, rules.families)
        changes = (
            window_changes.union(pattern_alerts.withColumn("change", F.lit("inserted")))
            .withColumn("version", F.lit(store.version + 1).cast("bigint"))
            .withColumn(
                "log_date", partition_date(F.coalesce("window_start", "event_time"))
            )
        )
        tables = {
            ATTEMPT_TOTALS: attempts,
            VOLUME_TOTALS: volumes,
            MAINTAINED_ALERTS: changes,
        }
        rebalanced = {
            table: rows.hint("rebalance", "log_date") for table, rows in tables.items()
        }
        return store.commit(delivery, add={**rebalanced, **(add or {})})


def stored_alerts(store: TableStore) -> DataFrame:
    """Return the current alerts for all ingested logs, each with the latest run's `outcome`."""
    outcome = F.when(F.col("version") == store.version, F.col("change")).otherwise(
        "unchanged"
    )
    return (
        store.read(MAINTAINED_ALERTS)
        .where("change != 'removed'")
        .withColumn("outcome", outcome)
        .drop("change", "version", "log_date")
    )


def _compute_window_changes(
    store: TableStore, attempts: DataFrame, volumes: DataFrame, rules: RuleSet
) -> DataFrame:
    """Compute the changes to the stored window alerts caused by this run's totals.

    The affected windows are materialized once, and all downstream steps read only those.
    """
    brute_force = rules.brute_force
    volume = rules.volume
    date_filter = may_match(
        attempts.select("log_date").union(volumes.select("log_date")), "log_date"
    )
    attempts = _filter_affected_totals(
        attempts.withColumn("reached", F.col("attempts") >= brute_force.threshold),
        _read_stored_totals(store, ATTEMPT_TOTALS, date_filter),
        [*_WINDOW_KEYS, "dest_ip"],
    ).withColumn("alert_type", F.lit(brute_force.alert_type))
    volumes = _filter_affected_totals(
        volumes.withColumn("reached", F.col("total_bytes") >= volume.threshold),
        _read_stored_totals(store, VOLUME_TOTALS, date_filter),
        _WINDOW_KEYS,
    ).withColumn("alert_type", F.lit(volume.alert_type))
    totals = materialize(attempts.unionByName(volumes, allowMissingColumns=True))
    new_alerts = _detect_window_alerts(
        _merge_attempts(totals.where(F.col("alert_type") == brute_force.alert_type)),
        _merge_volumes(totals.where(F.col("alert_type") == volume.alert_type)),
        rules,
    )
    # Only windows with stored totals can have an existing alert.
    return _diff_window_alerts(
        new_alerts,
        _read_stored_window_alerts(store, totals.where("stored"), date_filter),
    )


def _filter_affected_totals(
    new_totals: DataFrame, stored_totals: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep totals for windows in both inputs, plus new totals that have `reached` the threshold.

    Each input has one row per `key`. Other new windows have no existing alert and trigger none.
    """
    key_count = F.count("*").over(Window.partitionBy(*key))
    combined = new_totals.unionByName(
        stored_totals, allowMissingColumns=True
    ).withColumn("sides", key_count)
    return combined.where("sides > 1 OR reached").select(*stored_totals.columns)


def _read_stored_totals(
    store: TableStore, table: Table, date_filter: Column
) -> DataFrame:
    return store.read(table).where(date_filter).withColumn("stored", F.lit(True))


def _read_stored_window_alerts(
    store: TableStore, totals: DataFrame, date_filter: Column
) -> DataFrame:
    """Read the active alerts for the windows in `totals`, which must all match `date_filter`."""
    alert_keys = totals.withColumn("event_time", F.col("window_start")).select(
        "window_start", alert_id().alias("alert_id")
    )
    alerts = store.read(MAINTAINED_ALERTS).where(date_filter)
    active_alerts = alerts.where("window_start IS NOT NULL AND change != 'removed'")
    return active_alerts.join(alert_keys, ["window_start", "alert_id"], "left_semi")


def _detect_window_alerts(
    attempts: DataFrame, volumes: DataFrame, rules: RuleSet
) -> DataFrame:
    window = F.expr("struct(window_start AS start, window_end AS end)")
    return detectors.normalize_window_alerts(
        detectors.apply_attempt_threshold(
            attempts.withColumn("window", window), rules.brute_force
        ),
        detectors.apply_volume_threshold(
            volumes.withColumn("window", window), rules.volume
        ),
    )


def _flatten_window(totals: DataFrame) -> DataFrame:
    bounds = ("window.start AS window_start", "window.end AS window_end")
    totals_with_date = totals.withColumn("log_date", partition_date("window.start"))
    return totals_with_date.selectExpr(*bounds, "*").drop("window")


def _diff_window_alerts(new_alerts: DataFrame, existing_alerts: DataFrame) -> DataFrame:
    """Return the inserted, updated and removed window alerts, labelled in the `change` column."""
    total_expr = "coalesce(attempts, volume_transferred)"
    stored_totals = existing_alerts.selectExpr(
        "window_start", "alert_id", f"{total_expr} AS stored_total"
    )
    change_type = (
        F.when(F.isnull("stored_total"), "inserted")
        .when(F.isnull("alert_type"), "removed")
        .otherwise("updated")
    )
    return (
        new_alerts.join(stored_totals, ["window_start", "alert_id"], "full")
        .where(f"{total_expr} IS DISTINCT FROM stored_total")
        .select(*new_alerts.columns, change_type.alias("change"))
    )
