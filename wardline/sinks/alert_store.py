"""Alert store for the live feed, per-IP counters and per-IP metadata.

All three tables are updated in one atomic commit, so they stay consistent after a crash. A ledger
tracks the ID of every applied alert, even after the alert has expired from the feed.
"""

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.files import StoragePath
from wardline.operators.pruning import partition_date, may_match
from wardline.operators.scoring import merged_attack_types, scoreboard
from wardline.operators.skew import Lookup
from wardline.session import cached
from wardline.sinks.table_store import (
    Delivery,
    Table,
    TableStore,
    parse_segment_version,
)
from wardline.sources.tables import TABLE_SCHEMAS

# Feed rows are expired if dated before FEED_FROM_DAY and written at or before version EXPIRED_IN.
FEED_FROM_DAY = "feed_from_day"
EXPIRED_IN = "feed_expired_in"


def merge_counters(rows: DataFrame) -> DataFrame:
    """Sum threat scores and alert counts per source IP."""
    return rows.groupBy("ip_source").agg(
        F.sum("threat_score").alias("threat_score"),
        F.sum("alert_count").alias("alert_count"),
    )


def merge_metadata(rows: DataFrame) -> DataFrame:
    """Return the latest `last_seen` and the sorted union of attack types per source IP.

    A row with `valid_from` set supersedes rows from earlier versions for the same IP.
    """
    parts = F.collect_set(F.struct("version", "last_seen", "attack_types")).alias(
        "parts"
    )
    valid_parts = (
        "filter(parts, part -> valid_from IS NULL OR part.version >= valid_from)"
    )
    attack_types = "array_compact(flatten(array_compact(parts.attack_types)))"
    return (
        rows.groupBy("ip_source")
        .agg(parts, *(F.max(name).alias(name) for name in ("version", "valid_from")))
        .withColumn("parts", F.expr(valid_parts))
        .selectExpr(
            "ip_source",
            "array_max(parts.last_seen) AS last_seen",
            f"sort_array(array_distinct({attack_types})) AS attack_types",
            "version",
            "valid_from",
        )
    )


# `version` is the commit that wrote the row.
_FEED_SCHEMA = f"{TABLE_SCHEMAS['alert_feed']}, event_time timestamp, version bigint"
_METADATA_SCHEMA = f"{TABLE_SCHEMAS['ip_metadata']}, version bigint, valid_from bigint"

FEED = Table(
    "feed", f"{_FEED_SCHEMA}, detected_date date", None, "detected_date", "ip_source"
)
WITHDRAWALS = Table("withdrawals", _FEED_SCHEMA)
COUNTERS = Table(
    "counters", TABLE_SCHEMAS["ip_counters"], merge_counters, sort_by="ip_source"
)
METADATA = Table("metadata", _METADATA_SCHEMA, merge_metadata, sort_by="ip_source")
# Each table's column holds 1 when an alert is added and -1 when it is withdrawn. Metadata is not
# tracked because its updates are idempotent.
LEDGER = Table(
    "ledger",
    "alert_id string, alert_type string, feed int, counters int, event_date date",
    partition_by="event_date",
    sort_by="alert_type",
)
_LEDGER_TRACKED_TABLES = (FEED, COUNTERS)


class AlertStore(TableStore):
    """Stores alerts: rows with alert_id, alert_type, severity, source_ip and event_time."""

    def feed(self) -> DataFrame:
        """Return all stored alerts that have not expired or been withdrawn."""
        return self.dated_feed().drop("detected_date")

    def dated_feed(self) -> DataFrame:
        """Return the feed with `detected_date`, which can be filtered on to prune partitions."""
        feed = self.read(FEED).where(self._is_unexpired())
        return (
            _exclude_reversed(feed, self.read(WITHDRAWALS))
            if self.has_table(WITHDRAWALS)
            else feed
        )

    def feed_changes(self, since: int) -> DataFrame:
        """Return alerts changed after version `since`, with their current `withdrawn` status."""
        added = (
            self.read_since(FEED, since)
            .where(self._is_unexpired())
            .drop("detected_date")
        )
        removed = self.read_since(WITHDRAWALS, since)
        active = _exclude_reversed(added, removed).withColumn("withdrawn", F.lit(False))
        return active.union(
            _exclude_reversed(removed, added).withColumn("withdrawn", F.lit(True))
        )

    def counters(self, addresses: Lookup | None = None) -> DataFrame:
        """Return the threat score and alert count per IP, optionally limited to `addresses`."""
        counters = self.read(COUNTERS, addresses)
        if not self.has_table(WITHDRAWALS):
            return counters
        withdrawn = self.read(WITHDRAWALS).selectExpr("ip_source AS emptied").distinct()
        return counters.join(
            withdrawn, F.expr("ip_source = emptied AND alert_count = 0"), "anti"
        )

    def metadata(self, addresses: Lookup | None = None) -> DataFrame:
        """Return the last-seen time and attack types per IP, optionally limited to `addresses`."""
        rows = self.read(METADATA, addresses).where(
            "valid_from IS NULL OR size(attack_types) > 0"
        )
        return rows.drop("version", "valid_from")

    def scoreboard(self) -> DataFrame:
        """Return the full outer join of counters and metadata on source IP."""
        return self.counters().join(self.metadata(), "ip_source", "full")

    def with_standing(
        self, alerts: DataFrame, alert_types: Collection[str] = ()
    ) -> DataFrame:
        """Add `feed` and `counters` flags showing whether each alert is applied to that table.

        Only ledger partitions for the alerts' event dates are read. If `alert_types` is given,
        only those types are looked up and all other alerts are treated as new.
        """
        names = [table.name for table in _LEDGER_TRACKED_TABLES]
        if not self.has_table(LEDGER):
            return alerts.withColumns(dict.fromkeys(names, F.lit(False)))
        type_filter = (
            F.col("alert_type").isin(*alert_types) if alert_types else F.lit(True)
        )
        dates = alerts.where(type_filter).select(
            partition_date("event_time").alias("event_date")
        )
        entries = self.read(LEDGER).where(type_filter & may_match(dates, "event_date"))
        flags = entries.groupBy("alert_id").agg(
            *((F.sum(name) > 0).alias(name) for name in names)
        )
        return alerts.join(flags, "alert_id", "left").fillna(False, names)

    def take_over(
        self,
        feed: DataFrame | None = None,
        counters: DataFrame | None = None,
        metadata: DataFrame | None = None,
    ) -> None:
        """Bootstrap the store from external tables, importing each table at most once.

        Alert IDs from another system cannot recur here, so they are not added to the ledger.
        """
        tables = {}
        if feed is not None:
            imported_feed = feed.withColumn("event_time", F.lit(None).cast("timestamp"))
            tables[FEED] = self._as_feed(imported_feed).hint(
                "rebalance", "detected_date"
            )
        if counters is not None:
            tables[COUNTERS] = counters
        if metadata is not None:
            tables[METADATA] = merge_metadata(self._as_metadata(metadata))
        for table, rows in tables.items():
            self.commit(Delivery(f"earlier {table.name}"), add={table: rows})

    def record(
        self,
        alerts: DataFrame,
        delivery: Delivery,
        tables: Collection[Table] = (FEED, COUNTERS, METADATA),
    ) -> bool:
        """Apply a load of alerts to `tables`, unless `delivery` has been applied before.

        An alert counts once in each table, so loads may overlap and come in any order.
        Counters and metadata are rewritten merged, which is best for large, infrequent loads.
        """
        if self.has_applied(delivery):
            return False
        alerts = alerts.select(
            "alert_id", "alert_type", "severity", "source_ip", "event_time"
        )
        is_new = {
            table: F.lit(table in tables) & ~F.col(table.name)
            for table in _LEDGER_TRACKED_TABLES
        }

        def upsert(table: Table, rows: DataFrame) -> DataFrame:
            return table.merge(
                self._rows_for(rows)[table].unionByName(self.read(table))
            )

        if not any(table in tables for table in _LEDGER_TRACKED_TABLES):
            return self.commit(delivery, replace={METADATA: upsert(METADATA, alerts)})
        with cached(self.with_standing(alerts)) as alerts:
            pending = {
                table: alerts.where(is_new.get(table, F.lit(True))) for table in tables
            }
            entries = alerts.withColumns(
                {table.name: is_new[table] for table in _LEDGER_TRACKED_TABLES}
            )
            add = {LEDGER: _to_ledger_rows(entries.where("feed OR counters"))}
            if FEED in tables:
                add[FEED] = self._rows_for(pending[FEED])[FEED]
            replace = {
                table: upsert(table, rows)
                for table, rows in pending.items()
                if table.merge
            }
            return self.commit(delivery, add=add, replace=replace)

    def record_changes(
        self,
        raised: DataFrame,
        withdrawn: DataFrame | None,
        delivery: Delivery,
        add: Mapping[Table, DataFrame] | None = None,
    ) -> bool:
        """Apply a micro-batch and append the caller's rows in `add` in the same commit.

        All writes are append-only. Raising alerts requires no reads, and withdrawals read the
        feed and metadata only for the affected IPs.
        """
        rows = self._rows_for(raised)
        entries = raised.selectExpr("*", "1 AS feed", "1 AS counters")
        if withdrawn is not None:
            removed = self._rows_for(withdrawn)
            entries = entries.union(withdrawn.selectExpr("*", "-1", "-1"))
            decrements = removed[COUNTERS].selectExpr(
                "ip_source", "-threat_score", "-alert_count"
            )
            rows[WITHDRAWALS] = removed[FEED]
            rows[COUNTERS] = merge_counters(rows[COUNTERS].union(decrements))
            rows[METADATA] = merge_metadata(
                rows[METADATA].union(self._metadata_without(removed))
            )
        return self.commit(
            delivery, add={**rows, LEDGER: _to_ledger_rows(entries), **(add or {})}
        )

    def unused_folders(self) -> list[str]:
        """List the base store's unused folders plus the feed's expired date partitions."""
        unused = super().unused_folders()
        if self.mark(EXPIRED_IN) is None:
            return unused
        cutoff = f"detected_date={date(1970, 1, 1) + timedelta(days=self.mark(FEED_FROM_DAY))}"
        for segment in StoragePath(self.spark, f"{self.root}/{FEED.name}").children():
            path = f"{self.root}/{FEED.name}/{segment}"
            if path not in unused and parse_segment_version(segment) <= self.mark(
                EXPIRED_IN
            ):
                names = StoragePath(self.spark, path).children()
                unused += [
                    f"{path}/{name}"
                    for name in names
                    if "detected_date=0" < name < cutoff
                ]
        return unused

    def _is_unexpired(self) -> Column:
        if self.mark(EXPIRED_IN) is None:
            return F.lit(True)
        is_recent = F.unix_date("detected_date") >= self.mark(FEED_FROM_DAY)
        return is_recent | (F.col("version") > self.mark(EXPIRED_IN))

    def _rows_for(self, alerts: DataFrame) -> dict[Table, DataFrame]:
        feed = alerts.selectExpr(
            "alert_id",
            "source_ip AS ip_source",
            "alert_type AS attack_type",
            "severity",
            "current_timestamp() AS detected_at",
            "event_time",
        )
        scores = scoreboard(alerts)
        return {
            FEED: self._as_feed(feed),
            COUNTERS: scores.select(*COUNTERS.columns),
            METADATA: self._as_metadata(scores),
        }

    def _as_feed(self, rows: DataFrame) -> DataFrame:
        version = F.lit(self.version + 1).cast("bigint")
        return rows.withColumns(
            {"version": version, "detected_date": partition_date("detected_at")}
        )

    def _as_metadata(self, rows: DataFrame, voids_earlier: bool = False) -> DataFrame:
        version = f"{self.version + 1}L"
        return rows.selectExpr(
            *("ip_source", "last_seen", "attack_types", f"{version} AS version"),
            f"bigint({version if voids_earlier else 'NULL'}) AS valid_from",
        )

    def _metadata_without(self, removed: Mapping[Table, DataFrame]) -> DataFrame:
        """Remove withdrawn alerts' values from metadata, then restore any still in the feed."""
        withdrawn = removed[METADATA].selectExpr(
            "ip_source", "last_seen AS gone_time", "attack_types AS gone_types"
        )
        affected = Lookup.measure(withdrawn.select("ip_source"))
        retained = withdrawn.join(
            self.metadata(affected), "ip_source", "left"
        ).selectExpr(
            "ip_source",
            "nullif(last_seen, gone_time) AS last_seen",
            "array_except(attack_types, gone_types) AS attack_types",
        )
        feed = affected.attach(
            self.feed().where(may_match(withdrawn, "ip_source")), ["ip_source"]
        )
        feed_metadata = _exclude_reversed(feed, removed[FEED]).select(
            "ip_source", "event_time", F.array("attack_type")
        )
        rebuilt = retained.union(feed_metadata).groupBy("ip_source")
        rebuilt = rebuilt.agg(
            F.max("last_seen").alias("last_seen"), merged_attack_types()
        )
        return self._as_metadata(rebuilt, voids_earlier=True)


def _to_ledger_rows(entries: DataFrame) -> DataFrame:
    deltas = (F.col(table.name).cast("int") for table in _LEDGER_TRACKED_TABLES)
    day = partition_date("event_time").alias("event_date")
    return entries.select("alert_id", "alert_type", *deltas, day).hint(
        "rebalance", "event_date"
    )


def _exclude_reversed(rows: DataFrame, reversals: DataFrame) -> DataFrame:
    """Drop rows reversed by a later commit; an alert may be withdrawn and raised again."""
    keys = reversals.selectExpr("alert_id AS reversed_id", "version AS reversed_in")
    return rows.join(
        keys, F.expr("alert_id = reversed_id AND version < reversed_in"), "left_anti"
    )
