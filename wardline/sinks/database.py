"""Mirror the alert store to an external database for dashboards and lookups."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.skew import Lookup
from wardline.session import run_concurrently
from wardline.sinks.alert_store import COUNTERS, FEED, METADATA, AlertStore
from wardline.sinks.table_store import Table

_MIRRORED_TABLES = (FEED.name, COUNTERS.name, METADATA.name)


@dataclass(frozen=True)
class TargetTable:
    """An existing database table. `columns` are SQL expressions, such as `ip_source AS ip`."""

    name: str
    columns: Sequence[str] = ("*",)


@dataclass(frozen=True)
class DatabaseMirror:
    """Writes alert store changes from the executors through a Spark connector.

    `{table}` in an option is replaced with feed, counters or metadata, or with the name mapped in
    `targets`. Rows hold absolute values rather than deltas, so writes are safe to retry. A target
    must either upsert on append by `alert_id` or `ip_source`, or be an append-only table where the
    highest `version` per key is the current row. Targets that reject duplicate keys or sum
    incoming values need an append-only staging table.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    targets: Mapping[str, TargetTable] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError("one of the database options must contain {table}")
        if not self.targets.keys() <= set(_MIRRORED_TABLES):
            raise ValueError(f"the mirrored tables are {', '.join(_MIRRORED_TABLES)}")

    def publish_all(self, store: AlertStore) -> None:
        """Publish all three tables in full, for an initial load or a sync after batch jobs."""
        self._send(
            store, store.feed_changes(since=0), store.counters(), store.metadata()
        )

    def publish(self, store: AlertStore, since: int) -> None:
        """Publish alerts changed after version `since`, plus their IPs' counters and metadata."""
        feed = store.feed_changes(since)
        affected_ips = Lookup.measure(feed.select("ip_source").dropna().distinct())
        counters, metadata = (
            affected_ips.table.join(read(affected_ips), "ip_source", "left")
            for read in (store.counters, store.metadata)
        )
        # Target rows can't be deleted, so write zeros for an IP whose only alert was withdrawn.
        self._send(store, feed, counters.fillna(0), metadata)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return the latest row per key. The table must be mirrored with all its columns."""
        rows = spark.read.format(self.format).options(**self._options_for(table)).load()
        key = table.columns[0]
        values = F.struct(
            *[name for name in rows.columns if name not in (key, "version")]
        )
        latest = rows.groupBy(key).agg(F.max_by(values, "version").alias("latest"))
        return latest.select(key, "latest.*")

    def _send(
        self,
        store: AlertStore,
        feed: DataFrame,
        counters: DataFrame,
        metadata: DataFrame,
    ) -> None:
        version = F.lit(store.version).cast("bigint")
        tables = {
            FEED: feed,
            COUNTERS: counters.withColumn("version", version),
            METADATA: metadata.withColumn("version", version),
        }
        writers = [
            rows.selectExpr(*self._target(table).columns)
            .write.format(self.format)
            .options(**self._options_for(table))
            .mode("append")
            for table, rows in tables.items()
        ]
        run_concurrently(store.spark, [writer.save for writer in writers])

    def _target(self, table: Table) -> TargetTable:
        return self.targets.get(table.name, TargetTable(table.name))

    def _options_for(self, table: Table) -> dict[str, str]:
        target = self._target(table).name
        return {
            name: value.replace("{table}", target)
            for name, value in self.options.items()
        }
