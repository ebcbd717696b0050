"""Detection job without window state: each batch of offsets is evaluated independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.alerts import severity_of_type
from wardline.functions.numbers import clamp_to_bigint
from wardline.operators.batches import BATCH, BATCH_SIZE, with_batch_no
from wardline.operators.decoding import decode_repaired
from wardline.operators.signals import (
    ALERT_KEY,
    to_alerts,
    is_row_count,
    reaches_threshold,
    extract_signals,
    aggregate_signals,
)
from wardline.operators.skew import Lookup
from wardline.session import cached
from wardline.sinks.table_store import Delivery, Table
from wardline.sources.topic import Topic
from wardline.streaming.detection import TopicJob


def _merge_batch_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BATCH, *ALERT_KEY).agg(F.sum("total").alias("total"))


BATCH_TOTALS = Table(
    "batch_totals",
    "partition_id bigint, batch_no bigint, alert_type string, source_ip string, dest_ip string, "
    "event_time timestamp, record string, total decimal(38,0)",
    _merge_batch_totals,
    sort_by="batch_no",
)


class PerBatchJob(TopicJob):
    """Runs detection per batch of `batch_size` offsets, so windows spanning batches may be missed.

    A micro-batch can contain any number of complete or partial offset batches. For a complete
    batch, only the alerts are stored. For a partial batch, all totals are stored permanently and
    read back only when more of that batch arrives. The result is therefore independent of how
    records are delivered.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        store: str,
        checkpoint: str,
        *,
        batch_size: int = BATCH_SIZE,
        **options,
    ) -> None:
        super().__init__(spark, topic, store, checkpoint, **options)
        self.batch_size = batch_size

    def transform(self, source: DataFrame) -> DataFrame:
        return with_batch_no(decode_repaired(source), self.batch_size)

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        # Records without a valid timestamp raise no alerts, but still count toward the batch size.
        signals = extract_signals(batch, self.rules, keep=BATCH, count_rows=True)
        with cached(
            aggregate_signals(
                signals.where(is_row_count() | F.isnotnull("event_time")), BATCH
            )
        ) as deltas:
            partial_batches = deltas.where(
                is_row_count() & (F.col("total") < self.batch_size)
            )
            partial_batches = Lookup.measure(partial_batches.select(*BATCH))
            is_active = reaches_threshold(F.col("total"), self.rules)
            partial_flags = Lookup(
                partial_batches.table.withColumn("partial", F.lit(True)),
                partial_batches.size_bytes,
            )
            totals_to_store = partial_flags.attach(deltas, BATCH, "left").where(
                is_active | F.col("partial")
            )
            logs = batch.where("timestamp IS NOT NULL")
            self.record_moves(
                self._moves(deltas, partial_batches),
                delivery,
                logs,
                {BATCH_TOTALS: totals_to_store},
            )

    def alerts(self) -> DataFrame:
        """Return the stored alerts with their offset batch and window total within that batch."""
        total = F.col("total")
        metric_rules = {
            "attempts": self.rules.brute_force,
            "volume_transferred": self.rules.volume,
        }
        return (
            self.store.read(BATCH_TOTALS)
            .where(reaches_threshold(total, self.rules))
            .select(
                *BATCH,
                "alert_type",
                severity_of_type(self.rules).alias("severity"),
                "source_ip",
                "event_time",
                "dest_ip",
                *[
                    F.when(
                        F.col("alert_type") == rule.alert_type, clamp_to_bigint(total)
                    ).alias(name)
                    for name, rule in metric_rules.items()
                ],
            )
        )

    def _moves(self, deltas: DataFrame, partial_batches: Lookup) -> DataFrame:
        totals = deltas.withColumn("stood", F.lit(False))
        if partial_batches.size_bytes and self.store.has_table(BATCH_TOTALS):
            stored_totals = self.store.read(BATCH_TOTALS, partial_batches).where(
                ~is_row_count()
            )
            stored_totals = stored_totals.withColumn(
                "stood", reaches_threshold(F.col("total"), self.rules)
            )
            totals = (
                totals.unionByName(stored_totals)
                .groupBy(*BATCH, *ALERT_KEY)
                .agg(F.sum("total").alias("total"), F.bool_or("stood").alias("stood"))
            )
        return to_alerts(totals, self.rules, BATCH)
