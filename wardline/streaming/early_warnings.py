"""Emit an early warning for the first row at which a window's total reaches its threshold."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import clamp_to_bigint, floor_divide
from wardline.operators.signals import WINDOW_KEY, reaches_threshold, extract_signals
from wardline.operators.skew import Lookup, with_running_total
from wardline.rules import DEFAULT_RULES, RuleSet
from wardline.session import cached
from wardline.sinks.table_store import Delivery, Table
from wardline.streaming.job import StreamJob
from wardline.streaming.window_state import with_window_totals

WARNINGS = Table(
    "warnings",
    "alert_type string, window_start timestamp, source_ip string, dest_ip string, "
    "log_id bigint, warned_at timestamp, total bigint",
)

_IDS_PER_BLOCK = 2**14
# Skewed windows are collected by hash bucket, which bounds the list size for any batch.
_NUM_BUCKETS = 2**12


class EarlyWarningJob(StreamJob):
    """Writes one warning per window, in the batch that crosses the threshold.

    Warnings are never retracted. Log rows are accumulated in order of `received_at`, then
    `log_id`. See `running_totals` for `lateness`.
    """

    output_mode = "update"

    def __init__(
        self,
        logs: DataFrame,
        store: str,
        checkpoint: str,
        *,
        lateness: timedelta | None = None,
        rules: RuleSet = DEFAULT_RULES,
    ) -> None:
        super().__init__(logs, store, checkpoint)
        self.lateness = lateness
        self.rules = rules.windows_only()

    def warnings(self) -> DataFrame:
        return self.store.read(WARNINGS)

    def transform(self, source: DataFrame) -> DataFrame:
        signals = extract_signals(
            source, self.rules, keep=["received_at", "log_id"], row_id=["log_id"]
        )
        valid_signals = signals.where("amount IS NOT NULL")
        return with_window_totals(
            valid_signals, self.rules, self.lateness, "received_at"
        )

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        with cached(batch):
            keyed = batch.withColumn("window", F.struct(*WINDOW_KEY))
            totals = keyed.where("total IS NOT NULL").selectExpr(
                "window", "total", "gross > total AS has_fallen"
            )
            candidates = Lookup.measure(totals)
            if not candidates.size_bytes:
                return
            rows = keyed.where("total IS NULL").select(
                "window", "amount", "received_at", "log_id"
            )
            with cached(candidates.attach(rows, ["window"])) as candidate_rows:
                crossings = self._first_crossings(candidate_rows)
                if self.store.has_table(WARNINGS):
                    crossings = crossings.join(
                        self._warned(totals), "window", "left_anti"
                    )
                columns = ("window.*", "window.event_time AS window_start", "*")
                self.store.commit(
                    delivery, add={WARNINGS: crossings.selectExpr(*columns)}
                )

    def _first_crossings(self, rows: DataFrame) -> DataFrame:
        """Return the first threshold crossing for each window.

        Running totals are computed backwards from each window's total at the end of the batch.
        """
        amount = F.col("amount").cast("decimal(38,0)")
        cumulative = _with_reverse_cumulative_sum(rows, amount).select(
            "*", "window.alert_type"
        )
        total_before = F.col("total") - F.col("from_here")
        total_after = total_before + amount
        is_crossing = reaches_threshold(total_after, self.rules) & ~reaches_threshold(
            total_before, self.rules
        )
        crossing = F.struct(
            F.col("received_at").alias("warned_at"),
            "log_id",
            clamp_to_bigint(total_after).alias("total"),
        )
        first_crossings = (
            cumulative.where(is_crossing)
            .groupBy("window")
            .agg(F.min(crossing).alias("crossing"))
        )
        return first_crossings.select("window", "crossing.*")

    def _warned(self, totals: DataFrame) -> DataFrame:
        """Return the window keys of stored warnings to deduplicate against.

        Only a total that has decreased can cross the threshold twice, so the scan starts at the
        earliest such window.
        """
        earliest_start = totals.where("has_fallen").agg(
            F.unix_micros(F.min("window.event_time"))
        )
        since = F.timestamp_micros(F.lit(earliest_start.first()[0]).cast("bigint"))
        recent = self.warnings().where(F.col("window_start") >= since)
        keys = recent.withColumnRenamed("window_start", "event_time")
        return keys.select(F.struct(*WINDOW_KEY).alias("window"))


def _with_reverse_cumulative_sum(rows: DataFrame, amount: Column) -> DataFrame:
    """Add `from_here`, the sum of `amount` over the current and following rows of each window.

    Splitting into blocks costs several extra shuffles, so it is reserved for skewed windows:
    those with more rows than one block.
    """
    # The block-wise sum sorts nulls first, and the unsplit sum must use the same ordering.
    order = [F.desc_nulls_first("received_at"), F.desc_nulls_first("log_id")]
    add_running_total = partial(with_running_total, keys=["window"], order=order)
    bucket = F.pmod(F.xxhash64("window"), F.lit(_NUM_BUCKETS))
    skewed_windows = (
        rows.groupBy("window").count().where(F.col("count") > _IDS_PER_BLOCK)
    )
    is_skewed = bucket.isin(skewed_windows.agg(F.collect_set(bucket)).first()[0])
    # Also split by log ID, in case a skewed window's rows all share the same arrival time.
    id_block = floor_divide(F.col("log_id"), _IDS_PER_BLOCK)
    blocks = [
        -F.unix_seconds("received_at"),
        F.struct(-F.unix_micros("received_at"), -id_block),
    ]
    non_skewed = add_running_total(
        rows.where(~is_skewed), "from_here", amount, blocks=[]
    )
    return non_skewed.union(
        add_running_total(rows.where(is_skewed), "from_here", amount, blocks=blocks)
    )
