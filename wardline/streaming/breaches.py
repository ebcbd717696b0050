"""Alert when brute force is followed by an allowed connection for the same IP pair."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.times import DAY, HOUR, add_seconds, utc_date
from wardline.operators.breaches import (
    FOLLOW_UP_SECONDS,
    get_connection_outcomes,
    find_breaches,
    preaggregate_outcomes,
)
from wardline.rules import BRUTE_FORCE
from wardline.session import cached
from wardline.sinks.table_store import Delivery, Table
from wardline.streaming.job import StreamJob

BREACHES = Table(
    "breaches",
    "window_start timestamp, source_ip string, dest_ip string, attempts bigint, "
    "success_time timestamp, success_log_id bigint",
)
PENDING_OUTCOMES = Table(
    "pending_outcomes",
    "source_ip string, dest_ip string, timestamp timestamp, log_id bigint, allowed boolean, "
    "rows bigint, log_date date",
    partition_by="log_date",
    sort_by="timestamp",
)

# Start of the earliest window that hasn't been evaluated, in seconds since the Unix epoch.
_OPEN_FROM_KEY = "open_from"


class BreachJob(StreamJob):
    """Evaluates each brute-force window once, when no more attempts or successes can arrive.

    A window closes when event time passes the end of its follow-up period by `lateness`. Without
    `lateness`, no rows are dropped as late and windows are evaluated by `finish`. Pending rows are
    pre-aggregated and buffered in a time-partitioned table rather than in keyed state, so a skewed
    IP pair can't overload a task. Rows timestamped well after their arrival don't close windows.
    """

    def __init__(
        self,
        logs: DataFrame,
        store: str,
        checkpoint: str,
        *,
        lateness: timedelta | None = None
    ) -> None:
        super().__init__(logs, store, checkpoint)
        self.lateness = lateness

    def breaches(self) -> DataFrame:
        return self.store.read(BREACHES)

    def transform(self, source: DataFrame) -> DataFrame:
        return get_connection_outcomes(source)

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        with cached(
            preaggregate_outcomes(batch).withColumn("log_date", utc_date("timestamp"))
        ) as outcomes:
            self._add(outcomes, delivery)

    def _add(self, batch: DataFrame, delivery: Delivery) -> None:
        cutoff = None
        if self.lateness is not None:
            self._count_late(batch, delivery)
            lateness_seconds = int(self.lateness.total_seconds())
            max_valid_time = F.least(
                add_seconds("received_at", lateness_seconds), F.current_timestamp()
            )
            valid_rows = batch.where(F.col("timestamp") <= max_valid_time)
            cutoff = self._closable_until(
                valid_rows, -lateness_seconds - FOLLOW_UP_SECONDS
            )
        batch = batch.select(*PENDING_OUTCOMES.columns)
        if cutoff is None:
            self.store.commit(delivery, add={PENDING_OUTCOMES: batch})
            return
        outcomes = batch.union(self.store.read(PENDING_OUTCOMES))
        appends = {BREACHES: self._judge(outcomes, cutoff)}
        overwrites = {}
        # Purge expired rows once an hour rather than on every batch.
        if cutoff // HOUR > (self.store.mark(_OPEN_FROM_KEY) or 0) // HOUR:
            overwrites[PENDING_OUTCOMES] = _filter_outcomes_since(outcomes, cutoff)
        else:
            appends[PENDING_OUTCOMES] = batch
        self.store.commit(
            delivery, add=appends, replace=overwrites, marks={_OPEN_FROM_KEY: cutoff}
        )

    def close_windows(self) -> None:
        outcomes = self.store.read(PENDING_OUTCOMES)
        cutoff = self._closable_until(outcomes, BRUTE_FORCE.seconds)
        if cutoff is not None:
            self.store.commit(
                add={BREACHES: self._judge(outcomes, cutoff)},
                replace={PENDING_OUTCOMES: _filter_outcomes_since(outcomes, cutoff)},
                marks={_OPEN_FROM_KEY: cutoff},
            )

    def _count_late(self, batch: DataFrame, delivery: Delivery) -> None:
        open_from = self.store.mark(_OPEN_FROM_KEY)
        if open_from is not None:
            late_count = batch.where(F.unix_seconds("timestamp") < open_from).count()
            self.note_dropped(delivery.number, late_count)

    def _closable_until(self, outcomes: DataFrame, offset_seconds: int) -> int | None:
        """Return the latest event time plus `offset_seconds`, floored to a window boundary.

        Return None if there are no new windows to close.
        """
        max_event_time = outcomes.agg(F.unix_seconds(F.max("timestamp"))).first()[0]
        if max_event_time is None:
            return None
        cutoff = (
            (max_event_time + offset_seconds)
            // BRUTE_FORCE.seconds
            * BRUTE_FORCE.seconds
        )
        open_from = self.store.mark(_OPEN_FROM_KEY)
        return cutoff if open_from is None or cutoff > open_from else None

    def _judge(self, outcomes: DataFrame, cutoff: int) -> DataFrame:
        """Return the breaches in open windows that end at or before `cutoff`."""
        open_from = self.store.mark(_OPEN_FROM_KEY)
        if open_from is not None:
            outcomes = _filter_outcomes_since(outcomes, open_from)
        upper_bound = F.when(F.col("allowed"), cutoff + FOLLOW_UP_SECONDS).otherwise(
            cutoff
        )
        return find_breaches(outcomes.where(F.unix_seconds("timestamp") < upper_bound))


def _filter_outcomes_since(outcomes: DataFrame, epoch_seconds: int) -> DataFrame:
    recent = outcomes.where(F.unix_date("log_date") >= epoch_seconds // DAY)
    return recent.where(F.col("timestamp") >= F.timestamp_seconds(F.lit(epoch_seconds)))
