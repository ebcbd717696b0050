"""Throttle notifications to one per cooldown period for each source IP and pattern type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.times import MINUTE, add_seconds
from wardline.operators.detectors import find_pattern_matches
from wardline.operators.throttling import link_arrival_times, notifications
from wardline.session import cached
from wardline.sinks.table_store import Delivery, Table
from wardline.streaming.job import StreamJob

_LAST_ALERT_KEY = "last_alert_micros"


def _merge_notifications(rows: DataFrame) -> DataFrame:
    return rows.groupBy("log_id", "alert_type", "source_ip", "notified_at").agg(
        F.sum("held_back").alias("held_back")
    )


NOTIFICATIONS = Table(
    "notifications",
    "log_id bigint, alert_type string, source_ip string, notified_at timestamp, held_back bigint",
    _merge_notifications,
)


class ThrottleJob(StreamJob):
    """Writes each notification immediately, then counts the alerts suppressed during its cooldown.

    Log rows must arrive ordered by `received_at`, then `log_id`. The job's state consists of the
    notifications whose cooldown (`pause_seconds`) may still be active.
    """

    def __init__(
        self,
        logs: DataFrame,
        store: str,
        checkpoint: str,
        *,
        pause_seconds: int = 10 * MINUTE
    ) -> None:
        super().__init__(logs, store, checkpoint)
        self.pause_seconds = pause_seconds

    def notifications(self) -> DataFrame:
        return self.store.read(NOTIFICATIONS)

    def transform(self, source: DataFrame) -> DataFrame:
        matches = find_pattern_matches(source.where("source_ip IS NOT NULL"))
        return matches.select("log_id", "alert_type", "source_ip", "received_at")

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        # A notification still in cooldown is included as the first alert for its key, so it is
        # emitted again and this batch's suppressed count is merged into its existing row.
        last_alert_time = F.timestamp_micros(
            F.lit(self.store.mark(_LAST_ALERT_KEY) or 0)
        )
        active_cooldowns = self.notifications().where(
            F.col("notified_at") > add_seconds(last_alert_time, -self.pause_seconds)
        )
        alerts = batch.union(active_cooldowns.drop("held_back"))
        with cached(link_arrival_times(alerts, self.pause_seconds)) as linked_arrivals:
            latest_micros = linked_arrivals.agg(
                F.greatest(F.max("at"), F.unix_micros(last_alert_time))
            ).first()[0]
            self.store.commit(
                delivery,
                add={NOTIFICATIONS: notifications(linked_arrivals)},
                marks={_LAST_ALERT_KEY: latest_micros},
            )
