"""Set aside the pattern alerts of sources in trusted networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.detectors import find_pattern_matches
from wardline.operators.networks import NetworkLookup
from wardline.operators.skew import Lookup
from wardline.session import cached
from wardline.sinks.table_store import Delivery, Table
from wardline.streaming.job import StreamJob

CHECKED_ALERTS = Table(
    "checked_alerts",
    "log_id bigint, alert_type string, severity string, source_ip string, suppressed boolean, "
    "network_name string",
    partition_by="suppressed",
)


class AllowlistJob(StreamJob):
    """Writes active and suppressed alerts to separate partitions; `ranges` is read at startup.

    A match on any trusted range suppresses the alert, even if a more specific range is untrusted.
    """

    def __init__(
        self, logs: DataFrame, store: str, checkpoint: str, *, ranges: DataFrame
    ) -> None:
        super().__init__(logs, store, checkpoint)
        self.trusted = NetworkLookup.trusted(ranges)

    def alerts(self) -> DataFrame:
        return self.store.read(CHECKED_ALERTS)

    def transform(self, source: DataFrame) -> DataFrame:
        return find_pattern_matches(source).select(
            "log_id", "alert_type", "severity", "source_ip"
        )

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        # Deduplicate IPs so each is looked up once, regardless of its alert count.
        ip_networks = self.trusted.name_owners(
            batch.select("source_ip").distinct(), "source_ip"
        )
        with cached(batch), cached(
            ip_networks.where("network_name IS NOT NULL")
        ) as trusted_ips:
            enriched = Lookup.measure(trusted_ips).attach(batch, ["source_ip"], "left")
            checked = enriched.withColumn("suppressed", F.isnotnull("network_name"))
            self.store.commit(delivery, add={CHECKED_ALERTS: checked})
