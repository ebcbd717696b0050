"""Initialize an alert store from another system's feed, counters and metadata tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.scoring import merged_attack_types, scoreboard
from wardline.session import cached
from wardline.sinks.alert_store import AlertStore


def migrate(
    feed: DataFrame, counters: DataFrame, metadata: DataFrame, store: AlertStore
) -> None:
    """Copy the three tables into `store`, using the feed's per-IP totals as a lower bound.

    A system that writes its tables non-atomically leaves them inconsistent after a crash. Feed
    rows expire, so stored values above the feed's totals are kept. The migration is idempotent.
    """
    alerts = feed.withColumnsRenamed(
        {
            "ip_source": "source_ip",
            "attack_type": "alert_type",
            "detected_at": "event_time",
        }
    )
    reconciled = (
        scoreboard(alerts)
        .unionByName(counters, allowMissingColumns=True)
        .unionByName(metadata, allowMissingColumns=True)
        .groupBy("ip_source")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("threat_score", "alert_count", "last_seen")
            ],
            merged_attack_types(),
        )
        .fillna(0)
    )
    with cached(reconciled):
        store.take_over(feed=feed, counters=reconciled, metadata=reconciled)
