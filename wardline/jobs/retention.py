"""Limit the size of the live feed by rolling up expired alerts into a daily archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.times import utc_date
from wardline.sinks.alert_store import EXPIRED_IN, FEED_FROM_DAY, AlertStore
from wardline.sinks.table_store import Table

KEEP_DAYS = 14


def _merge_archive(rows: DataFrame) -> DataFrame:
    return rows.groupBy("alert_date", "ip_source", "attack_type", "severity").agg(
        F.sum("alerts").alias("alerts"),
        F.max("last_detected_at").alias("last_detected_at"),
    )


FEED_ARCHIVE = Table(
    "feed_archive",
    "alert_date date, ip_source string, attack_type string, severity string, alerts bigint, "
    "last_detected_at timestamp",
    _merge_archive,
)


def apply_retention(store: AlertStore, keep_days: int = KEEP_DAYS) -> None:
    """Archive alerts older than the feed's latest `keep_days` UTC dates.

    The archive data is written first, then a single commit registers it and advances the feed's
    start date. Alerts never leave the feed before they are archived, and an interrupted run has
    no effect. Only the expiring dates are read, and no feed files are rewritten.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    feed = store.dated_feed()
    day = F.unix_date("detected_date")
    latest_day = feed.agg(F.max(day)).first()[0]
    if latest_day is None:
        return
    # The cutoff never moves backwards: increasing `keep_days` cannot restore archived dates.
    cutoffs = (latest_day - keep_days + 1, store.mark(FEED_FROM_DAY))
    cutoff_day = max(cutoff for cutoff in cutoffs if cutoff is not None)
    store.commit(
        add={
            FEED_ARCHIVE: _merge_archive(_as_daily_counts(feed.where(day < cutoff_day)))
        },
        marks={FEED_FROM_DAY: cutoff_day, EXPIRED_IN: store.version},
    )


def union_feed_and_archive(store: AlertStore) -> DataFrame:
    """Union the feed and archive, tagged by `storage`; `alerts` sums to the all-time total."""
    feed = _as_daily_counts(store.feed()).selectExpr("'feed' AS storage", "*")
    archive = store.read(FEED_ARCHIVE).selectExpr("'archive' AS storage", "*")
    return feed.unionByName(archive, allowMissingColumns=True)


def _as_daily_counts(feed: DataFrame) -> DataFrame:
    return feed.select(
        "alert_id",
        utc_date("detected_at").alias("alert_date"),
        "ip_source",
        "attack_type",
        "severity",
        F.lit(1).cast("bigint").alias("alerts"),
        F.col("detected_at").alias("last_detected_at"),
    )
