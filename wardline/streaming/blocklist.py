"""Track a running threat score per IP and blocklist IPs that reach a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.alerts import weight
from wardline.functions.times import HOUR, time_bucket_index
from wardline.operators.skew import Lookup, with_running_total
from wardline.session import cached
from wardline.sinks.table_store import Delivery, Table
from wardline.streaming.job import StreamJob


def _merge_scores(rows: DataFrame) -> DataFrame:
    """Return the latest totals per IP. Totals never decrease, so the maximum is the latest."""
    return rows.groupBy("ip_source").agg(
        F.max("threat_score").alias("threat_score"),
        F.max("alert_count").alias("alert_count"),
    )


def _merge_listings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip_source", "listed_at").agg(
        F.max("score_at_listing").alias("score_at_listing")
    )


RUNNING_SCORES = Table(
    "running_scores",
    "ip_source string, threat_score bigint, alert_count bigint",
    _merge_scores,
)
BLOCKLIST = Table(
    "blocklist",
    "ip_source string, listed_at timestamp, score_at_listing bigint",
    _merge_listings,
)


class BlocklistJob(StreamJob):
    """Reads the alert feed in `detected_at` order and blocklists IPs whose score reaches `limit`.

    Streaming state holds the totals per IP. Each micro-batch contains its alerts and the updated
    totals, which are used to reconstruct the score at every timestamp in the batch.
    """

    output_mode = "update"

    def __init__(
        self, feed: DataFrame, store: str, checkpoint: str, *, limit: int = 100
    ) -> None:
        if limit < 1:
            raise ValueError("limit must be at least 1")
        super().__init__(feed, store, checkpoint)
        self.limit = limit

    def scoreboard(self) -> DataFrame:
        """Return each IP's totals, with the time and score at which it was blocklisted, if any."""
        return self.store.read(RUNNING_SCORES).join(
            self.store.read(BLOCKLIST), "ip_source", "left"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        alerts = source.where("ip_source IS NOT NULL").select(
            "ip_source", "detected_at", weight().alias("weight")
        )
        totals = alerts.groupBy("ip_source").agg(
            F.sum("weight").alias("threat_score"), F.count("*").alias("alert_count")
        )
        return alerts.unionByName(totals, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        with cached(batch):
            totals = batch.where("alert_count IS NOT NULL")
            alerts = batch.where("alert_count IS NULL").select(
                "ip_source", "detected_at", "weight"
            )
            candidates = totals.where(F.col("threat_score") >= self.limit)
            score_lookup = Lookup.measure(
                candidates.select("ip_source", "threat_score")
            )
            listings = self._listings(score_lookup.attach(alerts, ["ip_source"]))
            self.store.commit(
                delivery, add={RUNNING_SCORES: totals, BLOCKLIST: listings}
            )

    def _listings(self, alerts: DataFrame) -> DataFrame:
        weights_by_time = alerts.groupBy(
            "ip_source", "threat_score", F.col("detected_at").alias("listed_at")
        ).agg(F.sum("weight").alias("weight"))
        scores = with_running_total(
            weights_by_time,
            "from_here",
            F.col("weight"),
            keys=["ip_source"],
            blocks=[-time_bucket_index("listed_at", HOUR)],
            order=[F.desc("listed_at")],
        ).selectExpr(
            "ip_source",
            "listed_at",
            "threat_score - from_here AS score_before",
            "threat_score - from_here + weight AS score_at_listing",
        )
        crosses_limit = (F.col("score_before") < self.limit) & (
            F.col("score_at_listing") >= self.limit
        )
        if not self.store.has_table(BLOCKLIST):
            return scores.where(crosses_limit)
        # Alerts sharing an IP's `listed_at` timestamp may span the previous batch and this one.
        min_ts = F.lit(alerts.agg(F.unix_micros(F.min("detected_at"))).first()[0]).cast(
            "bigint"
        )
        boundary_listings = (
            self.store.read(BLOCKLIST)
            .where(F.col("listed_at") == F.timestamp_micros(min_ts))
            .selectExpr("ip_source", "listed_at", "true AS continues")
        )
        joined = scores.join(boundary_listings, ["ip_source", "listed_at"], "left")
        return joined.where(crosses_limit | F.col("continues"))
