"""Display sample rows from each micro-batch to monitor a running job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.alerts import detector_of_type
from wardline.functions.numbers import clamp_to_bigint
from wardline.operators.detectors import brute_force_description, volume_description
from wardline.rules import RuleSet
from wardline.schema import LOG_FIELDS, RECORD_ID


def print_table(title: str, rows: DataFrame, count: int) -> None:
    print(title)
    rows.show(count, truncate=False)


@dataclass(frozen=True)
class Preview:
    """Previews a batch's logs and alerts by calling `show` with a title, sample and row limit."""

    alerts: int = 5
    received: int = 3
    show: Callable[[str, DataFrame, int], None] = print_table

    def of_received(self, batch_id: int, logs: DataFrame) -> None:
        sample = logs.select(*LOG_FIELDS).limit(self.received)
        self.show(f"batch {batch_id}: received", sample, self.received)

    def of_alerts(
        self,
        batch_id: int,
        detector: str,
        new_alerts: DataFrame,
        logs: DataFrame,
        rules: RuleSet,
    ) -> None:
        """Show one detector's new alerts with their totals or matching requests."""
        sample = new_alerts.where(detector_of_type(rules) == detector).limit(
            self.alerts
        )
        total = clamp_to_bigint(F.col("total"))
        if detector == "brute_force":
            sample = sample.withColumn("attempts", total)
            details = [
                "dest_ip",
                "attempts",
                brute_force_description().alias("description"),
            ]
        elif detector == "volume":
            sample = sample.withColumn("volume_transferred", total)
            details = ["volume_transferred", volume_description().alias("description")]
        else:
            details = ["dest_ip", "protocol", "user_agent", "request_path"]
            requests = logs.select(
                F.concat_ws(":", *RECORD_ID).alias("record"), *details
            )
            sample = requests.join(F.broadcast(sample.drop("dest_ip")), "record")
        preview_rows = sample.select(
            "event_time", "source_ip", "alert_type", "severity", *details
        )
        self.show(f"batch {batch_id}: {detector} alerts", preview_rows, self.alerts)
