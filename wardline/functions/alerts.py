"""Column expressions for alert severities, weights and IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import map_values
from wardline.rules import SEVERITY_WEIGHTS, RuleSet

DETECTORS = ("brute_force", "volume", "pattern")


def severity_of_type(rules: RuleSet) -> Column:
    """Look up the severity of the row's `alert_type` in `rules`."""
    return map_values(F.col("alert_type"), rules.severities)


def detector_of_type(rules: RuleSet) -> Column:
    """Map the row's `alert_type` to the detector in `DETECTORS` that raises it."""
    detector_by_type = {
        rules.brute_force.alert_type: "brute_force",
        rules.volume.alert_type: "volume",
    }
    return map_values(F.col("alert_type"), detector_by_type, "pattern")


def weight() -> Column:
    """Return the threat score weight of the row's `severity`, or 0 if the severity is unknown."""
    return map_values(F.col("severity"), SEVERITY_WEIGHTS, 0).cast("bigint")


def severity_of_weight(value: Column) -> Column:
    """Map a weight, such as a group's maximum, back to its severity."""
    return F.coalesce(
        *[F.when(value == score, name) for name, score in SEVERITY_WEIGHTS.items()]
    )


def alert_id(*extra_keys: str) -> Column:
    """Return a deterministic alert ID that stays stable as rows are added to a window.

    Hashes the alert type, IP addresses and event time, plus any `extra_keys` columns needed to
    distinguish otherwise identical alerts, such as the source log row of a pattern alert.
    """
    key = F.struct(
        "alert_type",
        "source_ip",
        "dest_ip",
        F.unix_micros("event_time").alias("at"),
        *extra_keys
    )
    key_json = F.to_json(key, {"ignoreNullFields": "true"})
    return F.substring(F.sha2(key_json, 256), 1, 32)
