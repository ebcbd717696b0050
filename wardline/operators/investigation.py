"""What happened before and after an alert."""

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.logs import byte_count, is_blocked
from wardline.functions.numbers import clamp_to_bigint, exact_sum
from wardline.functions.times import DAY, MINUTE, seconds_between, time_bucket_index
from wardline.operators.detectors import (
    brute_force_alerts,
    find_pattern_matches,
    volume_alerts,
)
from wardline.operators.skew import Lookup
from wardline.rules import BRUTE_FORCE, TOOLS, VOLUME
from wardline.session import materialize


def find_attack_chains(logs: DataFrame, max_step_seconds: int = DAY) -> DataFrame:
    """Volume alerts that follow an exploit attempt which follows a tool scan by the same source.

    A source's timeline has a row per second in which it raised anything. It is cut into periods
    of one step's length, each with copies of the two periods before it, which is as far back as
    a chain can reach.
    """
    is_probe = F.col("alert_type") == TOOLS.alert_type
    known = logs.where("timestamp IS NOT NULL AND source_ip IS NOT NULL")
    requests = find_pattern_matches(known).select(
        "source_ip", F.col("timestamp").alias("at"), is_probe.alias("is_probe")
    )
    transfers = volume_alerts(known).selectExpr(
        "source_ip", "window_start AS at", "volume_transferred"
    )
    own_period = time_bucket_index("at", max_step_seconds)
    timeline = (
        requests.unionByName(transfers, allowMissingColumns=True)
        .groupBy("source_ip", "at")
        .agg(
            F.bool_or("is_probe").alias("probes"),
            F.bool_or(~F.col("is_probe")).alias("exploits"),
            F.max("volume_transferred").alias("volume_transferred"),
        )
        .withColumn("period", F.explode(F.sequence(own_period, own_period + 2)))
    )
    earlier = (
        Window.partitionBy("source_ip", "period")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    at = F.col("at")
    prepared = F.col("exploits") & (
        seconds_between("last_probe", at) <= max_step_seconds
    )
    return (
        timeline.withColumn(
            "last_probe", F.max(F.when(F.col("probes"), at)).over(earlier)
        )
        .withColumn("exploit_time", F.max(F.when(prepared, at)).over(earlier))
        .withColumn(
            "probe_time", F.max(F.when(prepared, F.col("last_probe"))).over(earlier)
        )
        .where(F.isnotnull("volume_transferred") & (F.col("period") == own_period))
        .where(seconds_between("exploit_time", at) <= max_step_seconds)
        .selectExpr(
            "source_ip",
            "at AS window_start",
            "volume_transferred",
            "exploit_time",
            "probe_time",
        )
    )


def alert_context(logs: DataFrame, margin_seconds: int = 5 * MINUTE) -> DataFrame:
    """For each window alert, a summary of all that its source did within the margin around it.

    Alerts are never joined to log rows. Rows are summed into cells of a few seconds, on whose
    edges all spans begin and end, and each distinct span adds up its fixed number of cells.
    """
    cell_seconds = gcd(BRUTE_FORCE.seconds, VOLUME.seconds, margin_seconds)
    margin = margin_seconds // cell_seconds
    longest_span = max(BRUTE_FORCE.seconds, VOLUME.seconds) // cell_seconds + 2 * margin
    span = ["source_ip", "first_cell", "last_cell"]

    known = logs.where("timestamp IS NOT NULL AND source_ip IS NOT NULL")
    alerts = materialize(
        brute_force_alerts(known)
        .unionByName(volume_alerts(known), allowMissingColumns=True)
        .select(
            "alert_type",
            "window_start",
            "source_ip",
            "dest_ip",
            (time_bucket_index("window_start", cell_seconds) - margin).alias(
                "first_cell"
            ),
            (time_bucket_index("window_end", cell_seconds) + margin - 1).alias(
                "last_cell"
            ),
        )
    )
    rows = known.withColumn("cell", time_bucket_index("timestamp", cell_seconds))
    summaries = (
        alerts.select(*span)
        .distinct()
        .withColumn("cell", F.explode(F.sequence("first_cell", "last_cell")))
        .join(
            _aggregate_time_buckets(
                _filter_near_alerts(alerts, rows, longest_span), longest_span
            ),
            ["source_ip", "cell"],
        )
        .groupBy(*span)
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.sum("blocked_rows").alias("blocked_rows"),
            F.expr(
                "sum(if(cell - absent_for < first_cell, destinations, 0)) AS destinations"
            ),
            clamp_to_bigint(F.sum("total_bytes")).alias("total_bytes"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return (
        Lookup.build(summaries)
        .attach(alerts, span)
        .select(
            "alert_type", "window_start", "source_ip", "dest_ip", *summaries.columns[3:]
        )
    )


def _filter_near_alerts(
    alerts: DataFrame, rows: DataFrame, longest_span: int
) -> DataFrame:
    """The rows that share a stretch of `longest_span` cells with an alert of their source."""
    ends = F.array(
        *[F.floor(F.col(end) / longest_span) for end in ("first_cell", "last_cell")]
    )
    stretches = alerts.select("source_ip", F.explode(ends).alias("stretch")).distinct()
    return Lookup.build(stretches).attach(
        rows.withColumn("stretch", F.floor(F.col("cell") / longest_span)),
        ["source_ip", "stretch"],
    )


def _aggregate_time_buckets(rows: DataFrame, longest_span: int) -> DataFrame:
    """Sums per source and cell, split by how many cells a destination had been `absent_for`.

    That makes distinct destinations add up: a span counts a destination in the one cell whose
    previous contact lies before the span.
    """
    in_order = Window.partitionBy("source_ip", "dest_ip").orderBy("cell")
    absent_for = F.least(
        F.col("cell") - F.lag("cell").over(in_order), F.lit(longest_span)
    )
    return (
        rows.groupBy("source_ip", "dest_ip", "cell")
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(is_blocked()).alias("blocked_rows"),
            exact_sum(byte_count()).alias("total_bytes"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("absent_for", absent_for)
        .groupBy("source_ip", "cell", "absent_for")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("log_rows", "blocked_rows", "total_bytes")
            ],
            F.count("dest_ip").alias("destinations"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
