"""Throttle alerts so that each notification starts a cooldown for its source and alert type.

Throttling is sequential: whether an alert notifies depends on the previous notification. To avoid
processing a high-volume source in a single task, each alert is first linked to the one that would
notify next. Notifications are then found by following the chains that start after an idle period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numbers import floor_divide
from wardline.functions.times import MICROS_PER_SECOND
from wardline.operators.skew import Lookup, estimate_row_bytes
from wardline.session import materialize_with_metrics

_THROTTLE_KEY = ("source_ip", "alert_type")
_COOLDOWNS_PER_BLOCK = 6
# Most iterations are saved as checkpoints, which Spark cleans up; see `materialize`.
_PASSES_PER_TABLE = 6


def link_arrival_times(alerts: DataFrame, pause_seconds: int) -> DataFrame:
    """Return one row per source, type and arrival time `at`, linked to the next that would notify.

    `held_back` counts the alerts its cooldown would suppress. `notifies` is true if it follows a
    full cooldown with no alerts, which guarantees a notification. `next` is the first arrival after
    its cooldown, unless that arrival is already guaranteed to notify.
    Time blocks are processed independently, with rows near the boundaries replicated across them.
    """
    cooldown_micros = pause_seconds * MICROS_PER_SECOND
    block_micros = _COOLDOWNS_PER_BLOCK * cooldown_micros
    at = F.col("at")
    block_range = [
        floor_divide(ts, block_micros)
        for ts in (at - 2 * cooldown_micros, at + cooldown_micros)
    ]
    window = Window.partitionBy(*_THROTTLE_KEY, "block").orderBy("at")
    cooldown_window = window.rangeBetween(
        Window.unboundedPreceding, cooldown_micros - 1
    )
    next_arrival = F.lead("at").over(window)
    later_alert_count = F.sum("alerts").over(cooldown_window) - F.sum("alerts").over(
        window
    )
    return (
        alerts.groupBy(*_THROTTLE_KEY, F.unix_micros("received_at").alias("at"))
        .agg(F.count("*").alias("alerts"), F.min("log_id").alias("log_id"))
        .withColumn("block", F.explode(F.sequence(*block_range)))
        .withColumn(
            "close_follower", F.when(next_arrival - at < cooldown_micros, next_arrival)
        )
        .withColumns(
            {
                "notifies": F.coalesce(
                    at - F.lag("at").over(window) >= cooldown_micros, F.lit(True)
                ),
                "next": F.last("close_follower").over(cooldown_window),
                "held_back": later_alert_count + F.col("alerts") - 1,
            }
        )
        .where(F.col("block") == floor_divide(at, block_micros))
        .select(*_THROTTLE_KEY, "at", "log_id", "held_back", "notifies", "next")
    )


def notifications(links: DataFrame) -> DataFrame:
    """Resolve notifications from the output of `link_arrival_times`, which should be cached.

    Pointer jumping doubles the link stride on each iteration, so a chain of length n takes log2(n)
    iterations. A batch shorter than the cooldown usually needs none.
    """
    nodes = links.where("notifies OR next IS NOT NULL").select(
        *_THROTTLE_KEY, "at", "next", "notifies"
    )
    metric_exprs = {
        "size": F.sum(estimate_row_bytes(nodes)),
        "unfinished": F.expr("bool_or(notifies AND next IS NOT NULL)"),
    }
    metrics = nodes.agg(
        *[expr.alias(name) for name, expr in metric_exprs.items()]
    ).first()
    iteration = 0
    while metrics["unfinished"]:
        iteration += 1
        updated_nodes = _double_stride(Lookup(nodes, metrics["size"]))
        as_table = iteration % _PASSES_PER_TABLE == 0
        nodes, metrics = materialize_with_metrics(
            updated_nodes, as_table, **metric_exprs
        )
    return links.join(
        nodes.where("notifies"), [*_THROTTLE_KEY, "at"], "left_semi"
    ).select(
        "log_id",
        *_THROTTLE_KEY,
        F.timestamp_micros("at").alias("notified_at"),
        "held_back",
    )


def _double_stride(nodes: Lookup) -> DataFrame:
    """Run one pointer-jumping step, propagating `notifies` and pruning unreachable nodes."""
    successors = nodes.table.selectExpr(
        *_THROTTLE_KEY, "at AS next", "next AS after_next"
    )
    return (
        Lookup(successors, nodes.size_bytes)
        .attach(nodes.table, [*_THROTTLE_KEY, "next"], "left")
        .selectExpr(
            *_THROTTLE_KEY,
            "notifies",
            "stack(2, at, after_next, notifies, next, NULL, true) AS (at, next, reachable)",
        )
        .where("at IS NOT NULL")
        .groupBy(*_THROTTLE_KEY, "at")
        .agg(*[F.max(name).alias(name) for name in ("next", "notifies", "reachable")])
        .where("reachable")
        .drop("reachable")
    )
