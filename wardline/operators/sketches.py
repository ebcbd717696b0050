"""Approximate traffic statistics using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import clamp_to_bigint
from wardline.functions.times import utc_date
from wardline.operators.detectors import assign_windows, volume_totals
from wardline.rules import VOLUME

PERMILLES = (500, 900, 990, 999)
TRAFFIC_FIELDS = ("source_ip", "dest_ip", "user_agent", "request_path")

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
_DISTINCT_PRECISION = 14
# Gives a rank error of about 0.01% at 99% confidence and uses under 1 MB.
_QUANTILE_CAPACITY = 2**15
# Count error is at most 3.5 / 4096 of the total row count, under 0.1%.
_FREQUENT_CAPACITY = 3000
# Partial sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def build_source_sketches(logs: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog `sketch` of source IPs per destination and date."""
    # Hash first: the sketch ignores empty strings, which count as an address here.
    sketch = F.hll_sketch_agg(F.xxhash64("source_ip"), _DISTINCT_PRECISION)
    return (
        logs.dropna(subset=["timestamp", "source_ip", "dest_ip"])
        .groupBy("dest_ip", utc_date("timestamp").alias("log_date"))
        .agg(F.count("*").alias("log_rows"), sketch.alias("sketch"))
    )


def estimate_distinct_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources from `build_source_sketches`, per date and overall (null date)."""
    overall = sketches.groupBy("dest_ip").agg(
        F.sum("log_rows").alias("log_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "dest_ip",
        "log_date",
        "log_rows",
        F.hll_sketch_estimate("sketch").alias("sources"),
    )


def estimate_volume_quantiles(
    logs: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate daily quantiles of bytes per source and volume window; each is an observed total."""
    ranks = F.lit([permille / 1000 for permille in permilles])
    sketch = F.kll_sketch_agg_bigint(
        clamp_to_bigint(F.col("total_bytes")), _QUANTILE_CAPACITY
    )
    quantiles = F.map_from_arrays(
        F.lit(list(permilles)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        volume_totals(assign_windows(logs, VOLUME))
        .where("total_bytes IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(utc_date("window.start").alias("log_date"), "merge_group")
        .agg(F.count("*").alias("windows"), sketch.alias("sketch"))
        .groupBy("log_date")
        .agg(
            F.sum("windows").alias("windows"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_CAPACITY).alias("sketch"),
        )
        .select(
            "log_date",
            "windows",
            F.explode(quantiles).alias("permille", "volume_bytes"),
        )
        .select("log_date", "permille", "windows", "volume_bytes")
    )


def find_heavy_hitters(
    logs: DataFrame, fields: Sequence[str] = TRAFFIC_FIELDS, min_support: float = 0.01
) -> DataFrame:
    """Return each field's values with a relative frequency of at least `min_support`.

    Values just below the threshold may also be returned. A single scan builds a frequent-items
    sketch per field, so the raw values, most of which are unique, are never shuffled. Count error
    is less than a tenth of `min_support`.
    """
    max_items_tracked = int(_FREQUENT_CAPACITY * 0.01 / min_support)
    top_k = int(2 / min_support)
    return (
        logs.unpivot([], list(fields), "field_name", "value")
        .where("value IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field_name", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("field_name")
        .agg(
            F.sum("rows").alias("field_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(F.col("count") >= F.col("field_rows") * (min_support * 0.75))
        .selectExpr(
            "field_name", "item AS field_value", "field_rows", "count AS estimated_rows"
        )
    )
