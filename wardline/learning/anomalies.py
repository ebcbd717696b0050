"""Unsupervised anomaly scoring of hourly activity per source IP."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.logs import byte_count, is_blocked
from wardline.functions.times import HOUR, floor_time
from wardline.session import materialize_with_metrics

# Hourly features. Counts are log-transformed because they span many orders of magnitude.
_FEATURES = (
    "log1p(log_rows)",
    "log1p(destinations)",
    "log1p(largest_transfer)",
    "log1p(blocked_rows)",
    "blocked_rows / log_rows",
    "sensor_rows / log_rows",
    "log1p(path_signs / log_rows)",
)
_OUTPUT_COLUMNS = (
    "source_ip",
    "hour_start",
    "log_rows",
    "blocked_rows",
    "destinations",
)


def aggregate_source_hours(logs: DataFrame) -> DataFrame:
    """Aggregate activity metrics per source IP and hour, omitting inactive hours."""
    special_char_count = F.regexp_count("request_path", F.lit(r"[^\p{L}\p{N}/]"))
    additive_aggs = {
        "log_rows": F.count("*"),
        "blocked_rows": F.count_if(is_blocked()),
        "sensor_rows": F.count_if(F.col("log_type") == "ids"),
        "path_signs": F.sum(F.coalesce(special_char_count, F.lit(0))),
    }
    return (
        logs.where("source_ip IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy(
            "source_ip", floor_time("timestamp", HOUR).alias("hour_start"), "dest_ip"
        )
        .agg(
            *[agg_expr.alias(name) for name, agg_expr in additive_aggs.items()],
            F.max(byte_count()).alias("largest_transfer"),
        )
        .groupBy("source_ip", "hour_start")
        .agg(
            *[F.sum(name).alias(name) for name in additive_aggs],
            F.count("dest_ip").alias("destinations"),
            F.greatest(F.max("largest_transfer"), F.lit(0)).alias("largest_transfer"),
        )
    )


def anomaly_scores(logs: DataFrame) -> DataFrame:
    """Compute `anomaly_score` per source and hour as the Mahalanobis distance from the mean.

    The model consists of the feature means and covariances, which are collected in the same pass
    that materializes the hourly aggregates.
    """
    covariance_exprs = [f"covar_pop({x}, {y})" for x in _FEATURES for y in _FEATURES]
    hourly_df, moments = materialize_with_metrics(
        aggregate_source_hours(logs),
        means=F.array(*[F.expr(f"avg({feature})") for feature in _FEATURES]),
        covariances=F.expr(f"array({', '.join(covariance_exprs)})"),
    )
    means, covariances = (
        np.nan_to_num(np.array(moments[name], dtype=float))
        for name in ("means", "covariances")
    )
    centred_cols = {
        f"centred_{i}": F.expr(feature) - float(means[i])
        for i, feature in enumerate(_FEATURES)
    }
    whitened_cols = [
        sum(F.col(name) * weight for name, weight in zip(centred_cols, axis))
        for axis in _compute_whitening_matrix(
            covariances.reshape(len(means), len(means))
        ).tolist()
    ]
    distance = F.sqrt(sum((F.pow(column, 2) for column in whitened_cols), F.lit(0.0)))
    return hourly_df.withColumns(centred_cols).select(
        *_OUTPUT_COLUMNS, distance.alias("anomaly_score")
    )


def _compute_whitening_matrix(covariances: np.ndarray) -> np.ndarray:
    """Return the PCA whitening matrix, dropping components with near-zero variance."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    has_variance = eigenvalues > 1e-9
    return (eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])).T
