"""Cluster source IPs by behaviour using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.files import StoragePath
from wardline.functions.logs import is_blocked, matches_any_family
from wardline.rules import FAMILIES
from wardline.session import materialize_with_metrics

FEATURES = ("activity", "spread", "blocked_share", "pattern_share")

# Tolerance for floating-point error in the standard deviation of a constant feature.
_MIN_STDDEV = 1e-12


def source_features(logs: DataFrame) -> DataFrame:
    """Compute per-source features: event volume, fan-out, block rate and rule match rate."""
    total_rows = F.sum("rows")
    return (
        logs.where("source_ip IS NOT NULL")
        .groupBy("source_ip", "dest_ip")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_blocked()).alias("blocked"),
            F.sum(matches_any_family(FAMILIES).cast("int")).alias("matching"),
        )
        .groupBy("source_ip")
        .agg(
            F.log1p(total_rows).alias("activity"),
            F.log1p(F.count("dest_ip")).alias("spread"),
            (F.sum("blocked") / total_rows).alias("blocked_share"),
            (F.sum("matching") / total_rows).alias("pattern_share"),
        )
    )


def cluster_sources(logs: DataFrame, model_file: str, n_clusters: int = 6) -> DataFrame:
    """Return source features with `cluster_no`, saving scaling and centroids to `model_file`."""
    features, stats = materialize_with_metrics(
        source_features(logs),
        sources=F.count("*"),
        means=F.array(*[F.avg(name) for name in FEATURES]),
        deviations=F.array(*[F.stddev_pop(name) for name in FEATURES]),
    )
    if not stats["sources"]:
        return features.withColumn("cluster_no", F.lit(0))
    model = {
        "features": FEATURES,
        "means": stats["means"],
        "deviations": stats["deviations"],
    }
    model["centres"] = _fit_centroids(features, model, n_clusters)

    model_path = StoragePath(logs.sparkSession, model_file)
    model_path.create_json(model)
    return assign_clusters(features, model_path.read_json())


def assign_clusters(features: DataFrame, model: dict) -> DataFrame:
    """Add `cluster_no`, the index of the model's nearest centroid, to `source_features` output."""
    squared_distances = F.transform(
        F.lit(model["centres"]),
        lambda centroid: F.aggregate(
            F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return (
        features.withColumn("point", F.array(*_standardise_features(model)))
        .withColumn("distances", squared_distances)
        .select(*features.columns, nearest_index.cast("int").alias("cluster_no"))
    )


def _fit_centroids(
    features: DataFrame, model: dict, n_clusters: int
) -> list[list[float]]:
    """Fit k-means on the standardised features and return the centroids.

    Spark's k-means fails unless it is initialised with `n_clusters` distinct points. If the data
    has at most that many, they are returned as the centroids. Otherwise, `initSteps` is set high
    enough to find all the initial centroids.
    """
    points = features.select(F.array(*_standardise_features(model)).alias("point"))
    distinct_points = points.distinct().take(n_clusters + 1)
    if len(distinct_points) <= n_clusters:
        return sorted(row.point for row in distinct_points)
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    kmeans_model = KMeans(k=n_clusters, seed=1, initSteps=n_clusters, tol=0.01).fit(
        vectors
    )
    return [centroid.tolist() for centroid in kmeans_model.clusterCenters()]


def _standardise_features(model: dict) -> list[Column]:
    """Scale the features to zero mean and unit variance, mapping constant features to 0."""
    return [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, mean, stddev in zip(
            model["features"], model["means"], model["deviations"]
        )
    ]
