"""Machine learning queries that complement rule-based detection."""

from pyspark.sql import DataFrame, SparkSession

from wardline.learning import anomalies, classifiers, clustering
from wardline.session import new_workspace_path
from wardline.sources.tables import read_logs


def learn_threat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a threat classifier on log rows and score the last 48 hours."""
    model_dir = new_workspace_path(spark, "threat-model")
    scored_df = classifiers.learn_threats(read_logs(spark, data_dir), model_dir).scored
    return scored_df.toDF("log_id", "is_threat", "threat_probability")


def learn_alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which pattern alerts are false alarms, and score those of the last 48 hours."""
    model_dir = new_workspace_path(spark, "triage-model")
    scored_df = classifiers.learn_triage(read_logs(spark, data_dir), model_dir).scored
    return scored_df.toDF("log_id", "alert_type", "is_real", "real_probability")


def cluster_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source IPs into six clusters by behaviour."""
    model_file = f"{new_workspace_path(spark, 'source-clusters')}/model.json"
    return clustering.cluster_sources(read_logs(spark, data_dir), model_file)


def source_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score per source and hour."""
    return anomalies.anomaly_scores(read_logs(spark, data_dir))
