"""Train threat detection and alert triage classifiers on labelled historical logs.

Both use logistic regression on hashed tokens, so the model size is fixed and each training
iteration is a single map-reduce pass over the examples.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.files import StoragePath
from wardline.functions.logs import is_threat
from wardline.learning.features import request_tokens, size_bucket, value_token
from wardline.operators.detectors import find_pattern_matches
from wardline.session import cached, materialize
from wardline.sources.tables import get_max_timestamp

logger = logging.getLogger(__name__)

HOLDOUT_PERIOD = timedelta(hours=48)

_NUM_FEATURES = 2**16
_PROBABILITY_BINS = 10_000
# Feature vectors are many times larger than the stored rows, and every iteration scans them all.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Evaluation:
    """Holdout predictions (`label` and `probability`) and their ROC AUC."""

    scored: DataFrame
    area_under_roc: float | None


def learn_threats(
    logs: DataFrame, folder: str, hold_out: timedelta = HOLDOUT_PERIOD
) -> Evaluation:
    """Train on older labelled rows, save the model to `folder`, and evaluate on the latest rows."""
    return _train_and_evaluate(logs, threat_examples, ["log_id"], folder, hold_out)


def learn_triage(
    logs: DataFrame, folder: str, hold_out: timedelta = HOLDOUT_PERIOD
) -> Evaluation:
    """Like `learn_threats` for pattern alerts; an alert is real if its row is labelled a threat."""
    return _train_and_evaluate(
        logs, triage_examples, ["log_id", "alert_type"], folder, hold_out
    )


def threat_examples(logs: DataFrame) -> DataFrame:
    """Return log rows with the `tokens` column expected by a `learn_threats` model."""
    context_tokens = F.array(
        value_token("log_type"),
        value_token("size"),
        value_token("log_type", "action"),
        value_token("protocol", "action", "size"),
    )
    binned_df = logs.withColumn("size", size_bucket())
    return binned_df.withColumn("tokens", F.concat(request_tokens(), context_tokens))


def triage_examples(logs: DataFrame) -> DataFrame:
    """Return pattern alerts with the `tokens` column expected by a `learn_triage` model."""
    context_tokens = F.array(
        value_token("alert_type"), value_token("alert_type", "action")
    )
    return find_pattern_matches(logs).withColumn(
        "tokens", F.concat(request_tokens(), context_tokens)
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on examples with `tokens` and a boolean `label`.

    One empty example per class is added as a prior, so training succeeds even if the input is
    empty or missing a class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array()", "id = 1"
    )
    train_df = _hash_features(
        examples.select("tokens", "label").union(prior), _NUM_FEATURES
    ).select("features", F.col("label").cast("double").alias("label"))
    with cached(train_df):
        return LogisticRegression(maxIter=20, regParam=1e-4, standardization=False).fit(
            train_df
        )


def score(examples: DataFrame, folder: str) -> DataFrame:
    """Add a `probability` column, predicted from `tokens` by the model saved in `folder`."""
    model = LogisticRegressionModel.load(f"{folder}/model")
    predictions = model.transform(_hash_features(examples, model.numFeatures))
    return predictions.select(
        *examples.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC from the `label` and `probability` columns.

    Uses a fixed-size histogram of the probabilities. Returns None unless both classes are present.
    """
    label = F.col("label")
    histogram = (
        predictions.groupBy(F.floor(F.col("probability") * _PROBABILITY_BINS))
        .agg(F.count_if(label), F.count_if(~label))
        .collect()
    )
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None


def _train_and_evaluate(
    logs: DataFrame,
    build_examples: Callable[[DataFrame], DataFrame],
    keys: list[str],
    folder: str,
    hold_out: timedelta,
) -> Evaluation:
    def build_dataset(df: DataFrame) -> DataFrame:
        return build_examples(df).withColumn("label", is_threat())

    is_holdout = (
        F.col("received_at") > get_max_timestamp(logs, "received_at") - hold_out
    )
    train_df = _repartition_logs(logs.where(~is_holdout & is_threat().isNotNull()))
    train(build_dataset(train_df)).save(f"{folder}/model")

    predictions = score(build_dataset(logs.where(is_holdout)), folder).select(
        *keys, "label", "probability"
    )
    predictions = materialize(predictions)
    auc = area_under_roc(predictions)
    StoragePath(logs.sparkSession, f"{folder}/evaluation.json").create_json(
        {"area_under_roc": auc}
    )
    logger.info("held-out area under the ROC curve of the model in %s: %s", folder, auc)
    return Evaluation(predictions, auc)


def _repartition_logs(logs: DataFrame) -> DataFrame:
    """Repartition `logs` to bound partition size regardless of file layout or total row count."""
    n_partitions = math.ceil(logs.count() / _ROWS_PER_TASK)
    if n_partitions < 2:
        return logs
    return logs.repartition(
        max(n_partitions, logs.sparkSession.sparkContext.defaultParallelism)
    )


def _hash_features(examples: DataFrame, features: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )
    return hasher.transform(examples)
