"""Tests for the models, including holdout evaluation. The dirty rows are synthetic."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rough_data import DAY, generate_dirty_logs
from tests.support import assert_same_rows, make_log, make_logs_df, collect_rows, values
from wardline.learning import classifiers
from wardline.learning.anomalies import anomaly_scores
from wardline.learning.classifiers import HOLDOUT_PERIOD, learn_threats, learn_triage
from wardline.learning.clustering import (
    FEATURES,
    assign_clusters,
    cluster_sources,
    source_features,
)
from wardline.operators.detectors import pattern_alerts
from wardline.sources.tables import read_logs

LABELS = {"suspicious": True, "malicious": True, "benign": False}


@pytest.fixture(scope="module")
def week(spark, data_root):
    return read_logs(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def rough():
    return generate_dirty_logs(random.Random(6))


def pairwise_auc(labelled_scores):
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def get_holdout_rows(rows):
    cutoff = max(row["received_at"] for row in rows) - HOLDOUT_PERIOD
    return {row["log_id"]: row for row in rows if row["received_at"] > cutoff}


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        if None not in key_fn(row):
            groups[key_fn(row)].append(row)
    return groups


def source_hour(row):
    timestamp = row["timestamp"]
    return row["source_ip"], timestamp and timestamp.replace(
        minute=0, second=0, microsecond=0
    )


@pytest.mark.parametrize(
    ("learn", "least_area"), [(learn_threats, 0.85), (learn_triage, 0.75)]
)
def test_classifier_meets_minimum_holdout_auc(week, tmp_path, learn, least_area):
    evaluation = learn(week, str(tmp_path))
    auc = pairwise_auc(values(evaluation.scored, "label", "probability"))
    assert auc >= least_area
    assert evaluation.area_under_roc == pytest.approx(auc, abs=0.005)
    saved_metrics = json.loads((tmp_path / "evaluation.json").read_text())
    assert saved_metrics["area_under_roc"] == evaluation.area_under_roc


def test_scores_all_holdout_rows_without_label_leakage(spark, tmp_path, rough):
    holdout_rows = get_holdout_rows(rough)
    scored_df = learn_threats(make_logs_df(spark, rough), f"{tmp_path}/true").scored
    assert dict(values(scored_df, "log_id", "label")) == {
        log_id: LABELS.get(row["threat_label"]) for log_id, row in holdout_rows.items()
    }
    probabilities = dict(values(scored_df, "log_id", "probability"))
    assert all(0 <= probability <= 1 for probability in probabilities.values())

    relabelled_rows = [
        dict(row, threat_label="benign") if row["log_id"] in holdout_rows else row
        for row in rough
    ]
    rescored_df = learn_threats(
        make_logs_df(spark, relabelled_rows), f"{tmp_path}/forged"
    ).scored
    assert dict(values(rescored_df, "log_id", "probability")) == pytest.approx(
        probabilities, abs=1e-6
    )


@pytest.mark.parametrize("learn", [learn_threats, learn_triage])
def test_large_training_set_is_repartitioned_without_dropping_rows(
    week, tmp_path, monkeypatch, learn
):
    original_train = classifiers.train
    partition_sizes = []

    def spy_train(training_df):
        partition_sizes.append(
            values(training_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_train(training_df)

    monkeypatch.setattr(classifiers, "train", spy_train)
    baseline_df = learn(week.coalesce(1), f"{tmp_path}/at-once").scored
    monkeypatch.setattr(classifiers, "_ROWS_PER_TASK", 1000, raising=False)
    repartitioned_df = learn(week.coalesce(1), f"{tmp_path}/spread").scored
    (total_rows,), split_sizes = partition_sizes
    assert sum(split_sizes) == total_rows and max(split_sizes) <= min(
        1000, total_rows / 4
    )
    assert values(repartitioned_df, "probability") == pytest.approx(
        values(baseline_df, "probability"), abs=1e-6
    )


def test_single_class_training_set_produces_model(spark, tmp_path):
    rows = [make_log(second, user_agent="nikto") for second in (0, 1, 3 * DAY)]
    evaluation = learn_triage(make_logs_df(spark, rows), str(tmp_path))
    (probability,) = values(evaluation.scored, "probability")
    assert 0 <= probability < 0.5
    assert evaluation.area_under_roc is None


def test_source_features_match_python_reference(spark, rough):
    logs_df = make_logs_df(spark, rough)
    matched_log_ids = set(values(pattern_alerts(logs_df), "log_id"))
    expected = {
        source_ip: pytest.approx(
            [
                math.log(1 + len(rows)),
                math.log(1 + len({row["dest_ip"] for row in rows} - {None})),
                np.mean([row["action"] == "blocked" for row in rows]),
                np.mean([row["log_id"] in matched_log_ids for row in rows]),
            ]
        )
        for (source_ip,), rows in group_rows(
            rough, lambda row: (row["source_ip"],)
        ).items()
    }
    actual = values(source_features(logs_df), "source_ip", *FEATURES)
    assert {source_ip: features for source_ip, *features in actual} == expected


def test_six_clusters_explain_most_variance_and_saved_model_reproduces_them(
    week, tmp_path
):
    clustered_df = cluster_sources(week, f"{tmp_path}/model.json")
    rows = np.array(values(clustered_df, "cluster_no", *FEATURES))
    cluster_ids = rows[:, 0]
    points = (rows[:, 1:] - rows[:, 1:].mean(0)) / rows[:, 1:].std(0)
    assert set(cluster_ids) == set(range(6))
    inertia = sum(
        points[cluster_ids == k].var(0).sum() * (cluster_ids == k).sum()
        for k in range(6)
    )
    assert inertia <= 0.45 * (points**2).sum()

    model = json.loads((tmp_path / "model.json").read_text())
    assert_same_rows(assign_clusters(source_features(week), model), clustered_df)


@pytest.mark.parametrize(("sources", "kinds"), [("abc", 1), ("abcc", 2)])
def test_sources_with_identical_features_share_cluster(spark, tmp_path, sources, kinds):
    logs_df = make_logs_df(
        spark, [make_log(0, source_ip=source_ip) for source_ip in sources]
    )
    cluster_ids = values(
        cluster_sources(logs_df, f"{tmp_path}/model.json"), "cluster_no"
    )
    assert len(cluster_ids) == 3 and set(cluster_ids) == set(range(kinds))


def test_anomaly_scores_rank_threat_hours_higher_without_labels(week):
    is_threat_hour = {
        key: sum(LABELS.get(row["threat_label"], False) for row in rows) > len(rows) / 2
        for key, rows in group_rows(collect_rows(week), source_hour).items()
    }
    unlabelled_df = week.withColumn("threat_label", F.lit(None).cast("string"))
    scores = values(
        anomaly_scores(unlabelled_df), "source_ip", "hour_start", "anomaly_score"
    )
    assert pairwise_auc([(is_threat_hour[row[:2]], row[2]) for row in scores]) >= 0.65


def test_each_source_hour_has_exact_counts_and_finite_score(spark, rough):
    expected = [
        (
            *key,
            len(rows),
            sum(row["action"] == "blocked" for row in rows),
            len({row["dest_ip"] for row in rows} - {None}),
        )
        for key, rows in group_rows(rough, source_hour).items()
    ]
    scores_df = anomaly_scores(make_logs_df(spark, rough))
    assert values(scores_df, *scores_df.columns[:-1]) == sorted(expected)
    assert all(map(math.isfinite, values(scores_df, "anomaly_score")))
    assert values(
        anomaly_scores(make_logs_df(spark, [make_log(0)])), "anomaly_score"
    ) == [0]
