"""Tests that jobs return complete results when all executor data is lost between steps."""

import pytest

from tests.rough_data import write_dirty_tables
from tests.support import assert_matches_sql
from wardline.plans import catalogue
from wardline.sinks.table_store import TableStore

ITERATIVE_QUERIES = ["attack_campaigns", "host_risk_rank", "stream_alert_throttle"]
CACHED_WRITE_QUERIES = ["detect_stream_cleaned", "stream_blocklist"]


def simulate_executor_loss(spark):
    """Drop every shuffle output and cached block to simulate losing all executors."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", [*ITERATIVE_QUERIES, *CACHED_WRITE_QUERIES])
def test_executor_loss_before_each_checkpoint_and_commit_preserves_results(
    spark, tmp_path, monkeypatch, name
):
    intercepted_calls = []

    def with_executor_loss(func):
        def wrapper(*args, **kwargs):
            simulate_executor_loss(spark)
            intercepted_calls.append(func)
            return func(*args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_executor_loss(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(TableStore, "commit", with_executor_loss(TableStore.commit))
    data_dir = write_dirty_tables(tmp_path, seed=7)
    result_df = catalogue()[name](spark, data_dir)
    simulate_executor_loss(spark)
    assert intercepted_calls
    assert_matches_sql(result_df, data_dir, name)
