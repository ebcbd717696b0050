"""Check the built-in queries against their reference SQL."""

from functools import partial

import pytest

from tests.rough_data import write_dirty_tables
from tests.support import assert_matches_sql, append_to_table, run_sql
from wardline.plans import catalogue
from wardline.plans.sql import has_plain_sql, load_plain_sql
from wardline.sources.tables import TABLE_SCHEMAS

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
QUERIES_WITH_LOOKUPS = [
    "replay_csv_to_topic",
    "load_csv_logs",
    "csv_file_audit",
    "topic_offset_gaps",
    "score_by_network",
    "site_rule_rescore",
    "detector_accuracy",
    "resend_inflated_alerts",
    "alert_context",
    "attack_campaigns",
    "lateral_movement",
    "host_risk_rank",
    "similar_scanners",
    "detect_stream_per_batch",
    "detect_live_broker_to_store",
    "stream_early_warnings",
    "stream_late_logs",
    "stream_alert_throttle",
    "stream_allowlist_filter",
    "stream_blocklist",
]


@pytest.fixture(scope="module")
def rough_dir(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("rough"), seed=1)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        append_to_table(data_dir, name, [])
    return str(data_dir)


def matches_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_one_week_of_traffic(spark, data_root, side_by_side, name):
    side_by_side(partial(matches_sql, spark, f"{data_root}/sf0.01"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_dirty_data(spark, rough_dir, side_by_side, name):
    side_by_side(partial(matches_sql, spark, rough_dir))
    assert run_sql(rough_dir, load_plain_sql(name)).num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_without_broadcast_joins(
    spark_without_broadcasts, rough_dir, side_by_side, name
):
    side_by_side(partial(matches_sql, spark_without_broadcasts, rough_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, side_by_side, name):
    def check_query(name):
        if name in QUERIES_WITH_SQL:
            matches_sql(spark, empty_dir, name)
        else:
            assert QUERIES[name](spark, empty_dir).collect() == []

    side_by_side(check_query)
