"""Tests for physical plan properties that determine how well queries scale."""

import re
from functools import partial

import pytest

from tests.support import physical_plan
from wardline.plans import catalogue

QUERIES = catalogue()
EXPECTED_SHUFFLES = {
    "parse_records_lenient": 0,
    "parse_records_cleaned": 0,
    "salvage_dropped_records": 0,
    "pattern_alerts": 0,
    "encoded_attack_alerts": 0,
    "site_rule_alerts": 0,
    "brute_force_alerts": 1,
    "volume_alerts": 1,
    "log_quality_report": 1,
    "batch_previews": 1,
    "ip_scoreboard": 3,
}


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: physical_plan(QUERIES[name](spark, f"{data_root}/sf0.001"))


def steps(kind, plan):
    return re.findall(rf"^\(\d+\) {kind}\b", plan, re.MULTILINE)


shuffles = partial(steps, "Exchange")
scans = partial(steps, "Scan")


def get_scanned_columns(plan):
    return re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert len(shuffles(plan)) == EXPECTED_SHUFFLES[name]
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_window_detectors_use_column_pruning_and_partial_aggregation(plan_of):
    brute_force_plan = plan_of("brute_force_alerts")
    volume_plan = plan_of("volume_alerts")
    assert (
        "EqualTo(action,blocked)" in brute_force_plan
        and "partial_count" in brute_force_plan
    )
    assert get_scanned_columns(brute_force_plan) == [
        "timestamp",
        "source_ip",
        "dest_ip",
        "protocol",
        "action",
    ]
    assert "partial_sum" in volume_plan
    assert get_scanned_columns(volume_plan) == [
        "timestamp",
        "source_ip",
        "bytes_transferred",
    ]


@pytest.mark.parametrize(
    "name", ["pattern_alerts", "site_rule_alerts", "approx_heavy_hitters"]
)
def test_all_rules_or_fields_share_one_scan(plan_of, name):
    assert len(scans(plan_of(name))) == 1


@pytest.mark.parametrize(
    "name", ["parse_records_cleaned", "parse_mode_differences", "batch_previews"]
)
def test_json_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize("name", ["latest_alerts_per_ip", "top_attackers_daily"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))
