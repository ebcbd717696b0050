"""Compare estimates with exact results on stored traffic and sketch-saturating synthetic data."""

import random
from collections import Counter, defaultdict

import pytest

from tests.rough_data import DAY, generate_dirty_logs
from tests.support import append_to_table, make_log, collect_rows, run_sql, values
from wardline.operators.sketches import PERMILLES, TRAFFIC_FIELDS
from wardline.plans import tuning
from wardline.plans.sql import load_plain_sql


@pytest.fixture(scope="module", params=["stored", "crowded"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "stored":
        return f"{data_root}/sf0.01"
    rng = random.Random(1)
    output_dir = tmp_path_factory.mktemp("crowded")
    append_to_table(output_dir, "network_logs", generate_dirty_logs(rng))
    for _ in range(4):
        rows = [
            make_log(
                rng.randrange(DAY),
                source_ip=(
                    str(rng.randrange(60_000)) if rng.random() < 0.67 else "gateway"
                ),
                request_path=path if path is not None else f"/{rng.random()}",
                bytes_transferred=str(int(rng.paretovariate(1) * 1000)),
            )
            for path in rng.choices(
                ["", "/heavy", "/light", None], [30, 1.2, 0.4, 68], k=30_000
            )
        ]
        append_to_table(output_dir, "network_logs", rows)
    return str(output_dir)


def test_distinct_sources_are_within_five_percent(spark, data_dir):
    sources = defaultdict(list)
    for row in collect_rows(run_sql(data_dir, load_plain_sql("contacts"))):
        for date in (row["timestamp"].date(), None):
            sources[row["dest_ip"], date].append(row["source_ip"])

    estimates = collect_rows(tuning.approx_distinct_sources(spark, data_dir))
    assert len(estimates) == len(sources)
    for estimate in estimates:
        source_ips = sources[estimate["dest_ip"], estimate["log_date"]]
        assert estimate["log_rows"] == len(source_ips)
        assert estimate["sources"] == pytest.approx(
            len(set(source_ips)), rel=0.05, abs=2
        )


def test_quantiles_are_observed_totals_within_rank_error(spark, data_dir):
    totals = defaultdict(list)
    for row in collect_rows(run_sql(data_dir, load_plain_sql("volume_totals"))):
        totals[row["window_start"].date()].append(row["volume_transferred"])

    estimates_df = tuning.approx_volume_quantiles(spark, data_dir)
    quantiles = values(estimates_df, "log_date", "permille", "windows", "volume_bytes")
    assert [row[:2] for row in quantiles] == [
        (day, q) for day in sorted(totals) for q in PERMILLES
    ]
    for date, permille, window_count, volume in quantiles:
        assert window_count == len(totals[date])
        ranks = [
            rank
            for rank, total in enumerate(sorted(totals[date]), 1)
            if total == volume
        ]
        rank_error = min(abs(rank - window_count * permille / 1000) for rank in ranks)
        assert rank_error <= 0.0005 * window_count + 1


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    logs = run_sql(data_dir, "SELECT * FROM network_logs")
    estimates = collect_rows(tuning.approx_heavy_hitters(spark, data_dir))
    for field in TRAFFIC_FIELDS:
        counts = Counter(logs[field].drop_null().to_pylist())
        total = counts.total()
        rows = [row for row in estimates if row["field_name"] == field]
        heavy_hitters = {
            value for value, count in counts.items() if count >= 0.01 * total
        }
        assert heavy_hitters and heavy_hitters <= {row["field_value"] for row in rows}
        for row in rows:
            assert row["field_rows"] == total
            assert counts[row["field_value"]] >= 0.005 * total
            assert (
                abs(row["estimated_rows"] - counts[row["field_value"]])
                <= 0.0025 * total
            )
