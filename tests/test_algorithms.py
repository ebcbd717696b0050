"""Test the distributed algorithms against plain Python references on small synthetic inputs."""

import random
from itertools import combinations, pairwise

import pytest

from tests.rough_data import generate_dirty_tables
from tests.support import (
    assert_same_rows,
    at,
    make_blocked_log,
    make_log,
    make_logs_df,
    table,
    values,
)
from wardline.operators import similarity
from wardline.operators.detectors import run_all_detectors, find_pattern_matches
from wardline.operators.graphs import (
    connected_components,
    compute_host_risk,
    lateral_movement,
)
from wardline.operators.scoring import scoreboard
from wardline.operators.throttling import link_arrival_times, notifications
from wardline.session import cached


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = pairwise(rng.sample(range(200), 200))
    star = [(999, leaf) for leaf in range(300, 400)]
    random_edges = [rng.sample(range(1000, 1100), 2) for _ in range(70)]
    edges = [*chain, *star, *random_edges, *random_edges[:5]]

    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(u, v) for u, v in edges if labels[u] != labels[v]]:
        for u, v in unconverged_edges:
            labels[u] = labels[v] = min(labels[u], labels[v])

    graph = table(spark, high=list(map(max, edges)), low=list(map(min, edges)))
    assert values(connected_components(graph), "node", "component") == sorted(
        labels.items()
    )


def test_lateral_movement_follows_earliest_time_ordered_path(spark):
    def make_ssh_log(second, source, dest):
        return make_log(second, source_ip=source, dest_ip=dest, protocol="SSH")

    rows = [
        *[make_blocked_log(0, dest_ip="door") for _ in range(5)],
        make_log(10, dest_ip="door"),
        make_ssh_log(10, "door", "at the same instant"),
        make_ssh_log(900, "door", "hall"),
        make_ssh_log(20, "door", "stairs"),
        make_ssh_log(30, "stairs", "hall"),
        make_ssh_log(40, "hall", "vault"),
        make_ssh_log(35, "vault", "too early"),
        make_ssh_log(50, "vault", "door"),
        make_ssh_log(60, "vault", "vault"),
        make_ssh_log(None, "vault", "no time"),
    ]
    exposed_hosts = lateral_movement(make_logs_df(spark, rows))
    assert values(exposed_hosts, "exposed_at", "host_ip", "breached") == [
        (at(10), "door", True),
        (at(20), "stairs", False),
        (at(30), "hall", False),
        (at(40), "vault", False),
    ]


def test_host_risk_sums_to_one_and_is_unchanged_by_hub_sharding(spark):
    logs = make_logs_df(spark, generate_dirty_tables(seed=5)["network_logs"])
    scores = scoreboard(run_all_detectors(logs))
    unsharded_risk = compute_host_risk(logs, scores, passes=3)
    assert sum(values(unsharded_risk, "risk")) == pytest.approx(1)
    assert_same_rows(
        compute_host_risk(logs, scores, passes=3, edges_per_shard=2), unsharded_risk
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_scanners_finds_all_pairs_when_groups_are_tiled(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "_ROWS_PER_TILE", 3)
    rng = random.Random(1)
    word_lists = [
        {"/", *map(str, rng.sample(range(40), rng.randint(8, 25)))} for _ in range(8)
    ]
    paths_by_source = {
        f"scanner {number:02d}": rng.choice(word_lists)
        ^ set(map(str, rng.sample(range(60), rng.choice([0, 0, 2, 6]))))
        for number in range(50)
    }
    eligible = [
        (source, paths) for source, paths in paths_by_source.items() if len(paths) >= 10
    ]
    pairs = [
        (
            source_a,
            source_b,
            len(paths_a & paths_b),
            len(paths_a & paths_b) / len(paths_a | paths_b),
        )
        for (source_a, paths_a), (source_b, paths_b) in combinations(eligible, 2)
    ]
    rows = [
        make_log(0, source_ip=source, request_path=path, user_agent="nikto")
        for source, paths in [*paths_by_source.items(), (None, word_lists[0])]
        for path in [*paths, *paths, None]
    ]
    actual = similarity.similar_scanners(make_logs_df(spark, rows), threshold)
    expected = [pair for pair in pairs if pair[3] >= threshold]
    assert expected and values(actual, *actual.columns) == expected


def test_throttling_continuous_traffic_matches_sequential_reference(spark):
    rng, second, rows = random.Random(1), 0, []
    for _ in range(600):
        second += rng.choice([0, 0.5, 1, 3, 9.5, 9.5] * 20 + [10, 25])
        rows.append(make_log(0, received=second, user_agent="nikto"))
    suppressed_counts, last_notified = {}, None
    for row in rows:
        if (
            not last_notified
            or (row["received_at"] - last_notified["received_at"]).total_seconds() >= 10
        ):
            last_notified = row
        suppressed_counts[last_notified["log_id"]] = (
            suppressed_counts.get(last_notified["log_id"], -1) + 1
        )

    with cached(
        link_arrival_times(
            find_pattern_matches(make_logs_df(spark, rows)), pause_seconds=10
        )
    ) as linked:
        assert values(notifications(linked), "log_id", "held_back") == sorted(
            suppressed_counts.items()
        )


def test_candidate_pairs_prune_dissimilar_sets_from_shared_word_list(spark):
    rng, path_sets = random.Random(2), {}
    for number in range(100):
        words = rng.sample(range(1000), 400)
        path_sets[2 * number], path_sets[2 * number + 1] = words[:300], words[100:]
    set_ids, paths = zip(
        *((set_id, path) for set_id, path_set in path_sets.items() for path in path_set)
    )
    paths_df = table(spark, set_id=set_ids, size=[300] * len(paths), path=paths)
    pairs = values(similarity.find_candidate_pairs(paths_df, 0.5), "small", "large")
    assert sum(small // 2 == large // 2 for small, large in pairs) >= 95
    assert len(pairs) <= 100
