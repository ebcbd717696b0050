"""Check that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, table, values
from wardline.operators.skew import (
    BROADCAST_BYTES_SETTING,
    Lookup,
    salted_join,
    with_running_total,
)
from wardline.session import session_settings

_PLAIN_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with many partitions to simulate a large table."""
    keys = ["hot"] * 2000 + [f"key {i % 500}" for i in range(1000)] + [None] * 500
    return table(spark, key=keys, row=range(len(keys))).repartition(100, "row")


@pytest.fixture(scope="module")
def names(spark):
    return table(spark, key=["hot", "hot", "key 1", "unused", None], name=list("abcde"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, names, how):
    salted_df = salted_join(rows, names, ["key"], how, rows_per_salt=50)
    assert_same_rows(salted_df, rows.join(names, "key", how))


@pytest.mark.parametrize(
    "columns", [["key", "row"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, rows, names, columns):
    with session_settings(spark, _PLAIN_SHUFFLE_SETTINGS):
        joined_df = salted_join(
            rows.select(*columns), names, ["key"], "left", rows_per_salt=20
        )
        row_counts = Counter(
            values(joined_df.select(F.spark_partition_id().alias("task")), "task")
        )
    assert max(row_counts.values()) < row_counts.total() / 4


def test_lookup_is_broadcast_only_within_size_threshold(spark, rows):
    lookup = Lookup.build(table(spark, key=["hot"], name=["x" * 100_000]))
    assert lookup.size_bytes > 100_000
    for threshold, expect_shuffle in (
        (lookup.size_bytes, False),
        (lookup.size_bytes - 1, True),
    ):
        with session_settings(
            spark, {**_PLAIN_SHUFFLE_SETTINGS, BROADCAST_BYTES_SETTING: str(threshold)}
        ):
            joined_df = lookup.attach(rows, ["key"])
            assert ("SortMergeJoin" in physical_plan(joined_df)) == expect_shuffle
            assert joined_df.count() == 2000


@pytest.mark.parametrize(
    "sizes", [[], [7], [49, 7]], ids=["whole", "blocks", "nested blocks"]
)
def test_running_total_matches_sequential_sum(spark, sizes):
    rng = random.Random(1)
    keys = rng.choices(["hot", "hot", "other", None], k=300)
    amounts = rng.choices([1, 5, -3, None], k=300)
    totals, expected = Counter(), []
    for position, (key, amount) in enumerate(zip(keys, amounts)):
        totals[key] += amount or 0
        expected.append((position, totals[key]))

    result_df = with_running_total(
        table(spark, key=keys, amount=amounts, place=range(300)),
        "so_far",
        F.col("amount"),
        keys=["key"],
        blocks=[F.floor(F.col("place") / size) for size in sizes],
        order=["place"],
    )
    assert values(result_df, "place", "so_far") == expected
