"""Tests for data-skipping predicates. All IP addresses are synthetic."""

import pytest

from wardline.operators.pruning import MAX_LISTED_VALUES, may_match
from wardline.sinks.table_store import Table, TableStore

ADDRESS_KEY_EXPR = (
    "concat_ws('.', 10, 100 + id DIV 10000, id DIV 100 % 100, id % 100) AS key"
)


def test_outlier_date_does_not_widen_range_filter(spark):
    history_df = spark.range(21_000).selectExpr(
        "id", "date_from_unix_date(int(id)) AS day"
    )
    batch_df = history_df.where("id = 400 OR id BETWEEN 20000 AND 20700")
    assert history_df.where(may_match(batch_df, "day")).collect() == batch_df.collect()


def test_filter_on_two_subnets_skips_unrelated_pages(spark, tmp_path):
    addresses = Table("addresses", "key string", sort_by="key")
    store = TableStore(spark, tmp_path)
    ids_df = spark.range(400_000, numPartitions=1)
    store.commit(add={addresses: ids_df.selectExpr(ADDRESS_KEY_EXPR)})
    keys_df = ids_df.where("id < 1000 OR id >= 399000").selectExpr(ADDRESS_KEY_EXPR)

    filtered_df = store.read(addresses).where(may_match(keys_df, "key"))
    assert set(keys_df.collect()) <= set(filtered_df.collect())
    scan_node = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() <= 40_000


@pytest.mark.parametrize("value", ["date_from_unix_date(hash(id))", "md5(string(id))"])
@pytest.mark.parametrize("count", [0, MAX_LISTED_VALUES + 1, 5000])
def test_filter_keeps_all_sparse_keys_and_drops_nulls(spark, value, count):
    keys_df = spark.range(-1, count).selectExpr(f"IF(id < 0, NULL, {value}) AS key")
    assert keys_df.where(may_match(keys_df, "key")).count() == count
