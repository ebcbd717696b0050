"""Tests for atomic multi-table commits, applied exactly once per delivery."""

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import table, values
from wardline.operators.pruning import may_match
from wardline.operators.skew import Lookup
from wardline.sinks import table_store
from wardline.sinks.table_store import Delivery, Table, TableStore


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


JOURNAL = Table("journal", "key string, amount bigint, version bigint")
TOTALS = Table("totals", "key string, amount bigint", add_up)


def commit_entry(store, key, amount, delivery=None):
    entry_df = table(
        store.spark, key=[key], amount=[amount], version=[store.version + 1]
    )
    return store.commit(
        delivery, add={JOURNAL: entry_df, TOTALS: entry_df}, marks={"last": amount}
    )


def totals(store, **options):
    return dict(values(store.read(TOTALS, **options), "key", "amount"))


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = TableStore(spark, tmp_path / "absent").read(TOTALS)
    assert df.dtypes == [("key", "string"), ("amount", "bigint")]
    assert df.collect() == []


def test_commit_is_idempotent_across_writers(spark, tmp_path):
    assert commit_entry(TableStore(spark, tmp_path), "a", 1, Delivery("stream", 0))
    assert commit_entry(TableStore(spark, tmp_path), "a", 2, Delivery("stream", 1))
    assert not commit_entry(TableStore(spark, tmp_path), "a", 4, Delivery("stream", 0))
    assert commit_entry(
        TableStore(spark, tmp_path), "b", 8, Delivery("another stream", 0)
    )
    store = TableStore(spark, tmp_path)
    assert (totals(store), store.version, store.mark("last")) == (
        {"a": 3, "b": 8},
        3,
        8,
    )
    assert totals(store, keys=Lookup.measure(table(spark, key=["a", "z"]))) == {"a": 3}
    assert totals(TableStore(spark, tmp_path, version=1)) == {"a": 1}


def test_failed_commit_is_atomic_and_retryable(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    commit_entry(store, "a", 1)
    valid_df = table(spark, key=["a"], amount=[2], version=[2])
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "id + raise_error('disk full') AS amount"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            Delivery("second"), add={JOURNAL: valid_df}, replace={TOTALS: failing_df}
        )

    store = TableStore(spark, tmp_path)
    assert (values(store.read(JOURNAL), "amount"), totals(store)) == ([1], {"a": 1})
    assert commit_entry(store, "a", 2, Delivery("second"))
    assert (values(store.read(JOURNAL), "amount"), totals(store)) == ([1, 2], {"a": 3})


def test_conflicting_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    stale_writer = TableStore(spark, tmp_path)
    commit_entry(first_writer, "a", 1)
    with pytest.raises(FileExistsError, match="another writer"):
        commit_entry(stale_writer, "a", 2)
    assert totals(TableStore(spark, tmp_path)) == {"a": 1}


def test_compaction_preserves_rows_and_lists_old_segments_without_deleting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_store, "SEGMENTS_PER_LEVEL", 2)
    store = TableStore(spark, tmp_path)
    for amount in range(1, 6):
        commit_entry(store, "odd" if amount % 2 else "even", amount)

    assert totals(store) == {"odd": 9, "even": 6}
    assert values(store.read(JOURNAL), "amount") == [1, 2, 3, 4, 5]
    assert values(store.read_since(JOURNAL, 3), "amount") == [4, 5]
    segment_dirs = {str(path) for path in tmp_path.glob("*/segment=*")}
    assert set(store.unused_folders()) < segment_dirs
    assert len(segment_dirs - set(store.unused_folders())) == 4


def test_unused_folders_are_safe_to_delete(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_store, "SEGMENTS_PER_LEVEL", 2)
    monkeypatch.setattr(table_store, "COMMITS_PER_FOLDER", 2)
    store = TableStore(spark, tmp_path / "whole")
    for amount in (1, 2, 3):
        commit_entry(store, "a", amount)
    unused_dirs = store.unused_folders()
    assert any("_commits" in path for path in unused_dirs)

    def ignore_unused(parent_dir, names):
        return [name for name in names if f"{parent_dir}/{name}" in unused_dirs]

    vacuumed_store = TableStore(
        spark, shutil.copytree(store.root, tmp_path / "trimmed", ignore=ignore_unused)
    )
    commit_entry(vacuumed_store, "a", 4)
    assert (vacuumed_store.version, totals(vacuumed_store)) == (4, {"a": 10})


def test_key_lookup_on_sorted_table_skips_most_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    sorted_totals = replace(TOTALS, sort_by="key")
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "string(hash(id)) AS key", "id AS amount"
    )
    store.commit(add={sorted_totals: df})
    key_lookup = Lookup.measure(df.where("amount IN (5, 300000)").select("key"))
    assert values(store.read(sorted_totals, key_lookup), "amount") == [5, 300_000]

    filtered_df = store.read(sorted_totals).where(may_match(key_lookup.table, "key"))
    filtered_df.collect()
    scan_node = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() <= 40_000
