"""Tests for writing intermediate results to shared storage and restoring session config."""

from types import SimpleNamespace

import pytest

from wardline.session import (
    materialize,
    new_workspace_path,
    session_settings,
    shared_folder,
)


def test_workspaces_and_materialized_tables_use_shared_folder(spark):
    shared_dir = shared_folder(spark)
    assert new_workspace_path(spark, "job").startswith(shared_dir)
    assert new_workspace_path(spark, "job") != new_workspace_path(spark, "job")
    files = materialize(spark.range(3), as_table=True).inputFiles()
    assert files and all(shared_dir.removeprefix("file:") in path for path in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == original_values
