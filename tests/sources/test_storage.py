"""Tests for the work directory, materialized and cached DataFrames, and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gapfit.sources import filesystem
from gapfit.sources.tables import find_table
from gapfit.sources.versioned import VersionedTable
from gapfit.sources.workspace import (
    cached,
    scratch,
    create_local_dataframe,
    store,
    work_path,
)
from tests.helpers import NAN, assert_rows_equal, rows


def session_without_work_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    stored_df = store(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )
    assert work_path(spark, "name") != work_path(spark, "name")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_path(session_without_work_folder(master), "name")


def test_local_session_reuses_single_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_work_folder("local[2]")
    paths = [work_path(session, "name") for _ in range(2)]
    (work_dir,) = tmp_path.iterdir()
    assert all(path.startswith(str(work_dir)) for path in paths)
    assert session.sparkContext.getCheckpointDir() is None


def test_scratch_cleanup_deletes_temp_tables_and_keeps_stored_tables(spark):
    original_conf = spark.conf.getAll
    with scratch(spark) as materialize:
        scratch_df = materialize(spark.range(5))
        scratch_files = scratch_df.inputFiles()
        stored_df = store(scratch_df)
    assert not any(filesystem.exists(spark, file) for file in scratch_files)
    assert stored_df.count() == 5 and spark.conf.getAll == original_conf


def test_narrow_table_is_written_to_fewer_files(spark):
    keys_df = spark.range(100, numPartitions=20)
    assert [len(store(keys_df, wide=wide).inputFiles()) for wide in (True, False)] == [
        20,
        2,
    ]


def test_nested_cache_unpersists_only_on_outermost_exit(spark):
    df = spark.range(41)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_create_local_dataframe_preserves_exact_values(spark):
    records = [
        ("it's ${x} \\", 2**63 - 1, 0.1 + 0.2, [None, -1e-320]),
        (None, None, NAN, None),
    ]
    df = create_local_dataframe(
        spark, records, "`the name` string, n bigint, x double, xs array<double>"
    )
    assert_rows_equal(df, records, rel=0, absolute=0)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id")
        )
    assert_rows_equal(table.read(), [(0,), (1,)])

    table.publish(table.read().selectExpr("id + 10 AS id"))
    table.publish(spark.range(99), version=1)
    assert table.version() == 1
    assert_rows_equal(table.read(), [(10,), (11,)])


def test_highest_version_is_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in (2, 9, 10, 99, 100):
        table.publish(spark.range(version, version + 1, numPartitions=1), version)
        assert (table.version(), rows(table.read())) == (version, [(version,)])


def test_empty_partitioned_version_is_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(0).selectExpr("id", "'a' AS part"), partition_by=["part"])
    assert (table.read().columns, rows(table.read())) == (["id", "part"], [])


def test_missing_table_error_lists_candidate_names(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sales or train"):
        find_table(spark, str(tmp_path), "sales", "train")
