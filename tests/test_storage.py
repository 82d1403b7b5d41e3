"""Tests for shared storage and atomic table writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landloom.sources import storage
from landloom.sources.tables import write_with_quarantine
from landloom.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.rows import snapshot_file_stats

SCHEMA = "key int, value int"


@pytest.fixture
def by_tens(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, F.floor(F.col("key") / 10)
    )
    versioned_table.replace(spark.createDataFrame([(1, 1), (2, 2), (11, 3)], SCHEMA))
    return versioned_table


def test_checkpoints_and_scratch_paths_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = snapshot_file_stats(checkpoint_dir, "part-00000")
    materialized = storage.materialize(spark.range(3))
    assert (
        snapshot_file_stats(checkpoint_dir, "part-00000").keys() - files_before.keys()
    )
    assert materialized.count() == 3
    assert Path(storage.new_scratch_path(spark, "test")).parent == checkpoint_dir


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    location = f"file://{tmp_path}/new folder/file"
    storage.write_json(location, {"kept": True})
    with pytest.raises(RuntimeError), storage.replacing(location) as stream:
        stream.write(b"half")
        raise RuntimeError("made-up failure")
    assert storage.read_json(location) == {"kept": True}
    assert list(snapshot_file_stats(tmp_path)) == [tmp_path / "new folder/file"]


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, by_tens
):
    snapshot = by_tens.read()
    versions_before = by_tens.versions()
    assert sorted(
        by_tens.upsert(spark.createDataFrame([(2, 9), (-5, 9)], SCHEMA), ["key"])
    ) == ["-1", "0"]
    assert_same_rows(by_tens.read(), [(-5, 9), (1, 1), (2, 9), (11, 3)])
    assert_same_rows(snapshot, [(1, 1), (2, 2), (11, 3)])
    assert by_tens.versions()["1"] == versions_before["1"]
    assert by_tens.superseded() == [
        f"{by_tens.folder}/version={versions_before['0']}/part=0"
    ]


def test_mid_write_failure_leaves_table_unchanged(spark, by_tens):
    failing_expr = F.when(F.col("id") < 19, 0).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        by_tens.replace(
            spark.range(20).select(
                F.col("id").cast("int").alias("key"), failing_expr.alias("value")
            )
        )
    assert_same_rows(by_tens.read(), [(1, 1), (2, 2), (11, 3)])


def test_replace_with_empty_input_clears_specified_partition(spark, by_tens):
    by_tens.replace(spark.createDataFrame([], SCHEMA), ["0"])
    assert_same_rows(by_tens.read(), [(11, 3)])


def test_rerun_without_invalid_rows_clears_quarantine(spark, tmp_path):
    def write_rows(*rows):
        return write_with_quarantine(
            spark.createDataFrame(rows, "key int, reason string"), str(tmp_path), "rows"
        )

    assert_same_rows(write_rows((1, None), (2, "bad")).quarantined, [(2, "bad")])
    accepted, quarantined = write_rows((3, None))
    assert_same_rows(accepted, [(3,)])
    assert quarantined.isEmpty()
