"""Tests that snapshot commits are atomic and preserve existing data."""

import logging
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablemend.errors import DataError, SnapshotError
from tablemend.snapshots.edits import update_rows
from tablemend.snapshots.housekeeping import list_unused_folders
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import load_snapshot, versions
from tablemend.sources.working_copy import editing, write_snapshot
from tests.support import collect_sorted_rows


def test_new_version_replaces_tables_and_retains_old_files(spark, target):
    first = write_snapshot(
        spark, {"a": spark.range(1), "leftover": spark.range(1)}, target
    )
    second = write_snapshot(spark, {"a": spark.range(2)}, target)
    assert (second.table_names, second.dataset("a").rows, second["a"].count()) == (
        ["a"],
        2,
        2,
    )
    assert first["leftover"].count() == 1
    assert [version.version for version in versions(spark, target)] == [2, 1]


def test_failed_write_leaves_earlier_writes_uncommitted(spark, target):
    write_snapshot(spark, {"a": spark.range(1), "b": spark.range(1)}, target)
    with pytest.raises(PySparkException), editing(spark, target, target) as db:
        db.write("a", spark.range(5))
        db.write("b", spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull()))
    assert load_snapshot(spark, target)["a"].count() == 1


def test_concurrent_write_conflict_rejects_second_commit(spark, target):
    write_snapshot(spark, {"a": spark.range(1)}, target)
    with pytest.raises(SnapshotError, match="another job"), editing(
        spark, target, target
    ) as stale_writer:
        stale_writer.write("a", spark.range(2))
        write_snapshot(spark, {"a": spark.range(3)}, target)
    assert load_snapshot(spark, target)["a"].count() == 3


def test_write_metrics_record_change_counts(spark, target):
    write_snapshot(spark, {"a": spark.range(10)}, target)
    with editing(spark, target, target) as db:
        db.update(
            "a",
            db["a"].withColumn("low", F.col("id") < 3),
            deleted=F.col("low"),
            high=F.col("id") > 7,
        )
        db.append("a", spark.range(2))
    snapshot = load_snapshot(spark, target)
    assert snapshot.properties["writes"][0] == {
        "job": None,
        "name": "a",
        "rows": 7,
        "deleted": 3,
        "high": 2,
    }
    assert (
        snapshot["a"].columns,
        snapshot["a"].count(),
        snapshot.dataset("a").rows,
    ) == (["id"], 9, 9)


def test_findings_log_warning_or_raise_in_strict_mode(spark, database, caplog):
    with caplog.at_level(logging.WARNING), editing(spark, database()) as db:
        db.warn("none", spark.range(0), "harmless", strict=True)
        db.warn("some", spark.range(2), "odd things")
        with pytest.raises(DataError, match="odd things"):
            db.warn("some", spark.range(2), "odd things", strict=True)
    assert [record.getMessage().split(",")[0] for record in caplog.records] == [
        "odd things: 2"
    ]


def test_copied_snapshot_loads_from_new_location(spark, tmp_path):
    write_snapshot(spark, {"a": spark.range(3)}, str(tmp_path / "here"))
    copied_snapshot = load_snapshot(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "over thére")
    )
    assert (
        copied_snapshot["a"].count() == 3
        and "over thére" in copied_snapshot.dataset("a").paths[0]
    )


def test_lists_folders_unreferenced_by_retained_versions(spark, target):
    first = write_snapshot(spark, {"a": spark.range(1), "b": spark.range(1)}, target)
    with editing(spark, target, target) as db:
        db.write("a", spark.range(2))
        db.write_report("a", spark.range(2))
    assert collect_sorted_rows(list_unused_folders(spark, target)) == [
        first.dataset("a").paths
    ]
    assert list_unused_folders(spark, target, keep_versions=2).isEmpty()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
