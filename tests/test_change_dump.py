"""Incremental dumps scale with the changed rows and restore the later snapshot exactly from the earlier one."""

from pathlib import Path

import pytest

from tablemend.errors import DataError, SnapshotError
from tablemend.session import session_settings
from tablemend.snapshots import change_dump
from tablemend.snapshots.change_dump import PARTS, dump_changes, restore_changes
from tablemend.snapshots.dump_audit import verify_dump
from tablemend.snapshots.restore import dump_snapshot, restore_snapshot
from tablemend.sources.layouts import Clustering, get_table_layout, write_clustered
from tablemend.sources.schemas import TableKey
from tablemend.sources.snapshot import load_latest_version, load_snapshot
from tablemend.sources.working_copy import editing, write_snapshot
from tests.support import (
    NO_BROADCASTS,
    collect_comparable_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.test_text_dump import EDGE_CASE_VALUES


@pytest.fixture
def version(spark, tmp_path_factory):
    return lambda **tables: write_snapshot(
        spark, tables, str(tmp_path_factory.mktemp("version"))
    )


@pytest.fixture
def changes(tmp_path) -> str:
    return str(tmp_path / "changes")


def assert_restored(spark, target, expected):
    restored = load_snapshot(spark, target)
    assert (restored.table_names, restored.report_names) == (
        expected.table_names,
        expected.report_names,
    )
    for table in expected.table_names:
        assert restored[table].schema == expected[table].schema
        assert collect_comparable_rows(restored[table]) == collect_comparable_rows(
            expected[table]
        )


def test_round_trip_handles_modified_added_and_dropped_tables_and_schema_changes(
    spark, version, changes, target
):
    base_df = spark.range(3)
    before = version(
        same=base_df, edited=base_df, emptied=base_df, widened=base_df, gone=base_df
    )
    wide_df = base_df.selectExpr("id", "id AS _group_hash")
    after = version(
        same=base_df,
        edited=spark.range(1, 5),
        emptied=spark.range(0),
        widened=wide_df,
        new=spark.range(2),
    )
    assert collect_sorted_rows(dump_changes(spark, after, changes, earlier=before)) == [
        ("edited", "patched", 4, 1, 2),
        ("emptied", "patched", 0, 3, 0),
        ("gone", "dropped", 0, 3, 0),
        ("new", "whole", 2, 0, 2),
        ("same", "unchanged", 3, 0, 0),
        ("widened", "whole", 3, 3, 3),
    ]
    assert verify_dump(spark, f"{changes}/{PARTS}", strict=True).count() == 6
    restore_changes(spark, before, target, changes=changes)
    assert_restored(spark, target, after)
    assert (
        load_snapshot(spark, target).dataset("same").paths
        == before.dataset("same").paths
    )


def test_round_trip_handles_null_and_duplicate_keys_and_all_data_types(
    spark, version, changes, target
):
    columns = [
        f"array({', '.join(values)})[int(id % 4)] AS `{name}`"
        for name, values in EDGE_CASE_VALUES.items()
    ]
    keyed_sql = "FROM VALUES (1, 'a'), (1, 'a'), (3, 'd'), {} AS t(id, _group_hash)"
    before = version(
        odd=spark.range(6).selectExpr(*columns),
        keyed=spark.sql(keyed_sql.format("(NULL, 'b'), (2, '')")),
    )
    updated_df = spark.sql(keyed_sql.format("(1, 'a'), (NULL, 'c'), (2, NULL)"))
    after = version(odd=spark.range(1, 7).selectExpr(*columns), keyed=updated_df)
    with session_settings(spark, NO_BROADCASTS):
        stats_df = dump_changes(
            spark, after, changes, earlier=before, keys={"keyed": TableKey()}
        )
        restore_changes(spark, before, target, changes=changes)
    assert collect_sorted_rows(stats_df) == [
        ("keyed", "patched", 6, 4, 5),
        ("odd", "patched", 6, 3, 3),
    ]
    assert_restored(spark, target, after)


def test_timestamp_arrays_compare_at_microsecond_precision_regardless_of_time_zone(
    spark, version, changes, target
):
    timestamps_sql = "SELECT array(TIMESTAMP '2025-01-01 00:00:00.00000{}Z') AS moments"
    before, after = (
        version(own=spark.sql(timestamps_sql.format(digit))) for digit in (1, 2)
    )
    assert collect_sorted_rows(dump_changes(spark, after, changes, earlier=before)) == [
        ("own", "patched", 1, 1, 1)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        restore_changes(spark, before, target, changes=changes)
    assert_restored(spark, target, after)


def test_in_place_restore_applies_consecutive_dumps_and_rejects_gaps(
    spark, version, tmp_path, target
):
    snapshots = [version(own=spark.range(size)) for size in (1, 2, 3)]
    full_dump, first_dump, second_dump = (
        str(tmp_path / name) for name in ("full", "first", "second")
    )
    dump_snapshot(spark, snapshots[0], full_dump)
    dump_changes(spark, snapshots[1], first_dump, earlier=snapshots[0])
    dump_changes(spark, snapshots[2], second_dump, earlier=snapshots[1])

    restore_snapshot(spark, full_dump, target)
    with pytest.raises(DataError, match="is not the version"):
        restore_changes(spark, target, target, changes=second_dump)
    assert_restored(spark, target, snapshots[0])
    for dump_dir in (first_dump, first_dump, second_dump):
        restore_changes(spark, target, target, changes=dump_dir)
    assert_restored(spark, target, snapshots[2])


def test_round_trip_preserves_reports_and_layouts(spark, version, changes, target):
    before = version(own=spark.range(9))
    with editing(spark, before) as after:
        write_clustered(after, "own", Clustering("id", 2))
        after.write_report("findings", spark.range(2))
    dump_changes(spark, after, changes, earlier=before)
    restore_changes(spark, before, target, changes=changes)
    assert_restored(spark, target, after)
    restored = load_snapshot(spark, target)
    assert get_table_layout(restored, "own") == get_table_layout(after, "own") != {}
    assert collect_sorted_rows(restored.report("findings")) == [(0,), (1,)]


def test_empty_dump_still_validates_base_snapshot_on_restore(
    spark, version, changes, target
):
    snapshot = version(own=spark.range(2))
    assert collect_sorted_rows(
        dump_changes(spark, snapshot, changes, earlier=snapshot)
    ) == [("own", "unchanged", 2, 0, 0)]
    with pytest.raises(DataError, match="own has other values"):
        restore_changes(spark, version(own=spark.range(1, 3)), target, changes=changes)
    restore_changes(spark, snapshot, target, changes=changes)
    assert_restored(spark, target, snapshot)


def test_rejects_corrupt_dumps_and_invalid_usage(spark, version, changes, target):
    before = version(own=spark.range(1))
    after = version(own=spark.range(2))
    dump_changes(spark, after, changes, earlier=before)
    with pytest.raises(SnapshotError, match="needs a new folder"):
        dump_changes(spark, after, changes, earlier=before)
    with pytest.raises(SnapshotError, match="no list of contents"):
        restore_snapshot(spark, changes, target)
    with pytest.raises(SnapshotError, match="no list of changes"):
        restore_changes(spark, before, target, changes=f"{changes}/{PARTS}")
    with pytest.raises(SnapshotError, match="lacks own"):
        restore_changes(spark, version(other=spark.range(1)), target, changes=changes)
    # Simulate corruption by adding a row that was never dumped.
    Path(changes, PARTS, "rows", "own.jsonl", "part-added.json").write_text('{"id": 7}')
    with pytest.raises(DataError, match="is damaged"):
        restore_changes(spark, before, target, changes=changes)
    assert load_latest_version(spark, target) is None


def test_unchanged_rows_are_neither_dumped_nor_shuffled(
    spark, version, changes, monkeypatch
):
    shuffled_row_counts = []
    write_tables = change_dump.write_tables

    def count_and_write(spark, folder, tables, compression):
        shuffled_row_counts.extend(count_shuffled_rows(df, "body") for _, df in tables)
        write_tables(spark, folder, tables, compression)

    monkeypatch.setattr(change_dump, "write_tables", count_and_write)
    body_exprs = (
        "sha2(string(id), 512)",
        "if(id % 1000 = 7, 'edited', sha2(string(id), 512))",
    )
    before, after = (
        version(own=spark.range(20_000).selectExpr("id", f"{expr} AS body"))
        for expr in body_exprs
    )
    with session_settings(spark, NO_BROADCASTS):
        stats_df = dump_changes(
            spark,
            after,
            changes,
            earlier=before,
            compression="none",
            keys={"own": TableKey()},
        )
    assert collect_sorted_rows(stats_df) == [("own", "patched", 20_000, 20, 20)]
    assert 20 <= sum(shuffled_row_counts) < 100
    assert sum(part.stat().st_size for part in Path(changes).rglob("part-*")) < 2_000
