"""Tests that attachment sync mirrors the backup and that its cost scales with the changed files."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablemend.errors import DataError
from tablemend.session import session_settings
from tablemend.snapshots import attachments
from tablemend.snapshots.attachments import (
    read_attachment_files,
    filter_files_by_prefix,
    sync_file_store,
    verify_attachments,
)
from tablemend.snapshots.edits import delete_rows, update_rows
from tablemend.snapshots.housekeeping import list_unused_folders
from tablemend.sources.schemas import ATTACHMENT_CONTENTS, ATTACHMENT_LISTING, FILES
from tablemend.sources.snapshot import load_snapshot
from tests.support import (
    NO_BROADCASTS,
    collect_by_id,
    total_parquet_bytes,
    get_file_mtimes,
    collect_sorted_rows,
    count_shuffled_rows_in_writes,
    make_file_row,
)

FILE_BYTES = 10_000


def assert_mirrors_backup(spark, target):
    db = load_snapshot(spark, target)
    backup = filter_files_by_prefix(db[FILES], "backup/")
    assert collect_sorted_rows(
        read_attachment_files(db), "rel_path", "content"
    ) == collect_sorted_rows(backup, "rel_path", "content")


@pytest.fixture
def synced(spark, database, target) -> str:
    """Create a synced working copy with 200 incompressible files."""
    contents = {f"{i:03}": random.Random(i).randbytes(FILE_BYTES) for i in range(200)}
    files = [
        make_file_row(f"{prefix}/{name}", data)
        for prefix in ("backup", "local")
        for name, data in contents.items()
    ]
    assert sync_file_store(
        spark, database(file_store=files), target, range_rows=50
    ).isEmpty()
    return target


def test_empty_file_store_can_be_resynced(spark, database, target):
    assert (
        sync_file_store(spark, database(), target).isEmpty()
        and sync_file_store(spark, target, target).isEmpty()
    )
    assert_mirrors_backup(spark, target)


def test_sync_writes_and_shuffles_only_changed_content(spark, synced):
    update_rows(
        spark,
        synced,
        synced,
        table=FILES,
        where="path = 'backup/007'",
        values={"content": "content || X'00'"},
    )
    paths_before = load_snapshot(spark, synced).dataset(ATTACHMENT_LISTING).paths
    bytes_before = total_parquet_bytes(synced)
    with session_settings(spark, NO_BROADCASTS):
        assert (
            count_shuffled_rows_in_writes(
                lambda: sync_file_store(spark, synced, synced, range_rows=50), "content"
            )
            == 1
        )
    assert FILE_BYTES < total_parquet_bytes(synced) - bytes_before < 3 * FILE_BYTES

    db = load_snapshot(spark, synced)
    assert collect_sorted_rows(
        db.report(attachments.SYNC_ACTIONS), "rel_path", "action"
    ) == [("007", "replace")]
    reused_paths = set(paths_before) & set(db.dataset(ATTACHMENT_LISTING).paths)
    assert (len(paths_before), len(reused_paths)) == (8, 7)
    assert_mirrors_backup(spark, synced)
    unused_folders = tuple(
        folder for (folder,) in collect_sorted_rows(list_unused_folders(spark, synced))
    )
    assert not any(
        path.startswith(unused_folders)
        for path in (*reused_paths, *db.dataset(ATTACHMENT_CONTENTS).paths)
    )


def test_renames_and_deletes_write_no_content_and_purge_removes_orphans(spark, synced):
    update_rows(
        spark,
        synced,
        synced,
        table=FILES,
        where="path = 'backup/001'",
        values={"path": "'backup/moved'"},
    )
    delete_rows(spark, synced, synced, table=FILES, where="path = 'backup/002'")
    mtimes_before = get_file_mtimes(Path(synced, ATTACHMENT_CONTENTS))
    actions = collect_sorted_rows(
        sync_file_store(spark, synced, synced), "rel_path", "action"
    )
    assert actions == [("001", "delete"), ("002", "delete"), ("moved", "add")]
    assert get_file_mtimes(Path(synced, ATTACHMENT_CONTENTS)) == mtimes_before
    assert attachments.purge_unlisted_contents(spark, synced, synced).count() == 1
    assert load_snapshot(spark, synced)[ATTACHMENT_CONTENTS].count() == 199
    assert_mirrors_backup(spark, synced)


def test_stored_contents_are_rehashed_only_on_request(spark, synced):
    assert verify_attachments(spark, synced, strict=True).isEmpty()
    digests = collect_by_id(
        load_snapshot(spark, synced)[ATTACHMENT_LISTING], "sha256", "rel_path"
    )
    # Simulate one corrupted blob and one missing blob.
    corrupt_predicate, missing_predicate = (
        f"sha256 = '{digests[name]}'" for name in ("003", "004")
    )
    update_rows(
        spark,
        synced,
        synced,
        table=ATTACHMENT_CONTENTS,
        where=corrupt_predicate,
        values={"content": "X'00'"},
    )
    delete_rows(
        spark, synced, synced, table=ATTACHMENT_CONTENTS, where=missing_predicate
    )
    assert sync_file_store(spark, synced, synced).isEmpty()
    assert collect_sorted_rows(
        verify_attachments(spark, synced), "rel_path", "problem"
    ) == [("003", "damaged"), ("004", "missing")]
    with pytest.raises(DataError, match="missing or damaged"):
        verify_attachments(spark, synced, strict=True)

    sync_file_store(spark, synced, synced, recheck=True)
    assert_mirrors_backup(spark, synced)


def test_fetches_from_backup_only_when_content_is_missing_locally(
    spark, database, target, monkeypatch
):
    fetched = []
    fetch_contents = attachments.fetch_contents

    def spy_fetch_contents(files_df, requested_df):
        fetched.extend(collect_sorted_rows(requested_df, "path"))
        return fetch_contents(files_df, requested_df)

    monkeypatch.setattr(attachments, "fetch_contents", spy_fetch_contents)
    contents = {
        "backup/a": "1",
        "backup/b": "2",
        "backup/c": "2",
        "local/z": "1",
        "local/b": "old",
    }
    sync_file_store(
        spark,
        database(file_store=[make_file_row(*file) for file in contents.items()]),
        target,
    )
    assert fetched == [("backup/b",), ("local/z",)]
    assert sorted(
        pq.read_table(Path(target, ATTACHMENT_CONTENTS))["content"].to_pylist()
    ) == [b"1", b"2"]
