"""Exported files match the stored bytes exactly and are never written outside the target directory."""

from pathlib import Path

import pytest

from tablemend.errors import DataError, SnapshotError
from tablemend.snapshots.attachments import export_files, sync_file_store
from tablemend.snapshots.edits import update_rows
from tablemend.sources.file_tree import find_unwritable_paths
from tablemend.sources.schemas import ATTACHMENT_CONTENTS
from tests.support import collect_by_id, collect_sorted_rows, make_file_row

CONTENTS = {
    "a/b/é 100%.txt": b"text",
    "a/.hidden": b"\x00\xff",
    "_empty": b"",
    "packed.gz": b"as it is",
    "a..b": b"x",
}


def read_file_tree(root_dir: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(root_dir)): path.read_bytes()
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def source(database) -> str:
    files = [
        make_file_row(f"backup/{path}", content) for path, content in CONTENTS.items()
    ]
    return database(file_store=[*files, make_file_row("local/stale", "old")])


def test_exports_files_under_prefix_byte_for_byte_to_new_directory(
    spark, source, target
):
    exported_df = export_files(spark, source, target, "backup/")
    assert read_file_tree(target) == CONTENTS
    assert collect_by_id(exported_df, "size_bytes", "rel_path") == {
        path: len(content) for path, content in CONTENTS.items()
    }
    with pytest.raises(SnapshotError, match="new folder"):
        export_files(spark, source, target)


def test_exports_synced_copy_unless_contents_are_corrupt(
    spark, source, tmp_path, target
):
    work_dir = str(tmp_path / "work")
    sync_file_store(spark, source, work_dir)
    export_files(spark, work_dir, target, synced=True)
    assert read_file_tree(target) == CONTENTS
    # Simulate corruption by overwriting the stored contents.
    update_rows(
        spark,
        work_dir,
        work_dir,
        table=ATTACHMENT_CONTENTS,
        where="true",
        values={"content": "X'00'"},
    )
    with pytest.raises(DataError, match="not those that the store lists"):
        export_files(spark, work_dir, str(tmp_path / "again"), synced=True)


def test_empty_store_exports_empty_directory(spark, database, target):
    assert (
        export_files(spark, database(), target).isEmpty()
        and list(Path(target).iterdir()) == []
    )


def test_unsafe_or_conflicting_paths_abort_export_before_writing(
    spark, database, target
):
    unsafe_paths = ["", "../out", "/rooted", "a/./b", "b//c", "c/", "d/..", "nul\0"]
    paths = [
        *unsafe_paths,
        "both",
        "both/inner/file",
        "twice",
        "twice",
        "fine/..\n",
        "...",
        None,
    ]
    unwritable_df = find_unwritable_paths(
        spark.createDataFrame([(path,) for path in paths], "path string")
    )
    expected = [
        ("also_a_folder", "both"),
        *(("not_plain", path) for path in (None, *unsafe_paths)),
        ("repeated", "twice"),
    ]
    assert collect_sorted_rows(unwritable_df) == expected
    with pytest.raises(DataError, match="cannot be written"):
        export_files(
            spark,
            database(
                file_store=[make_file_row("fine", ""), make_file_row("../out", "")]
            ),
            target,
        )
    assert not Path(target).exists()
