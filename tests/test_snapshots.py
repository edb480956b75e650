import shutil
from pathlib import Path

import pytest

from tablemend.errors import DataError, SnapshotError
from tablemend.snapshots import attachments, edits, integrity, profile, publish, restore
from tablemend.snapshots.compare import diff_snapshots
from tablemend.sources.schemas import (
    ACCOUNTS,
    FILES,
    MOVE_LINES,
    MESSAGES,
    PARTNERS,
    MODEL_DATA,
)
from tablemend.sources.snapshot import load_snapshot
from tablemend.sources.working_copy import write_snapshot
from tests.support import (
    collect_by_id,
    records,
    make_model_data_rows,
    collect_sorted_rows,
    make_file_row,
)


@pytest.fixture
def text_dump(tmp_path):
    def write_dump(*lines: str) -> str:
        (tmp_path / "dump").mkdir()
        (tmp_path / "dump" / f"{ACCOUNTS}.jsonl").write_text("\n".join(lines))
        return str(tmp_path / "dump")

    return write_dump


def test_unreadable_records_are_quarantined(spark, text_dump, target):
    # Synthetic data: a truncated record, a type mismatch, two records on one line, and an undeclared column.
    malformed_records = [
        '{"id": 2, "code": "cu',
        '{"id": 3, "root_id": "x"}',
        '{"id": 4}{"id": 5}',
        '{"id": 6, "more": 1}',
    ]
    restore.restore_snapshot(
        spark, text_dump('{"id": 1}', *malformed_records), target, [ACCOUNTS]
    )
    db = load_snapshot(spark, target)
    assert collect_sorted_rows(db[ACCOUNTS], "id") == [(1,)]
    assert collect_sorted_rows(db.report(restore.UNREADABLE_RECORDS)) == [
        (ACCOUNTS, record) for record in malformed_records
    ]


@pytest.mark.parametrize(
    ("records", "tables", "error"),
    [
        (['{"id": 1}'] * 2, [ACCOUNTS], DataError),
        (["{}"], [ACCOUNTS], DataError),
        ([], [MOVE_LINES], SnapshotError),
    ],
    ids=["repeated id", "no id", "missing table"],
)
def test_invalid_dump_leaves_working_copy_unchanged(
    spark, text_dump, target, records, tables, error
):
    write_snapshot(spark, {"earlier": spark.range(1)}, target)
    with pytest.raises(error):
        restore.restore_snapshot(spark, text_dump(*records), target, tables)
    assert load_snapshot(spark, target).table_names == ["earlier"]


def test_deploy_rejects_corrupt_export_before_writing_target(spark, tmp_path, target):
    export = write_snapshot(
        spark, {"a": spark.range(3, numPartitions=1)}, str(tmp_path / "export")
    )
    part_file = next((tmp_path / "export").rglob("part-*.parquet"))
    shutil.copy(part_file, part_file.with_name("part-again.parquet"))
    with pytest.raises(DataError, match="listed rows of a"):
        publish.deploy(export, target)
    assert not Path(target).exists()


def test_maintenance_mode_rejects_reads_and_is_cleared_after_failure(spark, target):
    write_snapshot(spark, {"earlier": spark.range(1)}, target)
    with pytest.raises(
        SnapshotError, match="under maintenance"
    ), publish.under_maintenance(spark, target):
        load_snapshot(spark, target)
    assert load_snapshot(spark, target)["earlier"].count() == 1


def test_id_list_tokens_are_classified_as_found_unknown_or_bad(spark, database):
    id_lists = {
        "outdated_filters/a": "1 01\r\n2",
        "outdated_filters/b": "1\t-1\n",
        "outdated_templates/a": "1",
        "x/a": "3",
    }
    files = [
        make_file_row(f"lists/{name}", tokens) for name, tokens in id_lists.items()
    ]
    assert collect_sorted_rows(
        integrity.check_id_lists(
            spark, database(file_store=files, ir_filters=[{"id": 1}])
        )
    ) == [
        ("outdated_filters", "-1", None, 1, "bad"),
        ("outdated_filters", "01", 1, 1, "found"),
        ("outdated_filters", "1", 1, 2, "found"),
        ("outdated_filters", "2", 2, 1, "unknown"),
        ("outdated_templates", "1", 1, 1, "unknown"),
    ]


def test_profile_counts_nulls_and_code_points(spark, database):
    source = database(
        account_account=records("id name", (1, "é😀"), (2, ""), (3, None))
    )
    column_stats = collect_sorted_rows(
        profile.profile_columns(spark, source, [ACCOUNTS]),
        "column_name",
        "null_count",
        "text_length",
    )
    assert column_stats == [
        ("code", 3, 0),
        ("id", 0, None),
        ("name", 1, 2),
        ("root_id", 3, None),
    ]


def test_ingests_directory_into_file_store(spark, database, tmp_path, target):
    contents = {
        "backup/é 100%.bin": b"\x00\xff",
        "local/a/empty": b"",
        ".hidden": b"1",
        "_dir/_a[*]": b"2",
    }
    for name, content in contents.items():
        (tmp_path / "my files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my files" / name).write_bytes(content)
    attachments.ingest_files(
        spark, database(), target, folder=str(tmp_path / "my files")
    )
    assert (
        collect_by_id(load_snapshot(spark, target)[FILES], "content", "path")
        == contents
    )


def test_repairs_dangling_references_in_external_ids_and_messages(
    spark, database, target
):
    models = ("ir.ui.view", "ir.rule", "ir.model.fields", "without.table")
    source = database(
        ir_model_data=make_model_data_rows(
            ("a.kept", "ir.ui.view", 1), *((f"a.{model}", model, 2) for model in models)
        ),
        ir_ui_view=[{"id": 1, "inherit_id": 9}],
        mail_message=[{"id": 1, "partner_id": 5}] * 2
        + [{"id": 2, "parent_id": 1}, {"id": 3, "parent_id": 4}],
    )
    findings_df = integrity.repair_dangling_references(spark, source, target)
    assert dict(findings_df.groupBy("action").count().collect()) == {
        "delete": 3,
        "clear": 2,
        "keep": 1,
    }
    db = load_snapshot(spark, target)
    assert collect_sorted_rows(db[MODEL_DATA], "name") == [
        ("kept",),
        ("without.table",),
    ]
    references = collect_sorted_rows(db[MESSAGES], "id", "partner_id", "parent_id")
    assert references == [
        (1, None, None),
        (1, None, None),
        (2, None, 1),
        (3, None, None),
    ]


def test_applies_ad_hoc_updates_deletes_and_patches(spark, database, target):
    source = database(
        res_partner=[
            {"id": 1, "name": " a ", "lang": "fr_FR"},
            {"id": 2, "name": "gone"},
            {"id": 3},
        ],
        ir_model_data=[
            {
                "id": 1,
                "module": "base",
                "name": "main",
                "model": "res.partner",
                "res_id": 1,
            }
        ],
    )
    edits.update_rows(
        spark, source, target, table=PARTNERS, values={"name": "trim(name)"}
    )
    assert collect_sorted_rows(
        edits.delete_rows(spark, target, target, table=PARTNERS, where="name <> 'a'"),
        "id",
    ) == [(2,)]
    patches = {
        "base.main": {"active": "false", "lang": None},
        "base.other": {"name": "never"},
    }
    edits.patch_named_records(
        spark, target, target, model="res.partner", patches=patches
    )
    db = load_snapshot(spark, target)
    assert collect_sorted_rows(db[PARTNERS], "id", "name", "lang", "active") == [
        (1, "a", None, False),
        (3, None, None, None),
    ]
    assert collect_sorted_rows(db.report(edits.UNKNOWN_RECORDS)) == [("base.other",)]
