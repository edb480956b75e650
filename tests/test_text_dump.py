"""Test that dumps are self-describing and that a restore matches the manifest exactly or commits nothing."""

import json
from pathlib import Path

import pytest

from tablemend.errors import DataError, SnapshotError
from tablemend.snapshots.dump_audit import verify_dump
from tablemend.snapshots.profile import checksum_columns
from tablemend.snapshots.restore import (
    DAMAGED_TABLES,
    UNREADABLE_RECORDS,
    dump_snapshot,
    restore_snapshot,
)
from tablemend.sources import folders
from tablemend.sources.schemas import PARTNERS, TableKey
from tablemend.sources.snapshot import load_latest_version, load_snapshot
from tablemend.sources.text_dump import (
    CONTENTS,
    RECEIPT,
    read_dump_manifest,
    write_text_dump,
)
from tablemend.sources.working_copy import write_snapshot
from tablemend.translations.edits import apply_language_edits
from tests.support import (
    collect_by_id,
    collect_comparable_rows,
    get_file_mtimes,
    collect_sorted_rows,
)

# Four values per column, covering data types that no declared table uses.
EDGE_CASE_VALUES = {
    "a.b": ["''", "' \"é😀\\n\\\\ '", "'null'", "chr(0)"],
    "bytes": ["X''", "X'00FF'", "NULL", "X''"],
    "number": ["double('NaN')", "double('-0.0')", "double('-inf')", "4.9E-324"],
    "single": ["float(0.1)", "float('inf')", "NULL", "float(3.4E38)"],
    "exact": ["1234567890123456789012345678.0123456789", "-0.0000000001", "0", "NULL"],
    "day": ["DATE '0001-01-01'", "DATE '1582-10-10'", "DATE '9999-12-31'", "NULL"],
    "moment": [
        "TIMESTAMP '2025-10-26 00:30:00.000001Z'",
        "TIMESTAMP '1969-12-31 23:59:59.999999Z'",
        "NULL",
        "NULL",
    ],
    "lists": [
        "array()",
        "array(NULL, array(), array(1Y, NULL))",
        "NULL",
        "array(NULL)",
    ],
    "texts": ["map()", "map('', '', 'a', NULL)", "NULL", "map('value', 'x')"],
    "by_number": ["map()", "map(1, map(X'00', 'a'), 2, NULL)", "NULL", "map(3, map())"],
    "record": [
        "named_struct('m', map(1, 2))",
        "named_struct('m', NULL)",
        "NULL",
        "named_struct('m', map())",
    ],
}


@pytest.fixture
def dump(spark, tmp_path) -> Path:
    """Write an uncompressed dump of two small tables and return its path."""
    tables = {
        "links": spark.range(3, numPartitions=1).selectExpr("id", "id * 2 AS other"),
        "empty": spark.range(0),
    }
    source = write_snapshot(spark, tables, str(tmp_path / "source"))
    dump_snapshot(spark, source, str(tmp_path / "dump"), compression="none")
    return tmp_path / "dump"


def make_modified_dump(dump_dir: Path, **texts: str | None) -> str:
    """Copy a dump, replacing the text of the given tables and omitting those set to None."""
    modified_dir = dump_dir.with_name("changed")
    modified_dir.mkdir()
    (modified_dir / CONTENTS).write_text((dump_dir / CONTENTS).read_text())
    for table_dir in dump_dir.glob("*.jsonl"):
        text = texts.get(
            table_dir.stem,
            "".join(part_file.read_text() for part_file in table_dir.glob("part-*")),
        )
        if text is not None:
            (modified_dir / table_dir.name).write_text(text)
    return str(modified_dir)


def test_all_types_round_trip_without_explicit_table_names_or_schemas(
    spark, tmp_path, target
):
    column_exprs = (
        f"array({', '.join(values)})[int(id % 4)] AS `{name}`"
        for name, values in EDGE_CASE_VALUES.items()
    )
    tables = {
        "odd": spark.range(9).selectExpr(*column_exprs),
        "no_rows": spark.range(0),
    }
    source = write_snapshot(spark, tables, str(tmp_path / "source"))
    expected_df = dump_snapshot(spark, source, str(tmp_path / "dump"))
    assert verify_dump(spark, str(tmp_path / "dump"), strict=True).count() == 2
    assert collect_sorted_rows(
        restore_snapshot(spark, str(tmp_path / "dump"), target)
    ) == collect_sorted_rows(expected_df)
    restored = load_snapshot(spark, target)
    assert restored.table_names == ["odd", "no_rows"]
    for table in tables:
        assert restored[table].schema == source[table].schema
        assert collect_comparable_rows(restored[table]) == collect_comparable_rows(
            source[table]
        )


def test_manifest_lists_schemas_and_row_counts(spark, dump):
    manifest_entries = [
        (table.name, table.schema.names, table.rows)
        for table in read_dump_manifest(spark, str(dump))
    ]
    assert manifest_entries == [("links", ["id", "other"], 3), ("empty", ["id"], 0)]
    with pytest.raises(SnapshotError, match="needs a new folder"):
        dump_snapshot(spark, str(dump.with_name("source")), str(dump))


# Synthetic JSON lines for the "links" table, which the tests below corrupt in various ways.
LINKS = [json.dumps({"id": row_id, "other": 2 * row_id}) for row_id in range(3)]


@pytest.mark.parametrize(
    ("texts", "error", "message"),
    [
        ({"empty": None}, SnapshotError, "lacks the tables empty"),
        (
            {"links": "\n".join(LINKS[:2])},
            DataError,
            "links has 2 readable rows instead of 3",
        ),
        (
            {"links": "\n".join(LINKS)[:-3]},
            DataError,
            "links has 2 readable rows instead of 3",
        ),
        ({"empty": '{"id": 1}'}, DataError, "empty has 1 readable rows instead of 0"),
        (
            {"links": "\n".join(LINKS).replace("4", "5")},
            DataError,
            "links has other values",
        ),
    ],
    ids=["absent table", "lost row", "cut-off row", "further row", "changed value"],
)
def test_restore_rejects_dump_that_does_not_match_manifest(
    spark, dump, target, texts, error, message
):
    with pytest.raises(error, match=message):
        restore_snapshot(spark, make_modified_dump(dump, **texts), target)
    assert load_latest_version(spark, target) is None


@pytest.mark.parametrize(
    ("text", "finding"),
    [
        ("\n".join(reversed(LINKS)), ("sound", 3, 3, 0, 0)),
        ("\n".join([*LINKS, '{"id": 9, "oth']), ("sound", 3, 3, 1, 0)),
        (None, ("absent", 3, 0, 0, 0)),
        ("\n".join(LINKS)[:-3], ("other_rows", 3, 2, 1, 0)),
        ("\n".join(LINKS).replace("4", "5"), ("other_values", 3, 3, 0, 0)),
    ],
    ids=["other order", "stray record", "absent table", "cut-off row", "changed value"],
)
def test_verify_dump_reports_status_per_table(spark, dump, text, finding):
    modified_dir = make_modified_dump(dump, links=text)
    assert collect_sorted_rows(verify_dump(spark, modified_dir)) == [
        ("empty", "sound", 0, 0, 0, 0),
        ("links", *finding),
    ]
    if finding[0] != "sound":
        with pytest.raises(DataError, match="cannot be restored"):
            verify_dump(spark, modified_dir, strict=True)


def test_salvage_restores_corrupt_dump_and_reports_data_loss(spark, dump, target):
    restore_snapshot(
        spark,
        make_modified_dump(dump, links="\n".join(LINKS)[:-3]),
        target,
        salvage=True,
    )
    db = load_snapshot(spark, target)
    assert (db["links"].count(), db.report(UNREADABLE_RECORDS).count()) == (2, 1)
    assert collect_sorted_rows(db.report(DAMAGED_TABLES)) == [
        ("links has 2 readable rows instead of 3",)
    ]


def test_extra_malformed_record_is_quarantined_when_no_rows_are_missing(
    spark, dump, target
):
    restore_snapshot(
        spark,
        make_modified_dump(dump, links="\n".join([*LINKS, '{"id": 9, "oth'])),
        target,
        ["links"],
    )
    db = load_snapshot(spark, target)
    assert db.table_names == ["links"] and db["links"].count() == 3
    assert collect_sorted_rows(db.report(UNREADABLE_RECORDS)) == [
        ("links", '{"id": 9, "oth')
    ]


def test_restore_rejects_interrupted_dump(spark, tmp_path, target, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    source = write_snapshot(spark, {"a": spark.range(1)}, str(tmp_path / "source"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_text", raise_interrupted)
        dump_snapshot(spark, source, str(tmp_path / "dump"))
    with pytest.raises(SnapshotError, match="no list of contents"):
        restore_snapshot(spark, str(tmp_path / "dump"), target)


def make_interrupted_dump(
    spark, monkeypatch, source, dump_dir: Path, interrupted_table: str
) -> str:
    """Create a dump that is interrupted just before the given table is marked complete."""
    create_text = folders.create_text

    def create_text_or_interrupt(spark, location, text):
        if location.endswith(f"/{interrupted_table}.jsonl/{RECEIPT}"):
            raise InterruptedError
        create_text(spark, location, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_text", create_text_or_interrupt)
        dump_snapshot(spark, source, str(dump_dir))
    return str(dump_dir)


def test_interrupted_dump_is_not_treated_as_external_when_tables_are_specified(
    spark, database, tmp_path, monkeypatch
):
    source = load_snapshot(spark, database()).restricted_to([PARTNERS])
    dump_dir = make_interrupted_dump(
        spark, monkeypatch, source, tmp_path / "dump", PARTNERS
    )
    with pytest.raises(SnapshotError, match="unfinished"):
        restore_snapshot(spark, dump_dir, str(tmp_path / "restored"), [PARTNERS])
    with pytest.raises(SnapshotError, match="unfinished"):
        verify_dump(spark, dump_dir)


def test_resumed_dump_writes_only_incomplete_and_changed_tables(
    spark, tmp_path, target, monkeypatch
):
    source_dir = str(tmp_path / "source")
    tables = dict.fromkeys(("kept", "changed", "stopped"), spark.range(3))
    dump_dir = make_interrupted_dump(
        spark,
        monkeypatch,
        write_snapshot(spark, tables, source_dir),
        tmp_path / "dump",
        "stopped",
    )
    original_mtimes = get_file_mtimes(dump_dir)
    source = write_snapshot(
        spark,
        tables | {"changed": spark.range(1, 4), "new": spark.range(1)},
        source_dir,
    )
    with pytest.raises(SnapshotError, match="resume it"):
        dump_snapshot(spark, source_dir, dump_dir)

    dump_snapshot(spark, source_dir, dump_dir, resume=True)
    attempts = {
        table.name: table.attempt for table in read_dump_manifest(spark, dump_dir)
    }
    assert attempts == {"kept": 1, "changed": 2, "stopped": 2, "new": 1}
    assert original_mtimes.items() <= get_file_mtimes(dump_dir).items()
    restore_snapshot(spark, dump_dir, target)
    assert all(
        collect_sorted_rows(load_snapshot(spark, target)[table])
        == collect_sorted_rows(source[table])
        for table in attempts
    )
    with pytest.raises(SnapshotError, match="needs a new folder"):
        dump_snapshot(spark, source_dir, dump_dir, resume=True)


@pytest.mark.parametrize(
    ("key", "holds"),
    [
        (TableKey(("a", "b")), True),
        (TableKey(("a",), False), True),
        (TableKey(("a",)), False),
        (TableKey(("a", "c"), False), False),
    ],
)
def test_restore_validates_key_constraint_declared_in_dump(
    spark, tmp_path, target, key, holds
):
    df = spark.sql("FROM VALUES (1, 1, 'x'), (1, 2, NULL) AS t(a, b, c)")
    source = write_snapshot(spark, {"own": df}, str(tmp_path / "source"))
    dump_snapshot(spark, source, str(tmp_path / "dump"), keys={"own": key})
    assert verify_dump(spark, str(tmp_path / "dump")).first().status == (
        "sound" if holds else "broken_key"
    )
    if holds:
        restore_snapshot(spark, str(tmp_path / "dump"), target)
    else:
        with pytest.raises(DataError, match="keys are null or come twice"):
            restore_snapshot(spark, str(tmp_path / "dump"), target)


def test_dump_rejects_invalid_utf8(spark, tmp_path):
    # Synthetic data: an invalid UTF-8 byte in a nested field, which JSON serialization would alter.
    df = spark.sql("SELECT array(named_struct('text', CAST(X'FF' AS STRING))) AS notes")
    source = write_snapshot(spark, {"own": df}, str(tmp_path / "source"))
    with pytest.raises(DataError, match="not UTF-8"):
        dump_snapshot(spark, source, str(tmp_path / "dump"))
    assert read_dump_manifest(spark, str(tmp_path / "dump")) is None


def test_checksum_depends_on_column_type(spark, target):
    values = (
        "9223372036854775807L, 1.5, 'é', X'00', array(1, NULL), true, CAST(NULL AS INT)"
    )
    df = spark.sql(
        f"FROM VALUES ({values}), ({values}) AS t(large, money, text, bytes, list, flag, unset)"
    )
    checksums = collect_by_id(
        checksum_columns(spark, write_snapshot(spark, {"own": df}, target)),
        "checksum",
        "column_name",
    )
    expected = {
        "large": 2**64 - 2,
        "money": 3,
        "text": 2 * 235179326,
        "bytes": 2 * 3523407757,
        "list": 4,
    }
    assert checksums == expected | {"flag": None, "unset": 0}


def test_dump_is_compressed_and_restores_alongside_uncompressed_file(
    spark, tmp_path, target
):
    df = spark.range(5000).selectExpr("id", "id % 7 AS journal_id")
    dump_dir = tmp_path / "dump"
    write_text_dump(
        write_snapshot(spark, {"own": df}, str(tmp_path / "source")), str(dump_dir)
    )
    uncompressed_size = sum(map(len, df.toJSON().collect()))
    assert (
        sum(part_file.stat().st_size for part_file in dump_dir.glob("own.jsonl/part-*"))
        < uncompressed_size / 5
    )
    # Synthetic data: a truncated record.
    (dump_dir / "own.jsonl" / "part-added.json").write_text('{"id": 9, "jou')
    restore_snapshot(spark, str(dump_dir), target)
    restored = load_snapshot(spark, target)
    assert collect_sorted_rows(restored["own"]) == collect_sorted_rows(df)
    assert collect_sorted_rows(restored.report(UNREADABLE_RECORDS)) == [
        ("own", '{"id": 9, "jou')
    ]


def test_large_partition_is_split_into_compressed_files_and_verified_as_one_table(
    spark, tmp_path
):
    source = write_snapshot(
        spark, {"own": spark.range(300_000, numPartitions=1)}, str(tmp_path / "source")
    )
    write_text_dump(source, str(tmp_path / "dump"), keys={"own": TableKey()})
    file_row_counts = collect_sorted_rows(
        spark.read.text(str(tmp_path / "dump" / "own.jsonl"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert all(
        name.endswith(".gz") and row_count < 150_000
        for name, row_count in file_row_counts
    )
    assert collect_sorted_rows(verify_dump(spark, str(tmp_path / "dump"))) == [
        ("own", "sound", 300_000, 300_000, 0, 0)
    ]
