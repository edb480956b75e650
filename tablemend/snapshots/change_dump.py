"""Write incremental dumps against a base version and apply them to a copy of that version.

Rows are grouped for comparison by a hash of their key, or of all columns if the table has no key. For each changed
group, the dump stores the hash and all current rows. Null and duplicate keys are therefore supported, and a hash
collision only causes both keys to be dumped together. These parts are stored as a regular text dump. A manifest
describes the full new version, including each table's row count and digest, so that a restore can verify its result.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablemend.errors import DataError, SnapshotError
from tablemend.functions.nested import json_type
from tablemend.operators.compare import differing_keys, digest, row_hash
from tablemend.operators.joins import drop_matching, keep_matching
from tablemend.operators.names import column_named, unique_column_name
from tablemend.session import parallel_map
from tablemend.snapshots.profile import profile_columns
from tablemend.snapshots.restore import compare_with_dump, restore_snapshot
from tablemend.sources import folders
from tablemend.sources.layouts import get_table_layout, write_with_layout
from tablemend.sources.schemas import TableKey
from tablemend.sources.scratch import materialize, new_scratch_path
from tablemend.sources.snapshot import Snapshot, Source, load_snapshot
from tablemend.sources.text_dump import (
    DumpedTable,
    from_json_types,
    list_tables_to_dump,
    write_tables,
)
from tablemend.sources.working_copy import WorkingCopy

CHANGES, PARTS = "_changes.json", "parts"
UNCHANGED = "unchanged"
PATCHED = "patched"
WHOLE = "whole"
DROPPED = "dropped"

GROUP = "group_hash"
# Number of group hash bits used as the range position for rows without an integer ID.
POSITION_BITS = 26


@dataclass(frozen=True)
class _TableChange:
    """The delta between a ``table`` and its base version, including ``removed`` and ``dumped`` row counts."""

    table: DumpedTable
    kind: str
    removed: int = 0
    dumped: int = 0
    rows: DataFrame | None = None
    groups: DataFrame | None = None

    def parts(self) -> list[tuple[DumpedTable, DataFrame]]:
        named_parts = zip(_get_part_names(self.table), (self.rows, self.groups))
        return [
            (DumpedTable(name, part.schema), part)
            for name, part in named_parts
            if part is not None
        ]

    def figures(self) -> Column:
        counts = {
            "row_count": self.table.rows,
            "rows_removed": self.removed,
            "rows_dumped": self.dumped,
        }
        count_columns = (
            F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
        )
        return F.struct(
            F.lit(self.table.label).alias("table_name"),
            F.lit(self.kind).alias("kind"),
            *count_columns,
        )


def _get_part_names(table: DumpedTable) -> tuple[str, str]:
    return f"rows/{table.label}", f"groups/{table.label}"


def _group_hash(table: DumpedTable) -> Column:
    json_schema = json_type(table.schema)
    return row_hash(
        json_schema[name] for name in table.key.columns or json_schema.names
    )


def _hashes(table: DumpedTable, db: Snapshot) -> DataFrame:
    """Materialize each row's position, group hash and row hash. IDs act as positions so nearby changes share a range."""
    key_field = table.schema[table.key.columns[0]] if table.key.columns else None
    has_integer_key = key_field is not None and isinstance(
        key_field.dataType, IntegralType
    )
    df = table.rows_in(db)
    group_hash = _group_hash(table)
    position = (
        F.coalesce(column_named(key_field.name), F.lit(0))
        if has_integer_key
        else F.shiftright(group_hash, 64 - POSITION_BITS)
    )
    return materialize(
        df.select(position, group_hash, row_hash(df.schema)).toDF(
            "place", GROUP, "hash"
        )
    )


def _paths(table: DumpedTable, db: Snapshot) -> tuple[str, ...]:
    return (db.report_dataset if table.is_report else db.dataset)(table.name).paths


def _build_patch(table: DumpedTable, before: Snapshot, after: Snapshot) -> _TableChange:
    df = table.rows_in(after)
    if _paths(table, before) == _paths(table, after):
        return _TableChange(table.measured(df), UNCHANGED)
    old_hashes = _hashes(table, before)
    new_hashes = _hashes(table, after)
    row_count, table_digest = new_hashes.agg(
        F.count("*"), digest(F.col("hash")).cast("string")
    ).first()
    table = replace(table, rows=row_count, digest=table_digest)
    changed_groups = materialize(
        differing_keys(old_hashes, new_hashes, ["place", GROUP])
    )
    removed_count, dumped_count = changed_groups.agg(
        F.sum("rows_before"), F.sum("rows_after")
    ).first()
    if removed_count is None:
        return _TableChange(table, UNCHANGED)
    hash_column = unique_column_name(GROUP, df)
    changed_rows = keep_matching(
        df.withColumn(hash_column, _group_hash(table)),
        changed_groups,
        {hash_column: GROUP},
        heavy=True,
    )
    return _TableChange(
        table,
        PATCHED,
        removed_count,
        dumped_count,
        changed_rows.drop(hash_column),
        changed_groups.select(GROUP),
    )


def _compute_table_change(
    old: DumpedTable | None, new: DumpedTable | None, before: Snapshot, after: Snapshot
) -> _TableChange:
    if old and new and old.schema == new.schema:
        return _build_patch(new, before, after)
    removed_count = old.rows_in(before).count() if old else 0
    if new is None:
        return _TableChange(replace(old, rows=0), DROPPED, removed_count)
    table = new.measured(df := new.rows_in(after))
    return _TableChange(table, WHOLE, removed_count, table.rows, df)


def dump_changes(
    spark: SparkSession,
    source: Source,
    target: str,
    *,
    earlier: Source,
    compression: str = "gzip",
    keys: Mapping[str, TableKey] | None = None,
) -> DataFrame:
    """Write an incremental text dump of the changes since the ``earlier`` snapshot to a new directory.

    Returns the change ``kind``, row count, and number of rows a restore deletes and inserts for each table and report;
    an updated row counts as both. A table is unchanged, patched, dropped, or dumped in full if it is new or its schema
    changed. ``keys`` defines keys for tables unknown to the library. Hashes are shuffled only for ID ranges that
    differ, and at most about 0.1% of the unchanged rows are shuffled.
    """
    before = load_snapshot(spark, earlier)
    after = load_snapshot(spark, source)
    for db in (before, after):
        folders.require_target_outside_source(spark, db.folder, target)
        if not db.table_names:
            raise SnapshotError(f"{db.folder} has no tables")
    if folders.list_names(spark, target):
        raise SnapshotError(f"a dump needs a new folder rather than {target}")

    old_tables = {table.label: table for table in list_tables_to_dump(before)}
    new_tables = {table.label: table for table in list_tables_to_dump(after, keys)}
    changes = parallel_map(
        spark,
        lambda label: _compute_table_change(
            old_tables.get(label), new_tables.get(label), before, after
        ),
        new_tables | old_tables,
    )
    write_tables(
        spark,
        f"{target}/{PARTS}",
        [part for change in changes for part in change.parts()],
        compression,
    )
    manifest = [
        {"kind": change.kind, "table": change.table.to_json()}
        for change in changes
        if change.kind != DROPPED
    ]
    folders.create_text(spark, f"{target}/{CHANGES}", json.dumps(manifest, indent=1))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*(change.figures() for change in changes)))
    )


def _read_changes(spark: SparkSession, folder: str) -> list[_TableChange]:
    if not folders.exists(spark, f"{folder}/{CHANGES}"):
        raise SnapshotError(
            f"{folder} has no list of changes: it is unfinished, or another kind of dump"
        )
    entries = json.loads(folders.read_text(spark, f"{folder}/{CHANGES}"))
    return [
        _TableChange(DumpedTable.from_json(entry["table"]), entry["kind"])
        for entry in entries
    ]


def _require_tables(base: Snapshot, changes: Sequence[_TableChange]) -> None:
    schemas = {table.label: table.schema for table in list_tables_to_dump(base)}
    required_tables = (change.table for change in changes if change.kind != WHOLE)
    if incompatible := [
        table.label
        for table in required_tables
        if schemas.get(table.label) != table.schema
    ]:
        raise SnapshotError(
            f"{base.folder} lacks {', '.join(incompatible)} with the columns that the changes were made for"
        )


def _apply_patch(table: DumpedTable, base: Snapshot, parts: Snapshot) -> DataFrame:
    base_rows, (dumped_rows, changed_groups) = table.rows_in(base), map(
        parts.stored, _get_part_names(table)
    )
    hash_column = unique_column_name(GROUP, base_rows)
    unchanged_rows = drop_matching(
        base_rows.withColumn(hash_column, _group_hash(table)),
        changed_groups,
        {hash_column: GROUP},
        heavy=True,
    )
    return unchanged_rows.drop(hash_column).union(dumped_rows)


def _apply_change(
    change: _TableChange, base: Snapshot, parts: Snapshot, db: WorkingCopy
) -> None:
    table = change.table
    if change.kind == UNCHANGED:
        if table.is_report:
            db.adopt(base, reports=[table.name])
        elif table.arrangement in ({}, get_table_layout(base, table.name)):
            db.adopt(base, [table.name])
        else:
            write_with_layout(
                db, table.name, base.stored(table.name), table.arrangement
            )
        return
    encoded_rows = (
        parts.stored(_get_part_names(table)[0])
        if change.kind == WHOLE
        else _apply_patch(table, base, parts)
    )
    df = from_json_types(encoded_rows, table.schema)
    if table.is_report:
        db.write_report(table.name, df)
    else:
        write_with_layout(db, table.name, df, table.arrangement)


def restore_changes(
    spark: SparkSession, source: Source, target: str | None = None, *, changes: str
) -> DataFrame:
    """Apply the incremental dump at ``changes`` to a copy of its base version and return a column profile.

    Only changed tables are written; the rest are reused by reference. The target is committed only if every table,
    changed or not, exactly matches the dumped version. This rejects corrupt dumps, diverged copies, and gaps in a
    sequence of dumps. The restore is idempotent.
    """
    base = load_snapshot(spark, source)
    table_changes = _read_changes(spark, changes)
    _require_tables(base, table_changes)
    target = target or new_scratch_path(spark, "restored")
    staging_path = new_scratch_path(spark, PARTS)
    for folder in (changes,) if base.version else (changes, base.folder):
        folders.require_target_outside_source(spark, folder, target)
    if any(change.kind != UNCHANGED for change in table_changes):
        restore_snapshot(spark, f"{changes}/{PARTS}", staging_path)
    parts = load_snapshot(spark, staging_path)

    with WorkingCopy(spark, target) as db:
        for change in table_changes:
            _apply_change(change, base, parts, db)
        if differences := compare_with_dump(
            db, [change.table for change in table_changes]
        ):
            raise DataError(
                f"{base.folder} is not the version that {changes} builds on: {'; '.join(differences)}"
            )
    return profile_columns(spark, db)
