"""Dump a database as text, and restore a text dump into a new, typed working copy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import DataError, SnapshotError
from tablemend.functions.predicates import any_of
from tablemend.operators.checks import require_no_rows
from tablemend.operators.joins import union_with_labels
from tablemend.operators.names import column_named
from tablemend.snapshots.profile import profile_columns
from tablemend.sources import folders
from tablemend.sources.layouts import write_with_layout
from tablemend.sources.schemas import (
    TABLE_SCHEMAS,
    TABLE_KEYS,
    TableKey,
    declared_schema,
)
from tablemend.sources.scratch import new_scratch_path
from tablemend.sources.snapshot import Snapshot, Source, load_snapshot
from tablemend.sources.text_dump import (
    DumpedTable,
    fingerprint,
    is_dump_incomplete,
    read_dump_manifest,
    read_text_dump,
    write_text_dump,
)
from tablemend.sources.working_copy import WorkingCopy

UNREADABLE_RECORDS = "unreadable_records"
DAMAGED_TABLES = "damaged_tables"


def dump_snapshot(
    spark: SparkSession,
    source: Source,
    target: str,
    tables: Sequence[str] | None = None,
    compression: str = "gzip",
    keys: Mapping[str, TableKey] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Dump all tables, files and reports as text to a new folder, with a manifest of schemas and row counts.

    If ``tables`` is given, only those are dumped. Built-in tables have predefined keys; ``keys`` declares the keys of
    other tables, to be validated on restore. With ``resume``, an interrupted dump writes only the tables that are
    incomplete or have changed since. Returns the column profile that a restore of the dump must match.
    """
    db = load_snapshot(spark, source)
    folders.require_target_outside_source(spark, db.folder, target)
    db = db.restricted_to(tables, reports=()) if tables else db
    write_text_dump(db, target, compression, keys, resume)
    return profile_columns(spark, db)


def find_key_violations(db: Snapshot, keys: Mapping[str, TableKey]) -> DataFrame:
    """Return (table_name, key, unset, count) for keys that contain a null or violate a unique constraint."""
    key_dfs = {}
    for table, key in keys.items():
        key_cols = list(map(column_named, key.columns))
        value = F.array(*(c.cast("string") for c in key_cols))
        has_null = any_of(c.isNull() for c in key_cols)
        key_dfs[table] = (
            db.stored(table)
            .filter(has_null | F.lit(key.unique))
            .select(value, has_null)
            .toDF("key", "unset")
        )
    key_counts_df = (
        union_with_labels("table_name", key_dfs)
        .groupBy("table_name", "key", "unset")
        .count()
    )
    return key_counts_df.filter(F.col("unset") | (F.col("count") > 1))


def _resolve_tables_to_restore(
    spark: SparkSession, folder: str, tables: Sequence[str] | None
) -> list[DumpedTable]:
    """Return the requested tables (default: all in the manifest). Raise an error if any is missing from the dump."""
    manifest = read_dump_manifest(spark, folder)
    if manifest is None and is_dump_incomplete(spark, folder):
        raise SnapshotError(f"{folder} has no list of contents: the dump is unfinished")
    if manifest is None and not tables:
        raise SnapshotError(
            f"{folder} has no list of contents, so its tables must be named"
        )
    if manifest is None:
        manifest = [
            DumpedTable(name, declared_schema(name), TABLE_KEYS[name])
            for name in TABLE_SCHEMAS
        ]
    selected = [table for table in manifest if not tables or table.label in tables]
    missing = set(tables or ()) - {table.label for table in selected}
    missing |= {
        table.label
        for table in selected
        if not folders.exists(spark, f"{folder}/{table.location}")
    }
    if missing:
        raise SnapshotError(
            f"the dump in {folder} lacks the tables {', '.join(sorted(missing))}"
        )
    return selected


def _load_tables(
    db: WorkingCopy, folder: str, tables: Sequence[DumpedTable]
) -> dict[str, DataFrame]:
    """Write the valid records and return the ``raw_text`` of malformed records for each table that has any."""
    parsed_dfs = {
        table.label: read_text_dump(db.spark, folder, table) for table in tables
    }
    for table in tables:
        df, write = parsed_dfs[table.label], (
            db.write_report if table.is_report else db.write
        )
        write(
            table.name,
            df,
            columns=list(map(column_named, table.schema.names)),
            deleted=df[-1].isNotNull(),
        )
    corrupt_tables = sorted(
        write["name"] for write in db.finish_writes() if write["deleted"]
    )
    # Use explode: a filter would be pushed down below the parser, causing each line to be parsed several times.
    raw_texts = {
        label: F.explode(F.array_compact(F.array(parsed_dfs[label][-1])))
        for label in corrupt_tables
    }
    return {
        label: parsed_dfs[label].select(text.alias("raw_text"))
        for label, text in raw_texts.items()
    }


def compare_with_dump(db: Snapshot, tables: Sequence[DumpedTable]) -> list[str]:
    """Return a message for each restored table whose row count or checksum differs from the dump manifest."""
    expected = {table.label: table for table in tables if table.rows is not None}
    restored_dfs = {label: table.rows_in(db) for label, table in expected.items()}
    fingerprint_dfs = {
        label: df.agg(*fingerprint(df)) for label, df in restored_dfs.items()
    }
    mismatches = []
    for label, row_count, digest in (
        union_with_labels("label", fingerprint_dfs).collect() if fingerprint_dfs else ()
    ):
        if row_count != expected[label].rows:
            mismatches.append(
                f"{label} has {row_count} readable rows instead of {expected[label].rows}"
            )
        elif digest != expected[label].digest:
            mismatches.append(f"{label} has other values")
    return mismatches


def restore_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tables: Sequence[str] | None = None,
    salvage: bool = False,
) -> DataFrame:
    """Restore everything in a text dump's manifest, overwriting the target, and return the column profile.

    If ``tables`` is given, only those are loaded. A dump created by another tool has no manifest, so ``tables`` is
    required and the declared schemas are used. Malformed records are quarantined. The target is left unchanged if a
    table is missing, has a row count or checksum mismatch, or violates its key constraint. With ``salvage``, row count
    and checksum mismatches only produce warnings. Sorting and clustering are reapplied after loading.
    """
    selected = _resolve_tables_to_restore(spark, source, tables)
    target = target or new_scratch_path(spark, "restored")
    folders.require_target_outside_source(spark, source, target)

    with WorkingCopy(spark, target) as db:
        malformed_dfs = _load_tables(db, source, selected)
        for table in selected:
            if table.arrangement:
                write_with_layout(
                    db, table.name, db.stored(table.name), table.arrangement
                )
        mismatches = compare_with_dump(db, selected)
        if malformed_dfs:
            db.warn(
                UNREADABLE_RECORDS,
                union_with_labels("table_name", malformed_dfs),
                "unreadable records",
            )
            # Flush now: the warning includes the quarantine path, which is most useful if the restore fails.
            db.finish_writes()
        if mismatches and not salvage:
            raise DataError(f"the dump in {source} is damaged: {'; '.join(mismatches)}")
        if mismatches:
            db.warn_about(
                DAMAGED_TABLES, mismatches, "tables that differ from what was dumped"
            )
        if keys := {table.name: table.key for table in selected if table.key.columns}:
            require_no_rows(
                find_key_violations(db, keys), "keys are null or come twice"
            )
    return profile_columns(spark, db)
