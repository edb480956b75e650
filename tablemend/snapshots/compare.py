"""Compare two snapshots of a database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablemend.functions.nested import normalize_collections
from tablemend.operators.compare import (
    RANGE_WIDTH,
    change_counts,
    diff_rows,
    differing_ranges,
    digest,
    possibly_differing,
    row_hash,
    widespread_change_counts,
    with_values_hashed,
)
from tablemend.operators.joins import union_with_labels, lookup
from tablemend.operators.names import column_named
from tablemend.partners.channels import memberships
from tablemend.session import parallel_map
from tablemend.snapshots.integrity import repair_dangling_references
from tablemend.sources.schemas import (
    TABLE_KEYS,
    MOVE_LINES,
    MEMBERSHIPS,
    NO_KEY,
    PARTNERS,
    TABLES_WITH_DUPLICATES,
    TEMPLATES,
)
from tablemend.sources.scratch import new_scratch_path
from tablemend.sources.snapshot import Snapshot, Source, load_snapshot
from tablemend.sources.working_copy import WorkingCopy, editing
from tablemend.translations.fields import BODY, NAME, get_language_map

LANGUAGE_MAPS = ((TEMPLATES, NAME), (TEMPLATES, BODY))


def report_differences(
    db: WorkingCopy, report_name: str, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Report the ids that differ between two stored versions of a table. Returns row counts by change type."""
    group_cols = ["change", "changed_columns"]
    ranges = differing_ranges(with_values_hashed(old_df), with_values_hashed(new_df))
    db.write_report(
        report_name,
        diff_rows(ranges.old, ranges.new)
        .filter(F.col("change") != "unchanged")
        .select("id", *group_cols),
    )
    diff_df = db.report(report_name)
    unchanged_count = F.lit(ranges.rows_before) - F.count_if(
        F.col("change") != "inserted"
    )
    unchanged_df = diff_df.agg(F.lit("unchanged"), F.lit(""), unchanged_count)
    return (
        diff_df.groupBy(group_cols)
        .agg(F.count("*").alias("row_count"))
        .union(unchanged_df)
        .filter("row_count > 0")
    )


def diff_snapshots(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    earlier: str,
    table: str = MOVE_LINES,
) -> DataFrame:
    """Compare a table by id with its version in the folder ``earlier``, counting rows by their changed columns."""
    with editing(spark, source, target) as db:
        return report_differences(
            db,
            f"{table}_differences",
            load_snapshot(spark, earlier)[table],
            db.stored(table),
        )


def _has_same_files(before: Snapshot, after: Snapshot, table: str) -> bool:
    old_paths, new_paths = (
        db.dataset(table).paths if table in db else None for db in (before, after)
    )
    return old_paths == new_paths


def _count_table_changes(
    before: Snapshot, after: Snapshot, table: str, range_width: int
) -> DataFrame:
    if _has_same_files(before, after, table):
        counts_df = after.stored(table).agg(
            F.count("*"), F.count("*"), F.lit(0), F.lit(0), F.lit(0)
        )
        return counts_df.toDF(
            "rows_before", "rows_after", "inserted", "deleted", "changed"
        )
    empty_df = (after if table in after else before).stored(table).limit(0)
    old_df, new_df = (
        db.stored(table) if table in db else empty_df for db in (before, after)
    )
    common_fields = [field for field in old_df.schema if field.name in new_df.columns]
    key = TABLE_KEYS.get(table, NO_KEY)
    if key.columns and set(key.columns) <= {field.name for field in common_fields}:
        return change_counts(old_df, new_df, key.columns, range_width, key.unique)
    content_hash = F.hex(row_hash(common_fields)).alias("content")
    return change_counts(
        old_df.select(content_hash),
        new_df.select(content_hash),
        ["content"],
        unique=False,
    )


def count_changes(
    spark: SparkSession,
    source: Source,
    *,
    earlier: Source,
    range_width: int = RANGE_WIDTH,
) -> DataFrame:
    """Count the inserted, deleted and changed rows of every table since its version in the folder ``earlier``.

    A table backed by the same files in both versions is only counted. For other tables, ranges of ``range_width`` ids
    with equal digests skip the join. In a table without a key, a changed row counts as one delete and one insert.
    """
    before = load_snapshot(spark, earlier)
    after = load_snapshot(spark, source)
    tables = list(dict.fromkeys([*before.table_names, *after.table_names]))
    count_dfs = parallel_map(
        spark,
        lambda table: _count_table_changes(before, after, table, range_width),
        tables,
    )
    return union_with_labels("table_name", dict(zip(tables, count_dfs)))


def preview_reference_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run ``repair_dangling_references`` on a scratch copy and count the deleted and changed rows per table."""
    db = load_snapshot(spark, source)
    scratch_path = new_scratch_path(spark, "trial")
    before = db.restricted_to(db.database_tables)
    with WorkingCopy(spark, scratch_path, before) as working_copy:
        repair_dangling_references(spark, working_copy)
    return count_changes(spark, scratch_path, earlier=before)


def summarize_changes(
    before: Snapshot, after: Snapshot, tables: Sequence[str]
) -> DataFrame:
    """Compute the same counts as ``count_changes`` for tables with a unique id and widespread changes."""
    counts_by_table = {
        table: widespread_change_counts(before[table], after[table]) for table in tables
    }
    return union_with_labels("table_name", counts_by_table)


def _canonicalize_values(db: Snapshot, table: str, df: DataFrame) -> DataFrame:
    """Return one row per id, normalizing lists and language maps before hashing values for comparison."""
    if table == PARTNERS:
        channels_df = (
            memberships(db)
            .groupBy("partner_id")
            .agg(digest(F.xxhash64("channel_id")).alias("channel_ids"))
        )
        df = lookup(
            df.drop("channel_ids"), channels_df, {"id": "partner_id"}, one_to_one=True
        )

    def normalize_column(field: StructField) -> Column:
        if (table, field.name) in LANGUAGE_MAPS:
            return F.sort_array(F.map_entries(get_language_map(df, field.name)))
        return normalize_collections(column_named(field.name), field.dataType)

    hashed_df = with_values_hashed(
        df.select(*map(normalize_column, df.schema)).toDF(*df.columns)
    )
    return (
        hashed_df.dropDuplicates(["id"])
        if table in TABLES_WITH_DUPLICATES
        else hashed_df
    )


def changed_records(
    before: Snapshot, after: Snapshot, tables: Sequence[str]
) -> DataFrame:
    """Return (table_name, id, change, changed_columns) for every record in ``tables`` that changed semantically.

    Language maps are compared by their translations, and lists at any depth as sets of their non-null elements. A
    partner's ``channel_ids`` are its memberships, wherever they are stored. Tables with unchanged files are not read.
    In other tables, only rows whose stored values differ are compared column by column. Partners are compared in
    full, since memberships can change without the partner row changing.
    """

    def diff_table(table: str) -> DataFrame:
        input_tables = (table, MEMBERSHIPS) if table == PARTNERS else (table,)
        is_unchanged = all(
            _has_same_files(before, after, input_table) for input_table in input_tables
        )
        old_df = before.stored(table)
        new_df = after.stored(table)
        if not is_unchanged and table != PARTNERS:
            old_df, new_df = possibly_differing(
                old_df, new_df, unique=table not in TABLES_WITH_DUPLICATES
            )
        old_df = _canonicalize_values(before, table, old_df)
        new_df = _canonicalize_values(after, table, new_df)
        diff_df = diff_rows(old_df, new_df).select("id", "change", "changed_columns")
        return (
            diff_df.limit(0)
            if is_unchanged
            else diff_df.filter(F.col("change") != "unchanged")
        )

    return union_with_labels(
        "table_name", dict(zip(tables, parallel_map(before.spark, diff_table, tables)))
    )
