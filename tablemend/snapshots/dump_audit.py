"""Validate that a text dump can be restored, and identify the tables that would fail.

Every record is parsed once, as in a restore, but no table is written. Only unique keys and hashes are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import SnapshotError
from tablemend.functions.predicates import any_of
from tablemend.operators.checks import require_no_rows
from tablemend.operators.compare import digest, row_hash
from tablemend.operators.joins import union_with_labels, create_literal_df
from tablemend.operators.names import column_named
from tablemend.sources import folders
from tablemend.sources.scratch import materialize
from tablemend.sources.text_dump import (
    DumpedTable,
    to_json_types,
    read_dump_manifest,
    read_text_dump,
)

STATUS_VALID = "sound"
COUNT_COLUMNS = ("readable_rows", "unreadable_records", "broken_key_rows")


def _sum_where(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def _compute_table_metrics(records_df: DataFrame, table: DumpedTable) -> DataFrame:
    """Return one row with a table's ``COUNT_COLUMNS`` and the ``digest`` of its readable records."""
    *data_fields, corrupt_record_field = records_df.schema
    key_cols = list(map(column_named, table.key.columns))
    has_unique_key = table.key.unique and bool(key_cols)
    key_stats_df = records_df.groupBy(
        column_named(corrupt_record_field.name).isNull().alias("readable"),
        any_of(key_col.isNull() for key_col in key_cols).alias("unset"),
        *([F.struct(*key_cols).alias("key")] if has_unique_key else []),
    ).agg(F.count("*").alias("rows"), digest(row_hash(data_fields)).alias("digest"))

    is_readable = F.col("readable")
    violates_key = F.col("unset") | (F.lit(has_unique_key) & (F.col("rows") > 1))
    counts = (
        _sum_where("rows", condition)
        for condition in (is_readable, ~is_readable, is_readable & violates_key)
    )
    return key_stats_df.agg(
        *counts, _sum_where("digest", is_readable).cast("string")
    ).toDF(*COUNT_COLUMNS, "digest")


def _audit_table(spark: SparkSession, folder: str, table: DumpedTable) -> DataFrame:
    expected_rows = F.lit(table.rows).cast("bigint").alias("listed_rows")
    if not folders.exists(spark, f"{folder}/{table.location}"):
        zero_counts = (F.lit(0).cast("bigint").alias(name) for name in COUNT_COLUMNS)
        return create_literal_df(spark, "status", ["absent"]).select(
            "status", expected_rows, *zero_counts
        )
    status = (
        F.when(F.col("readable_rows") != table.rows, "other_rows")
        .when(F.col("digest") != table.digest, "other_values")
        .when(F.col("broken_key_rows") > 0, "broken_key")
        .otherwise(STATUS_VALID)
    )
    records_df = to_json_types(read_text_dump(spark, folder, table))
    return _compute_table_metrics(records_df, table).select(
        status.alias("status"), expected_rows, *COUNT_COLUMNS
    )


def verify_dump(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Validate a text dump against its manifest without restoring it. Returns one row per table and report.

    The ``status`` is the first match among ``absent``, ``other_rows``, ``other_values`` and ``broken_key``, otherwise
    ``sound``. A dump can be restored if every status is ``sound``; malformed records that a restore would quarantine
    are only counted. Null keys and duplicate unique keys are key violations. With ``strict``, any status other than
    ``sound`` raises an error.
    """
    manifest = read_dump_manifest(spark, source)
    if not manifest:
        raise SnapshotError(
            f"{source} lists no tables: the dump is unfinished, or another program has made it"
        )
    audits_by_table = {
        table.label: _audit_table(spark, source, table) for table in manifest
    }
    audit_df = materialize(union_with_labels("table_name", audits_by_table))
    if strict:
        require_no_rows(
            audit_df.filter(F.col("status") != STATUS_VALID),
            "tables of the dump cannot be restored",
        )
    return audit_df
