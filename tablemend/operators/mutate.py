"""UPDATE, DELETE and MERGE as DataFrame transformations that return the full updated table.

A ``flag`` argument names an extra boolean column that marks the affected rows. It overwrites any existing column of
that name, so generate it with ``unique_column_name`` when the schema is unknown.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.predicates import all_not_null, is_true
from tablemend.operators.joins import (
    JoinKeys,
    drop_matching,
    flag_matching,
    normalize_join_keys,
    lookup,
    sparse_lookup,
)
from tablemend.operators.names import unique_column_name


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Any], flag: str = "updated"
) -> DataFrame:
    """Set columns to literals or expressions on the matching rows.

    As in SQL, the condition and all values are evaluated against the original row, and a null condition never matches.
    """
    schema = df.schema
    assignments = {
        column: F.when(
            F.col(flag), F.lit(value).cast(schema[column].dataType.simpleString())
        ).otherwise(F.col(column))
        for column, value in values.items()
    }
    return df.withColumn(flag, is_true(condition)).withColumns(assignments)


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: JoinKeys,
    flag: str = "updated",
    where: Column | None = None,
    heavy: bool = False,
) -> DataFrame:
    """Overwrite columns with the same-named columns of the matching ``source`` row, including nulls.

    ``source`` must have one row per key. Its remaining columns are added to the result. Set ``heavy`` if the target
    rows are wide and few of them match; ``source`` should then be materialized. See ``sparse_lookup``.
    """
    key_cols = list(normalize_join_keys(on).values())
    update_cols = [
        column
        for column in source.columns
        if column in target.columns and column not in key_cols
    ]
    temp_names = {
        column: unique_column_name(f"new_{column}", target, source)
        for column in update_cols
    }
    join_fn = sparse_lookup if heavy else lookup
    joined = join_fn(
        target,
        source.withColumnsRenamed(temp_names).withColumn(flag, F.lit(True)),
        on,
        where=where,
    )
    values = {column: F.col(temp_name) for column, temp_name in temp_names.items()}
    return update_where(joined, F.col(flag), values, flag).drop(*temp_names.values())


def backfill_nulls(
    target: DataFrame,
    column: str,
    source: DataFrame,
    on: JoinKeys,
    flag: str = "filled",
) -> DataFrame:
    """Fill nulls in ``column`` from the same column of the matching ``source`` row. Non-null values are unchanged."""
    needs_backfill = F.col(column).isNull() & all_not_null(normalize_join_keys(on))
    return update_from(
        target, source.filter(F.col(column).isNotNull()), on, flag, where=needs_backfill
    )


def with_patches(
    df: DataFrame,
    patches: DataFrame,
    key: str,
    fields: Sequence[str],
    patch_col: str = "patch",
) -> DataFrame:
    """Add ``patch_col``, a map of field to new value, built from one (``key``, field, value) row per record and field."""
    entries = F.collect_list(F.struct("field", "value"))
    patches_by_key = (
        patches.filter(F.col("field").isin(*fields))
        .groupBy(key)
        .agg(entries.alias(patch_col))
    )
    return lookup(df, patches_by_key, key).withColumn(
        patch_col, F.map_from_entries(F.coalesce(patch_col, F.array()))
    )


def patch_by_key(
    df: DataFrame, patches: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Apply partial updates by key. A null value clears the field; fields without a patch are unchanged."""
    patch_col = unique_column_name("patch", df)
    patch = F.col(patch_col)

    def apply_patch(field: str) -> Column:
        value = patch[field].cast(df.schema[field].dataType)
        return F.when(F.map_contains_key(patch, field), value).otherwise(F.col(field))

    values = {field: apply_patch(field) for field in fields}
    return (
        with_patches(df, patches, key, fields, patch_col)
        .withColumns(values)
        .drop(patch_col)
    )


def set_active(
    df: DataFrame, ids: DataFrame, active: bool, flag: str = "listed"
) -> DataFrame:
    """Archive or reactivate the rows whose ``id`` is in ``ids``. Duplicate and unknown ids are tolerated."""
    return update_where(
        flag_matching(df, ids, "id", flag), F.col(flag), {"active": active}, flag
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the matching rows. As in SQL, rows where the condition is null are kept."""
    return df.filter(~is_true(condition))


def insert_if_absent(
    target: DataFrame, source: DataFrame, key: JoinKeys, flag: str = "inserted"
) -> DataFrame:
    """Insert the ``source`` rows whose key is not in ``target``.

    ``source`` must have one row per key. On a junction table, this is a set union.
    """
    inserts = drop_matching(source, target, key).withColumn(flag, F.lit(True))
    return target.withColumn(flag, F.lit(False)).unionByName(
        inserts, allowMissingColumns=True
    )


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert rows by a key that is unique on both sides. Adds an ``action`` column: inserted, replaced or kept."""
    values = F.struct(*(column for column in target.columns if column not in key))
    joined = target.select(*key, values.alias("_old")).join(
        source.select(*key, values.alias("_new")), list(key), "full"
    )
    action = (
        F.when(F.col("_new").isNull(), "kept")
        .when(F.col("_old").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = joined.select(
        *key, F.coalesce("_new", "_old").alias("_row"), action.alias("action")
    )
    return merged.select(*key, "_row.*", "action")
