"""Generic jobs for applying one-off data fixes in a migration without custom code.

Conditions and values are Spark SQL expressions. In a migration step, bind them with ``functools.partial``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.mutate import patch_by_key, update_where
from tablemend.operators.names import unique_column_name
from tablemend.registry.external_ids import find_external_ids
from tablemend.sources.schemas import MODEL_DATA, model_to_table
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import editing

UNKNOWN_RECORDS = "unknown_records_to_patch"
PATCH_SCHEMA = "id bigint, field string, value string"


def update_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table: str,
    values: Mapping[str, str],
    where: str = "true",
) -> DataFrame:
    """Update a table's matching rows, evaluating expressions against the original values. Returns the updated rows."""
    with editing(spark, source, target) as db:
        assignments = {column: F.expr(value) for column, value in values.items()}
        flag_col = unique_column_name("updated", db.schema(table))
        df = update_where(db.stored(table), F.expr(where), assignments, flag_col)
        db.update(table, df, updated=F.col(flag_col))
    return df.filter(flag_col).drop(flag_col)


def delete_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table: str,
    where: str,
) -> DataFrame:
    """Delete a table's matching rows, keeping those where the condition is null. Returns the deleted rows."""
    with editing(spark, source, target) as db:
        flag_col = unique_column_name("deleted", db.schema(table))
        df = db.stored(table).withColumn(flag_col, F.expr(where))
        db.update(table, df, deleted=F.col(flag_col))
    return df.filter(flag_col).drop(flag_col)


def patch_named_records(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    model: str,
    patches: Mapping[str, Mapping[str, str | None]],
    strict: bool = False,
) -> DataFrame:
    """Set or clear individual fields of records identified by external id. Returns the patched records.

    Values are given as strings and cast to the column's type. If two external ids refer to the same record, the later
    one takes precedence. An external id not found for the model is reported, or fails the job in strict mode.
    """
    table = model_to_table(model)
    with editing(spark, source, target) as db:
        ids = find_external_ids(
            db[MODEL_DATA].filter(F.col("model") == model), list(patches)
        )
        db.warn_about(
            UNKNOWN_RECORDS,
            [name for name in patches if ids.get(name) is None],
            "unknown records",
            strict,
        )
        values = {
            (ids[name], field): value
            for name in ids
            for field, value in patches[name].items()
        }
        patch_rows = [(*key, value) for key, value in values.items()]
        fields = sorted({field for _, field in values})
        patched_df = patch_by_key(
            db.stored(table),
            spark.createDataFrame(patch_rows, PATCH_SCHEMA),
            "id",
            fields,
        )
        is_patched = F.col("id").isin(list(ids.values()))
        db.update(table, patched_df, patched=is_patched)
    return db.stored(table).filter(is_patched)
