"""Profiling statistics and checksums for reconciling two copies of a database."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablemend.errors import SnapshotError
from tablemend.functions.money import null_to_zero
from tablemend.operators.joins import union_with_labels, create_literal_df
from tablemend.operators.names import column_named
from tablemend.sources.snapshot import Source, load_snapshot

CHECKSUM_TYPE = "decimal(38,6)"

# Values of at least this many bytes are replaced by their SHA-256 hash before the shuffle.
LONG_VALUE_BYTES = 32


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, distinct id count, and minimum and maximum id of every table."""
    db = load_snapshot(spark, source)

    def select_ids(table: str) -> DataFrame:
        row_id = F.col("id") if "id" in db.schema(table).names else F.lit(None)
        return db[table].select(
            row_id.cast("bigint").alias("id"), F.lit(True).alias("counted")
        )

    # Add one uncounted placeholder row per table so that empty tables appear in the result.
    placeholders_df = create_literal_df(spark, "table_name", db.table_names)
    return (
        union_with_labels(
            "table_name", {table: select_ids(table) for table in db.table_names}
        )
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count_if("counted").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def _text_length(column: StructField) -> Column:
    length = (
        null_to_zero(F.sum(F.length(column_named(column.name))))
        if column.dataType == StringType()
        else F.lit(None)
    )
    return length.cast("bigint").alias("text_length")


def _checksum(column: StructField) -> Column:
    value = column_named(column.name)
    data_type = column.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        value = F.crc32(value.cast("binary"))
    elif isinstance(data_type, ArrayType):
        value = F.array_size(value)
    elif not isinstance(data_type, (IntegralType, DecimalType)):
        return F.lit(None).cast(CHECKSUM_TYPE).alias("checksum")
    total = F.try_sum(
        value if isinstance(data_type, DecimalType) else value.cast("decimal(20,0)")
    )
    return (
        F.when(F.count(value) > 0, total)
        .otherwise(0)
        .try_cast(CHECKSUM_TYPE)
        .alias("checksum")
    )


def _compute_column_stats(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] | None,
    metric_fn: Callable[[StructField], Column],
) -> DataFrame:
    """Return (table_name, column_name, row_count, null_count) and a metric for every column, in one pass per table."""
    db = load_snapshot(spark, source)
    if not db.table_names:
        raise SnapshotError(f"{db.folder} has no table")

    def build_stats(column: StructField) -> Column:
        row_count = F.count("*").alias("row_count")
        null_count = F.count_if(column_named(column.name).isNull())
        return F.struct(
            F.lit(column.name).alias("column_name"),
            row_count,
            null_count.alias("null_count"),
            metric_fn(column),
        )

    def profile_table(df: DataFrame) -> DataFrame:
        return df.agg(F.array(*map(build_stats, df.schema)).alias("columns")).select(
            F.inline("columns")
        )

    return union_with_labels(
        "table_name",
        {table: profile_table(db.stored(table)) for table in tables or db.table_names},
    )


def profile_columns(
    spark: SparkSession, source: Source, tables: Sequence[str] | None = None
) -> DataFrame:
    """Count the nulls per column and the characters per string column in ``tables`` (all tables by default)."""
    return _compute_column_stats(spark, source, tables, _text_length)


def checksum_columns(
    spark: SparkSession, source: Source, tables: Sequence[str] | None = None
) -> DataFrame:
    """Compute a checksum that other tools can reproduce for every column in ``tables`` (all tables by default).

    The checksum sums integer and decimal values, the CRC-32 of string and binary values, or array lengths. It is 0
    if there are no non-null values, and null for other types or if the sum exceeds 32 digits.
    """
    return _compute_column_stats(spark, source, tables, _checksum)


def _to_value_fingerprints(column: StructField) -> Column:
    """Return an array of short binary fingerprints: one for the row's value, or one per map value, ignoring keys."""

    def fingerprint(value: Column, is_nested: bool) -> Column:
        encoded = (F.to_json(value) if is_nested else value.cast("string")).cast(
            "binary"
        )
        return F.when(
            F.length(encoded) >= LONG_VALUE_BYTES, F.unhex(F.sha2(encoded, 256))
        ).otherwise(encoded)

    value = column_named(column.name)
    data_type = column.dataType
    nested_types = (ArrayType, MapType, StructType)
    if isinstance(data_type, MapType):
        return F.transform(
            F.map_values(value),
            lambda x: fingerprint(x, isinstance(data_type.valueType, nested_types)),
        )
    return F.array(fingerprint(value, isinstance(data_type, nested_types)))


def count_distinct_values(
    spark: SparkSession, source: Source, tables: Sequence[str] | None = None
) -> DataFrame:
    """Compute non-null and exact distinct counts for every column. Language maps are counted by their translations.

    All columns of all tables share one shuffle, with equal values combined map-side.
    """
    db = load_snapshot(spark, source)

    def unpivot_values(df: DataFrame) -> DataFrame:
        cells = (
            F.struct(
                F.lit(c.name).alias("column_name"),
                _to_value_fingerprints(c).alias("values"),
            )
            for c in df.schema
        )
        exploded_df = df.select(F.inline(F.array(*cells))).select(
            "column_name", F.posexplode_outer("values")
        )
        # Add one uncounted placeholder row per column so that empty tables appear in the result.
        placeholders_df = create_literal_df(spark, "column_name", df.columns)
        values_df = exploded_df.select(
            "column_name",
            F.col("col").alias("value"),
            (null_to_zero("pos") == 0).alias("begins_row"),
        )
        return values_df.unionByName(placeholders_df, allowMissingColumns=True)

    group_cols = ["table_name", "column_name"]
    unpivoted_df = union_with_labels(
        "table_name",
        {table: unpivot_values(db.stored(table)) for table in tables or db.table_names},
    )
    counts = F.count_if("begins_row").alias("rows"), F.count("value").alias(
        "occurrences"
    )
    value_counts_df = unpivoted_df.groupBy(*group_cols, "value").agg(*counts)
    totals_df = value_counts_df.groupBy(group_cols).agg(
        F.sum("rows"), F.sum("occurrences"), F.count("value")
    )
    return totals_df.toDF(*group_cols, "row_count", "value_count", "distinct_count")
