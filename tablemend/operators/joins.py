"""Foreign key joins that tolerate data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import DataError
from tablemend.functions.predicates import all_not_null, is_true
from tablemend.operators.bloom import flag_possible_members
from tablemend.operators.names import unique_column_name
from tablemend.operators.skew import hide_partitioning, skew_join
from tablemend.sources.scratch import materialize

# One or more shared column names, or a mapping from left to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Normalize join keys to a mapping from left to right column names."""
    if isinstance(on, str):
        return {on: on}
    return dict(on) if isinstance(on, Mapping) else {key: key for key in on}


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the session's auto-broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        threshold >= 0
        and int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str = "left",
    where: Column | None = None,
    one_to_one: bool = False,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``other``, which must have one row per key. Null keys never match.

    Hot keys in ``rows`` are split across tasks, as described in ``operators.skew``. Broadcasting is never forced; Spark
    broadcasts ``other`` if it is small enough. Set ``one_to_one`` if the key is also unique in ``rows``: there is then
    no skew to handle, and a side that was just grouped by the key is not reshuffled.

    In a left join, ``where`` selects the rows that need the lookup. The rest get nulls and bypass the shuffle. This
    requires a second scan of ``rows`` unless ``other`` is broadcast.
    """
    if where is not None and how != "left":
        raise ValueError("only a left join can let rows pass")
    key_map = normalize_join_keys(on)
    temp_keys = [
        unique_column_name(f"key_{i}", rows, other) for i in range(len(key_map))
    ]

    def with_temp_keys(
        df: DataFrame, keys: Iterable[str], condition: Column | None = None
    ) -> DataFrame:
        values = (F.col(key) if one_to_one else hide_partitioning(key) for key in keys)
        masked = (
            value if condition is None else F.when(condition, value) for value in values
        )
        return df.withColumns(dict(zip(temp_keys, masked)))

    def join(df: DataFrame, condition: Column | None = None) -> DataFrame:
        left = with_temp_keys(df, key_map, condition)
        joined = (
            left.join(right, temp_keys, how)
            if one_to_one
            else skew_join(left, right, temp_keys, how)
        )
        return joined.drop(*temp_keys)

    right = with_temp_keys(
        other.filter(all_not_null(key_map.values())), key_map.values()
    ).drop(*key_map.values())
    if where is None or _will_be_broadcast(right):
        return join(
            rows.filter(all_not_null(key_map)) if how in ("inner", "semi") else rows,
            where,
        )
    enriched = join(rows.filter(where))
    passthrough = rows.filter(~is_true(where))
    added_fields = enriched.schema.fields[len(rows.columns) :]
    return enriched.union(
        passthrough.select(
            "*", *(F.lit(None).cast(field.dataType) for field in added_fields)
        )
    )


def flag_possible_matches(
    rows: DataFrame, other: DataFrame, on: JoinKeys, flag: str
) -> DataFrame:
    """Flag all rows whose key is in ``other``, plus a few false positives, using a Bloom filter to avoid a shuffle.

    Use the flag to prune wide rows before the exact join. See ``operators.bloom``; ``other`` should be materialized.
    """
    key_map = normalize_join_keys(on)
    common_schema = rows.select(*key_map).union(other.select(*key_map.values())).schema
    left_keys, right_keys = (
        [F.col(key).cast(field.dataType) for key, field in zip(keys, common_schema)]
        for keys in (key_map, key_map.values())
    )
    return flag_possible_members(rows, left_keys, other, right_keys, flag)


def sparse_lookup(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Run a ``lookup`` against a materialized table, shuffling only the rows that pass a Bloom filter.

    Intended for wide rows with a low match rate. Left and anti joins scan ``rows`` twice, unless ``other`` is small
    enough to broadcast directly.
    """
    if _will_be_broadcast(other):
        return lookup(rows, other, on, how, where)
    flag_col = unique_column_name("possible", rows, other)
    flagged = flag_possible_matches(rows, other, on, flag_col)
    is_candidate = F.col(flag_col)
    if how == "left":
        return lookup(
            flagged,
            other,
            on,
            where=is_candidate if where is None else is_candidate & where,
        ).drop(flag_col)
    joined = lookup(flagged.filter(is_candidate), other, on, how, where)
    return (
        joined.union(flagged.filter(~is_candidate)) if how == "anti" else joined
    ).drop(flag_col)


def _join_on_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: JoinKeys,
    how: str,
    heavy: bool,
    where: Column | None = None,
) -> DataFrame:
    if heavy and not _will_be_broadcast(keys):
        return sparse_lookup(rows, materialize(keys), on, how, where)
    return lookup(rows, keys, on, how, where)


def _select_distinct_keys(other: DataFrame, on: JoinKeys, unique: bool) -> DataFrame:
    keys = other.select(*normalize_join_keys(on).values())
    return keys if unique else keys.distinct()


def keep_matching(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    unique: bool = False,
    heavy: bool = False,
) -> DataFrame:
    """Return the rows whose key is in ``other`` (semi join). Works in either direction of a parent-child relationship.

    The keys of ``other`` are deduplicated before the shuffle unless declared ``unique``. Set ``heavy`` if the rows
    contain long texts or files and few of them match; see ``sparse_lookup``.
    """
    return _join_on_keys(
        rows, _select_distinct_keys(other, on, unique), on, "semi", heavy
    )


def drop_matching(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    unique: bool = False,
    heavy: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in ``other`` (anti join). Unmatched keys in ``other`` are ignored."""
    return _join_on_keys(
        rows, _select_distinct_keys(other, on, unique), on, "anti", heavy
    )


def flag_matching(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    flag: str,
    unique: bool = False,
    where: Column | None = None,
    heavy: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether the row satisfies ``where`` and its key is in ``other``."""
    keys = _select_distinct_keys(other, on, unique).withColumn(flag, F.lit(True))
    return _join_on_keys(rows, keys, on, "left", heavy, where).withColumn(
        flag, is_true(flag)
    )


def _select_one_per_key(
    rows: DataFrame, key: JoinKeys, order: Sequence[str], agg_fn
) -> DataFrame:
    key_cols = list(normalize_join_keys(key))
    value_cols = [column for column in rows.columns if column not in key_cols]
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_chosen")
    return rows.groupBy(*key_cols).agg(selected_row).select(*key_cols, "_chosen.*")


def first_per_key(
    rows: DataFrame, key: JoinKeys, order: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the first row per key by ``order``; nulls sort lowest. Rows are reduced map-side before the shuffle."""
    return _select_one_per_key(rows, key, order, F.min_by)


def last_per_key(
    rows: DataFrame, key: JoinKeys, order: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the last row per key by ``order``; nulls sort lowest."""
    return _select_one_per_key(rows, key, order, F.max_by)


def collect_single_row(rows: DataFrame, description: str) -> Row | None:
    """Collect a single row for use as job constants. Return None if empty; raise ``DataError`` on multiple rows."""
    collected = rows.take(2)
    if len(collected) > 1:
        raise DataError(f"{description} is ambiguous: several rows match")
    return collected[0] if collected else None


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, other: acc.unionByName(other), tables)


def union_with_labels(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_tables``, but prepend a column containing the label of each row's source table."""
    return union_tables(
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    )


def create_literal_df(spark: SparkSession, column: str, values: Iterable) -> DataFrame:
    """Create a DataFrame from a few literals. Unlike ``createDataFrame``, this needs no Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
