"""Gapless row numbering and id generation, without sorting a table or a large group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
ROW_OFFSET_MASK = (1 << 33) - 1

RUN_LENGTH = 1 << 18


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers according to a total order.

    Rows are range-partitioned, then sorted and numbered within each partition. Range bounds are sampled and could
    change if a lost task were recomputed, so the partitions are materialized first. Only one count per partition is
    collected to the driver.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=start,
        )
    )
    partition_offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        F.col("_range")
    ]
    return partitioned.withColumn(
        output_col, partition_offset + F.col("_place").bitwiseAND(ROW_OFFSET_MASK)
    ).drop("_range", "_place")


def number_rows_within_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1. Unlike a window function, this spreads a large group across tasks."""
    numbered = number_rows(rows, [*group, *order], output_col).withColumn(
        "_group", F.struct(*group)
    )
    group_starts = numbered.groupBy("_group").agg(F.min(output_col).alias("_first"))
    joined = lookup(numbered, group_starts, "_group")
    return joined.withColumn(output_col, F.col(output_col) - F.col("_first") + 1).drop(
        "_group", "_first"
    )


def with_exclusive_running_sum(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` within each non-null group, excluding the current row.

    Each group is summed in chunks of bounded size, so only its chunk totals are processed in a single task.
    """
    numbered = number_rows(rows, [group, *order], "_rank").withColumn(
        "_run", F.floor(F.col("_rank") / RUN_LENGTH)
    )
    chunk_totals = numbered.groupBy(group, "_run").agg(F.sum(value).alias("_sum"))
    sum_before_chunk = F.sum("_sum").over(
        Window.partitionBy(group).orderBy("_run")
    ) - F.col("_sum")
    sum_within_chunk = F.sum(value).over(
        Window.partitionBy(group, "_run").orderBy("_rank")
    ) - F.col(value)
    joined = numbered.join(
        chunk_totals.withColumn("_sum", sum_before_chunk), [group, "_run"]
    )
    return joined.withColumn(output_col, F.col("_sum") + sum_within_chunk).drop(
        "_rank", "_run", "_sum"
    )


def with_successor(rows: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add the next row's ``order`` columns as a struct, like ``lead`` over the whole table."""
    numbered = number_rows(rows, order, "_position")
    successors = numbered.select(
        (F.col("_position") - 1).alias("_position"), F.struct(*order).alias(output_col)
    )
    return numbered.join(successors, "_position", "left").drop("_position")


def get_next_id(table: DataFrame) -> int:
    """Return the maximum id plus 1, or 1 for an empty table."""
    max_id = table.agg(F.max("id")).first()[0]
    return 1 if max_id is None else max_id + 1


def insert_with_ids(
    table: DataFrame, new: DataFrame, order: Sequence[str], flag: str = "inserted"
) -> DataFrame:
    """Append records with new consecutive ids assigned by ``order``. Missing columns are filled with nulls."""
    numbered = number_rows(new, order, "id", get_next_id(table)).withColumn(
        flag, F.lit(True)
    )
    return table.withColumn(flag, F.lit(False)).unionByName(
        numbered, allowMissingColumns=True
    )


def number_with_children(
    parents: DataFrame,
    order: Sequence[str],
    children_col: str,
    first_parent_id: int = 1,
    first_child_id: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Split records with a nested array into parent and child rows, linked by new consecutive ids.

    Parents get an ``id``. Each non-null element of the ``children_col`` array becomes a row (id, parent_id, child).
    """
    numbered = number_rows(parents, order, "id", first_parent_id)
    exploded = numbered.select(
        F.col("id").alias("parent_id"),
        F.posexplode(children_col).alias("place", "child"),
    )
    child_rows = number_rows(
        exploded.filter(F.col("child").isNotNull()),
        ["parent_id", "place"],
        "id",
        first_child_id,
    )
    return numbered.drop(children_col), child_rows.select("id", "parent_id", "child")
