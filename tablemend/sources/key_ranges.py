"""Tables range-partitioned by key, so that a merge rewrites only the affected ranges.

Each range has a row limit, so a growing table gains more ranges and the rewrite cost of one change stays bounded.
"""

import json
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tablemend.operators.joins import union_tables, drop_matching
from tablemend.operators.mutate import delete_where
from tablemend.sources.snapshot import Dataset
from tablemend.sources.working_copy import (
    BUCKET_COLUMN,
    WorkingCopy,
    make_partitioned_writer,
)

ROWS_PER_RANGE = 1 << 20

# Each merge adds a file to a range. At this limit the range is re-sorted and compacted, just like an oversized range.
MAX_FILES = 16

RANGES = "ranges"


@dataclass(frozen=True)
class _KeyRange:
    """Metadata for one range: its folders, its minimum key (``first``) as JSON, and its row and file counts."""

    paths: tuple[str, ...]
    first: str
    rows: int
    files: int


class RangePartitionedTable:
    """A working copy table with a unique ``key`` made of non-null string and integer columns.

    A new table, or one that another job has overwritten, is treated as a single range that needs to be split.
    """

    def __init__(
        self,
        db: WorkingCopy,
        table: str,
        schema: StructType,
        key: Sequence[str],
        range_rows: int = ROWS_PER_RANGE,
    ):
        self._db = db
        self._table = table
        self._schema = schema
        self._key = list(key)
        self._range_rows = range_rows
        # Casting strings to binary preserves their sort order and lets any value round-trip through the JSON manifest.
        cols = (
            (
                F.col(name).cast("binary")
                if schema[name].dataType == StringType()
                else F.col(name)
            )
            for name in key
        )
        self._sort_key = F.struct(*(col.alias(name) for col, name in zip(cols, key)))
        self._ranges = self._stored_ranges()
        self._place = self._range_of_key()

    def merge(self, changes_df: DataFrame, deleted: Column) -> None:
        """Upsert one row per key, or delete the key if its row matches ``deleted``.

        ``changes_df`` is read several times, so it should be materialized. One count per range is collected to the
        driver. Existing rows are rewritten without a shuffle, unless their range has to be split or compacted.
        """
        change_counts = dict(changes_df.groupBy(self._place).count().collect())
        if not change_counts and self._table in self._db:
            return
        sizes = {
            i: self._ranges[i].rows + count
            for i, count in (change_counts or {0: 0}).items()
        }
        oversized = {
            i
            for i, size in sizes.items()
            if size > self._range_rows or self._ranges[i].files >= MAX_FILES
        }
        # Split ranges to half the row limit to leave room for growth. Each split gets its own bucket ID and folder.
        num_splits = max(
            1, math.ceil(2 * sum(sizes[i] for i in oversized) / self._range_rows)
        )
        bucket_id = self._place.cast("bigint") * num_splits
        dfs = []
        if within_limits := sizes.keys() - oversized:
            retained_df, upserts_df = self._merged(within_limits, changes_df, deleted)
            dfs += [
                retained_df.withColumn(BUCKET_COLUMN, bucket_id),
                upserts_df.withColumn(BUCKET_COLUMN, bucket_id).repartition(
                    BUCKET_COLUMN
                ),
            ]
        if oversized:
            df = union_tables(
                self._merged(oversized, changes_df, deleted)
            ).repartitionByRange(num_splits, *self._key)
            dfs.append(df.withColumn(BUCKET_COLUMN, bucket_id + F.spark_partition_id()))
        unchanged = {
            i * num_splits: key_range
            for i, key_range in enumerate(self._ranges)
            if i not in sizes
        }
        merged_df = union_tables(dfs).sortWithinPartitions(BUCKET_COLUMN, *self._key)
        self._db.write_arranged(
            self._table,
            merged_df,
            make_partitioned_writer(BUCKET_COLUMN),
            lambda written: self._described(unchanged, written),
        )

    def _stored_ranges(self) -> list[_KeyRange]:
        if self._table not in self._db:
            return [_KeyRange((), "null", 0, MAX_FILES)]
        paths = self._db.dataset(self._table).paths
        range_stats = self._db.layout(self._table).get(RANGES)
        if not range_stats:
            return [_KeyRange(paths, "null", self._db[self._table].count(), MAX_FILES)]
        return [_KeyRange((path,), *stats) for path, stats in zip(paths, range_stats)]

    def _range_of_key(self) -> Column:
        """Binary-search for the index of the last range whose lower bound is at most the row's key, defaulting to 0."""
        key_type = self._read(()).select(self._sort_key).schema[0].dataType
        lower_bounds = F.from_json(
            F.lit(f"[{','.join(r.first for r in self._ranges)}]"), ArrayType(key_type)
        )
        steps = [
            1 << power for power in reversed(range(len(self._ranges).bit_length()))
        ]

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(lower_bounds, index + step) <= self._sort_key, index + step
            ).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def _read(self, indices: Collection[int]) -> DataFrame:
        paths = (path for i in sorted(indices) for path in self._ranges[i].paths)
        return self._db.spark.read.schema(self._schema).parquet(*paths)

    def _merged(
        self, indices: Collection[int], changes_df: DataFrame, deleted: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unchanged existing rows and the rows to upsert for the given ranges."""
        retained_df = drop_matching(
            self._read(indices), changes_df, self._key, unique=True, heavy=True
        )
        mask = F.from_json(
            F.lit(json.dumps([i in indices for i in range(len(self._ranges))])),
            "array<boolean>",
        )
        return retained_df, delete_where(
            changes_df.filter(mask[self._place]), deleted
        ).select(self._schema.names)

    def _described(self, unchanged: dict[int, _KeyRange], written: Dataset) -> Dataset:
        """Build the dataset metadata from the unchanged and new ranges, ordered by bucket ID and therefore by key."""
        (folder,) = written.paths
        df = self._db.spark.read.schema(written.schema).parquet(folder)
        aggregates = (
            F.to_json(F.min(self._sort_key)),
            F.count("*"),
            F.size(F.collect_set("_metadata.file_name")),
        )
        new_ranges = {
            bucket_id: _KeyRange((f"{folder}/{BUCKET_COLUMN}={bucket_id}",), *stats)
            for bucket_id, *stats in df.groupBy(BUCKET_COLUMN)
            .agg(*aggregates)
            .collect()
        }
        ranges = [
            key_range for _, key_range in sorted((unchanged | new_ranges).items())
        ]
        layout = {
            RANGES: [
                [key_range.first, key_range.rows, key_range.files]
                for key_range in ranges
            ]
        }
        paths = tuple(path for key_range in ranges for path in key_range.paths)
        return Dataset(
            paths,
            self._schema,
            sum(key_range.rows for key_range in ranges),
            layout=layout,
        )
