"""All-pairs comparison within buckets, with bounded task size regardless of bucket skew."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.llm.batches import (
    bounded_ranges,
    concatenated_ranges,
    map_groups,
    sizes_to_offsets,
)
from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize

PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class TileBatch:
    """Consecutive complete tiles. Row i is compared with the rows from ``first_partner[i]`` to the end of its tile."""

    rows: pa.RecordBatch
    bounds: np.ndarray
    first_partner: np.ndarray

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left and right row indices of the pairs to compare, in batches of bounded size."""
        pair_counts = (
            np.repeat(self.bounds[1:], np.diff(self.bounds)) - self.first_partner
        )
        for start, end in bounded_ranges(
            sizes_to_offsets(pair_counts), PAIR_BATCH_SIZE
        ):
            right_indices = concatenated_ranges(
                self.first_partner[start:end], pair_counts[start:end]
            )
            yield np.repeat(
                np.arange(start, end), pair_counts[start:end]
            ), right_indices


TileComparator = Callable[[TileBatch], Iterable[pa.RecordBatch]]


def _compare_tiles(
    compare: TileComparator, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterable[pa.RecordBatch]:
    low, high, block = (rows[column].to_numpy() for column in ("low", "high", "block"))
    tile_sizes = np.diff(bounds)
    high_block_starts = bounds[:-1] + np.add.reduceat(
        block == low, bounds[:-1], dtype=np.int64
    )
    cross_block_starts = np.where(
        block == low,
        np.repeat(high_block_starts, tile_sizes),
        np.repeat(bounds[1:], tile_sizes),
    )
    return compare(
        TileBatch(
            rows,
            bounds,
            np.where(low == high, np.arange(len(rows)) + 1, cross_block_starts),
        )
    )


def find_skewed_buckets(
    postings: DataFrame, block_size: int, settled: str | None = None
) -> DataFrame:
    """Materialize the buckets with more than ``block_size`` rows, along with their ``size`` and block counts.

    ``major`` is the bucket's most frequent value in the ``settled`` column. Rows with that value get ``major_blocks``
    dedicated blocks, and the remaining rows are split into ``blocks`` blocks.
    """
    if settled is None:
        bucket_sizes = postings.groupBy("bucket").agg(
            F.count("*"), F.lit(None).cast("bigint"), F.lit(0)
        )
    else:
        largest_group = F.max(F.when(F.isnotnull(settled), F.struct("count", settled)))
        groups = postings.groupBy("bucket", settled).count().groupBy("bucket")
        bucket_sizes = groups.agg(
            F.sum("count"),
            largest_group[settled],
            F.coalesce(largest_group["count"], F.lit(0)),
        )
    skewed_buckets = bucket_sizes.toDF("bucket", "size", "major", "major_size").filter(
        F.col("size") > block_size
    )
    row_counts = {
        "blocks": F.col("size") - F.col("major_size"),
        "major_blocks": F.col("major_size"),
    }
    block_counts = {
        name: F.ceil(count / block_size).cast("int")
        for name, count in row_counts.items()
    }
    return materialize(skewed_buckets.withColumns(block_counts).drop("major_size"))


def _run_tile_comparisons(
    salted: DataFrame, compare: TileComparator, output_schema: str
) -> DataFrame:
    tiles = salted.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    keys = ["bucket", "low", "high"]
    return map_groups(
        tiles.drop("partner"),
        keys,
        partial(_compare_tiles, compare),
        output_schema,
        order=["block"],
    )


def compare_within_blocks(
    postings: DataFrame,
    id_column: str,
    skewed_buckets: DataFrame,
    compare: TileComparator,
    output_schema: str,
) -> DataFrame:
    """Like ``compare_within_buckets``, but skip cross-block pairs in skewed buckets. Each row is shuffled once."""
    block = F.pmod(F.hash(id_column, "bucket"), F.coalesce("blocks", F.lit(1)))
    salted = lookup(postings, skewed_buckets, "bucket").select(
        *postings.columns, block.alias("block"), block.alias("partner")
    )
    return _run_tile_comparisons(salted, compare, output_schema)


def compare_within_buckets(
    postings: DataFrame,
    id_column: str,
    block_size: int,
    compare: TileComparator,
    output_schema: str,
    settled: str | None = None,
    skewed_buckets: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compare`` to every pair of rows in the same ``bucket`` exactly once, without shuffling the pairs.

    A bucket with more than ``block_size`` rows is split into blocks of about that size by hashing ``id_column``, which
    must be unique within a bucket. Each pair of blocks forms a tile, and tiles are distributed across all tasks.
    A smaller bucket is a single tile. Pass ``skewed_buckets`` to reuse the result of ``find_skewed_buckets``.

    Rows that share a non-null value in the ``settled`` column need no comparison. In a skewed bucket, the largest such
    group is compared only with the bucket's other rows, so its cost is linear rather than quadratic in its size.
    """
    skewed_buckets = (
        find_skewed_buckets(postings, block_size, settled)
        if skewed_buckets is None
        else skewed_buckets
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    num_major_blocks = F.coalesce("major_blocks", F.lit(0))
    is_major = F.col(settled) == F.col("major") if settled else F.lit(False)
    row_hash = F.hash(id_column, "bucket")
    block = F.when(is_major, num_blocks + F.pmod(row_hash, num_major_blocks)).otherwise(
        F.pmod(row_hash, num_blocks)
    )
    num_partners = F.when(is_major, num_blocks).otherwise(num_blocks + num_major_blocks)
    partner_block = F.explode(
        F.when(num_partners > 0, F.sequence(F.lit(0), num_partners - 1))
    ).alias("partner")
    salted = lookup(postings, skewed_buckets, "bucket").select(
        *postings.columns, block.alias("block"), partner_block
    )
    return _run_tile_comparisons(salted, compare, output_schema)
