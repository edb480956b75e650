"""A blocked Bloom filter built from native Spark expressions, to rule out non-matching rows without a shuffle.

The filter is a table of blocks. Each key maps to one block and sets one bit in each of its 64-bit words, using a
separate hash per word. Probing a row therefore takes one broadcast lookup, regardless of the number of hashes.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.predicates import all_of, is_true
from tablemend.operators.names import unique_column_name

log = logging.getLogger(__name__)

# Maximum size of the filter's bit array in bytes. Spark needs about twice as much memory for the broadcast table.
MAX_BYTES_SETTING = "spark.tablemend.bloomFilter.maxBytes"
DEFAULT_MAX_BYTES = 256 << 20

# These values give a false positive rate of about 0.1%.
BITS_PER_KEY = 16
MAX_HASHES = 8

# With fewer bits per key, the false positive rate is too high to justify the broadcast.
MIN_BITS_PER_KEY = 2


@dataclass(frozen=True)
class FilterShape:
    """Bloom filter dimensions: the number of ``blocks`` and ``hashes``. Each block has one word per hash."""

    blocks: int
    hashes: int

    @classmethod
    def for_keys(cls, num_keys: int, max_bytes: int) -> "FilterShape | None":
        """Return the best shape for ``num_keys`` distinct keys within ``max_bytes``, or None if no useful one fits."""
        num_keys = max(num_keys, 1)
        num_words = min(
            math.ceil(num_keys * BITS_PER_KEY / 64 / MAX_HASHES) * MAX_HASHES,
            max_bytes // 8,
        )
        if 64 * num_words < MIN_BITS_PER_KEY * num_keys:
            return None
        num_hashes = min(
            round(64 * num_words / num_keys * math.log(2)), MAX_HASHES, num_words
        )
        return cls(num_words // num_hashes, num_hashes)

    @property
    def size_bytes(self) -> int:
        return 8 * self.blocks * self.hashes

    def block(self, key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(self.blocks))

    def bits(self, key_hash: Column) -> list[Column]:
        """Return the key's single-bit mask for each word in its block."""
        positions = (
            F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(63)
            for i in range(self.hashes)
        )
        return [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
            for position in positions
        ]


def flag_possible_members(
    df: DataFrame,
    key: Sequence[Column],
    members: DataFrame,
    member_key: Sequence[Column],
    flag: str,
) -> DataFrame:
    """Flag rows whose key may be in ``members``, with few false positives and no false negatives.

    Both keys must have the same types. ``members`` is scanned twice: once to estimate its cardinality and size the
    filter, and once to build it. If the ideal size exceeds the session's limit, a denser filter is used. If no useful
    filter fits, all rows are flagged.
    """
    hashes = members.select(F.xxhash64(*member_key).alias("hash"))
    member_hash = F.col("hash")
    num_keys = hashes.agg(F.approx_count_distinct(member_hash)).first()[0]
    shape = FilterShape.for_keys(
        num_keys,
        int(df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))),
    )
    if shape is None:
        log.warning(
            "%s is too low to filter by %d keys, so all rows are joined",
            MAX_BYTES_SETTING,
            num_keys,
        )
        return df.withColumn(flag, F.lit(True))

    block_col = unique_column_name("block", df)
    word_cols = [unique_column_name(f"word_{i}", df) for i in range(shape.hashes)]
    word_aggs = (
        F.bit_or(mask).alias(word_col)
        for word_col, mask in zip(word_cols, shape.bits(member_hash))
    )
    blocks = hashes.groupBy(shape.block(member_hash).alias(block_col)).agg(*word_aggs)
    hash_col = unique_column_name("hash", df)
    hashed = df.withColumn(hash_col, F.xxhash64(*key)).withColumn(
        block_col, shape.block(F.col(hash_col))
    )
    all_bits_set = all_of(
        F.col(word_col).bitwiseAND(mask) != 0
        for word_col, mask in zip(word_cols, shape.bits(F.col(hash_col)))
    )
    probed = hashed.join(F.broadcast(blocks), block_col, "left")
    return probed.withColumn(flag, is_true(all_bits_set)).drop(
        block_col, hash_col, *word_cols
    )
