"""Skew handling for many-to-one joins: distribute each hot key across multiple tasks.

Adaptive query execution (AQE) does this automatically from the actual shuffle partition sizes, provided that the join
plan qualifies. If it is disabled for the session, hot keys are detected up front and salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.operators.names import unique_column_name

AQE_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)

# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 1,000.
MIN_HOT_KEY_FRACTION = 0.001


def hide_partitioning(key: str) -> Column:
    """Wrap a join key in an identity expression whose partitioning Spark does not track.

    AQE splits a skewed partition only if both join sides come directly from their own shuffle and no downstream
    operator relies on the join's output partitioning. Grouping either side or the result by the key breaks these
    conditions. A join on wrapped keys always meets them.
    """
    return F.greatest(key, key)


def skew_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join that splits the hot keys of ``fact_df`` across tasks."""
    conf = fact_df.sparkSession.conf
    if all(conf.get(name).lower() == "true" for name in AQE_SKEW_JOIN_SETTINGS):
        return fact_df.join(lookup_df, list(join_keys), how)
    return salted_join(
        fact_df,
        lookup_df,
        join_keys,
        how,
        int(conf.get("spark.sql.shuffle.partitions")),
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    num_salts: int,
) -> DataFrame:
    """Join by salting each hot key into ``num_salts`` buckets and replicating its ``lookup_df`` row to every bucket.

    A key is hot if it alone would fill half a partition. Hot keys are detected in one pass without a shuffle; false
    positives are harmless. All other keys are joined as usual. The salt is derived from a row's first column (usually
    its id) and its partition id so that, unlike a random salt, it is stable across task retries.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in join_keys))
    min_support = max(0.5 / num_salts, MIN_HOT_KEY_FRACTION)
    is_hot_key = key_hash.isin(
        fact_df.select(key_hash.alias("hash"))
        .freqItems(["hash"], min_support)
        .first()[0]
    )
    salt = F.pmod(
        F.hash(F.col(fact_df.columns[0]).cast("string"), F.spark_partition_id()),
        F.lit(num_salts),
    )
    salt_col = unique_column_name("salt", fact_df, lookup_df)
    salted_df = fact_df.withColumn(salt_col, F.when(is_hot_key, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)
