"""Test query plan properties that small tables do not expose: skew handling and predicate pushdown."""

import pytest
from pyspark.sql import functions as F
from tablemend.ledger.search import search_entries
from tablemend.operators.joins import lookup
from tablemend.operators.numbering import number_rows
from tablemend.session import session_settings
from tests.support import to_multiset, count_shuffled_rows

NUM_ROWS = 120_000

# Spark defaults, with size thresholds scaled down to match the test data.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where one key holds a third of the rows, with broadcast joins disabled."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        yield spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_splits_hot_key_when_right_side_is_grouped_by_join_key(skewed):
    max_ids_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    assert (
        max_partition_rows(skewed.join(max_ids_df, "key").filter("id <= last"))
        >= NUM_ROWS / 3
    )
    assert (
        max_partition_rows(lookup(skewed, max_ids_df, "key").filter("id <= last"))
        < NUM_ROWS / 10
    )


def test_lookup_splits_hot_key_when_result_is_grouped_by_join_key(skewed, capsys):
    max_ids_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    distances_df = (
        lookup(skewed, max_ids_df, "key")
        .groupBy("key")
        .agg(F.sum(F.col("last") - F.col("id")).alias("total"))
    )
    assert "skew=true" in get_executed_plan(distances_df.filter("total > 0"), capsys)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_salts_hot_and_null_keys_when_aqe_is_disabled(spark, skewed, how):
    left_df = skewed.withColumn(
        "key", F.when(F.col("id") % 3 != 1, F.col("key"))
    ).coalesce(2)
    right_df = spark.range(0, NUM_ROWS, 2).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("value")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = lookup(left_df, right_df, "key", how)
        unsalted_df = left_df.join(right_df, "key", how)
        assert max_partition_rows(salted_df) < NUM_ROWS / 8
        assert to_multiset(salted_df.collect()) == to_multiset(
            unsalted_df.select(salted_df.columns).collect()
        )


def test_number_rows_distributes_skewed_group_across_files(skewed):
    numbered_df = number_rows(skewed, ["key", "id"], "number")
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(F.input_file_name()).count().collect()
        )
        < NUM_ROWS / 10
    )


def test_one_to_one_lookup_reuses_aggregation_shuffle(skewed):
    max_ids_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    assert (
        count_shuffled_rows(
            lookup(skewed.select("id"), max_ids_df, {"id": "key"}), "last"
        )
        > 0
    )
    assert (
        count_shuffled_rows(
            lookup(skewed.select("id"), max_ids_df, {"id": "key"}, one_to_one=True),
            "last",
        )
        == 0
    )
