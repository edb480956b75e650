"""Profile a large ledger with approximate distinct counts and quantiles, and sample it for migration dry runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.money import AMOUNT_TYPE, null_to_zero
from tablemend.operators.joins import keep_matching, lookup
from tablemend.sources.schemas import ASSET_LINES, MOVES, MOVE_LINES
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Source, open_read_only
from tablemend.sources.working_copy import editing

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# Amounts below this have at most 15 digits, so the sketch's round trip through a double loses no precision.
MAX_EXACT_DOUBLE_AMOUNT = 10**9


def approx_ledger_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines and estimate the distinct entries, partners, accounts and labels, per journal and overall.

    The lines are scanned once: the overall estimates come from merging the per-journal sketches.
    """
    # Hash labels first because the sketch would skip empty strings.
    label_hash = F.when(F.col("name").isNotNull(), F.xxhash64("name"))
    metrics = {
        "entries": "move_id",
        "partners": "partner_id",
        "accounts": "account_id",
        "labels": label_hash,
    }
    sketches = (
        F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in metrics.items()
    )
    lines = open_read_only(spark, source)[MOVE_LINES]
    journal_stats = lines.groupBy("journal_id").agg(
        F.count("*").alias("line_count"), *sketches
    )
    overall_stats = journal_stats.agg(
        null_to_zero(F.sum("line_count")).alias("line_count"),
        *(F.hll_union_agg(name).alias(name) for name in metrics)
    )
    combined_stats = journal_stats.withColumn("scope", F.lit("journal")).unionByName(
        overall_stats.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in metrics)
    return combined_stats.select("scope", "journal_id", "line_count", *estimates)


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of the non-zero line amounts for each company and entry type.

    Every estimate is an amount present in the data. The sketch uses doubles, so the rare amounts that exceed double
    precision are recovered in a second scan; Parquet statistics let that scan skip almost every file.
    """
    db = open_read_only(spark, source)
    entry_groups = db[MOVES].select(
        "id", F.struct("company_id", "move_type").alias("group")
    )
    balance = F.col("balance")

    def select_amounts(condition: Column) -> DataFrame:
        lines = (
            db[MOVE_LINES]
            .filter(condition)
            .select("move_id", F.abs(balance).alias("amount"))
        )
        return lookup(lines, entry_groups, {"move_id": "id"}, "inner").withColumn(
            "rough", F.col("amount").cast("double")
        )

    estimates = materialize(
        select_amounts(balance != 0)
        .groupBy("group")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(
                "rough", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("amount").alias("max_amount"),
        )
    )
    double_quantiles = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    large_amounts = select_amounts(
        (balance >= MAX_EXACT_DOUBLE_AMOUNT) | (balance <= -MAX_EXACT_DOUBLE_AMOUNT)
    )
    exact_amounts = (
        lookup(large_amounts, estimates, "group", "inner")
        .groupBy("group")
        .agg(
            *(
                F.min(F.when(F.col("rough") == value, F.col("amount"))).alias(name)
                for name, value in double_quantiles.items()
            )
        )
    )
    quantiles = (
        F.coalesce(name, value.cast(AMOUNT_TYPE)).alias(name)
        for name, value in double_quantiles.items()
    )
    return estimates.join(exact_amounts, "group", "left").select(
        "group.*", "line_count", *quantiles, "max_amount"
    )


def is_sampled(entry_id: Column, fraction: float, seed: int) -> Column:
    """Check sample membership by hashing only the seed and entry id, so each table can be filtered independently."""
    uniform = F.xxhash64(F.lit(seed), entry_id) / 2.0**64 + 0.5
    return uniform < fraction


def sample_rehearsal_ledger(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Reduce the ledger to a deterministic sample of whole entries. Returns each entry with its line counts.

    Lines are sampled by entry id during the scan, so only the sample is shuffled.
    """
    with editing(spark, source, target) as db:
        entries = db[MOVES].filter(is_sampled(F.col("id"), fraction, seed))
        db.update(MOVES, entries)
        for table in (MOVE_LINES, ASSET_LINES):
            sampled_lines = db[table].filter(
                is_sampled(F.col("move_id"), fraction, seed)
            )
            db.update(
                table,
                keep_matching(sampled_lines, entries, {"move_id": "id"}, unique=True),
            )
    summary = db[MOVES].select(F.col("id").alias("move_id"), "move_type")
    for table, column in (
        (MOVE_LINES, "line_count"),
        (ASSET_LINES, "asset_line_count"),
    ):
        counts = db[table].groupBy("move_id").agg(F.count("*").alias(column))
        summary = summary.join(counts, "move_id", "left").fillna(0, column)
    return summary
