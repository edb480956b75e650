"""Preview the effects of the ledger repair without modifying any data.

Each row holds a line's original and repaired values, so a single aggregation covers both before and after.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.money import TOTAL_TYPE, null_to_zero, round_to_scale
from tablemend.ledger.balance import entry_precision
from tablemend.ledger.repair import (
    RepairRules,
    is_repairable,
    ledger_corrections,
    legacy_entries,
    mark_emptied,
    rebalance,
    with_targets,
)
from tablemend.ledger.terms import LOCK_DATE
from tablemend.operators.joins import lookup
from tablemend.sources.schemas import COMPANIES, MOVES, MOVE_LINES
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Source, open_read_only


def _with_repaired_balances(lines: DataFrame, rules: RepairRules) -> DataFrame:
    """Add ``old_balance`` and ``kept``, and repair ``balance``. Lines marked for deletion have a zero balance."""
    lines_with_targets = with_targets(lines, rules).withColumn(
        "old_balance", F.col("balance")
    )
    return mark_emptied(rebalance(lines_with_targets)).withColumn(
        "kept", ~F.col("deleted")
    )


def compare_trial_balances(
    spark: SparkSession, source: Source, rules: RepairRules = RepairRules()
) -> DataFrame:
    """Compare line counts and balances of posted entries before and after the repair, per company and account."""
    db = open_read_only(spark, source)
    posted_entries = (
        db[MOVES]
        .filter(F.col("state") == "posted")
        .select(F.col("id").alias("move_id"), "company_id")
    )
    entries = posted_entries.join(
        legacy_entries(db[MOVE_LINES], db[MOVES], rules), "move_id", "left"
    )
    lines = _with_repaired_balances(
        lookup(db[MOVE_LINES], entries, "move_id", "inner"), rules
    )
    totals = lines.groupBy("company_id", "account_id").agg(
        F.count("*").alias("lines_before"),
        F.count_if("kept").alias("lines_after"),
        null_to_zero(F.sum("old_balance")).alias("balance_before"),
        null_to_zero(F.sum("balance")).alias("balance_after"),
    )
    return totals.withColumn(
        "difference",
        (F.col("balance_after") - F.col("balance_before")).cast(TOTAL_TYPE),
    )


def compare_balance_audits(
    spark: SparkSession, source: Source, rules: RepairRules = RepairRules()
) -> DataFrame:
    """List the entries that the repair balances (fixed), unbalances (broken) or leaves unbalanced (remains)."""
    db = open_read_only(spark, source)
    is_migrated = F.col("old_invoice_line_id").isNotNull()
    legacy = materialize(legacy_entries(db[MOVE_LINES], db[MOVES], rules))
    lines = lookup(db[MOVE_LINES], legacy, "move_id", where=is_repairable(rules))
    totals = (
        _with_repaired_balances(lines, rules)
        .groupBy("move_id")
        .agg(
            F.when(F.bool_or(is_migrated), F.sum("old_balance")).alias("before"),
            F.when(F.bool_or(is_migrated & F.col("kept")), F.sum("balance")).alias(
                "after"
            ),
        )
        .filter((F.col("before") != 0) | (F.col("after") != 0))
    )

    def compute_imbalance(version: str) -> Column:
        rounded = round_to_scale(F.col(version), F.col("decimal_places"))
        return F.nullif(rounded, F.lit(0)).alias(f"imbalance_{version}")

    before = F.col("imbalance_before")
    after = F.col("imbalance_after")
    outcome = (
        F.when(after.isNull(), "fixed")
        .when(before.isNull(), "broken")
        .otherwise("remains")
    )
    return (
        totals.join(entry_precision(db[MOVES], db[COMPANIES]), "move_id")
        .select("move_id", compute_imbalance("before"), compute_imbalance("after"))
        .filter(before.isNotNull() | after.isNotNull())
        .select("move_id", outcome.alias("outcome"), before, after)
    )


def audit_locked_changes(
    spark: SparkSession,
    source: Source,
    rules: RepairRules = RepairRules(),
    lock_date: date = LOCK_DATE,
) -> DataFrame:
    """Summarize how the repair would change posted entries in closed fiscal years, for auditor sign-off.

    The repair bypasses the application's lock date. For each company and fiscal year (labelled by the year in which
    it ends), returns the counts of affected ``entries`` and ``lines`` and the ``difference`` in their total balance.
    Each affected line counts as ``deleted`` or, if retained, as ``rebalanced``, ``dated`` or both.
    """
    db = open_read_only(spark, source)
    fiscal_year = F.year(F.add_months("date", 12 - lock_date.month)).alias(
        "fiscal_year"
    )
    locked_entries = db[MOVES].filter(
        (F.col("state") == "posted") & (F.col("date") <= lock_date)
    )
    entries = locked_entries.select(
        F.col("id").alias("move_id"), "company_id", fiscal_year
    )
    is_retained = ~F.col("deleted")
    return (
        lookup(
            ledger_corrections(db[MOVE_LINES], locked_entries, rules),
            entries,
            "move_id",
            "inner",
        )
        .groupBy("company_id", "fiscal_year")
        .agg(
            F.count_distinct("move_id").alias("entries"),
            F.count("*").alias("lines"),
            *(
                F.count_if(F.col(stage) & is_retained).alias(stage)
                for stage in ("rebalanced", "dated")
            ),
            F.count_if("deleted").alias("deleted"),
            F.sum(null_to_zero("balance") - null_to_zero("old_balance"))
            .cast(TOTAL_TYPE)
            .alias("difference"),
        )
    )
