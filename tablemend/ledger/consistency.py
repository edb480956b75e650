"""Audit the ledger for stale derived values and duplicate lines caused by raw updates and interrupted imports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.money import (
    MAX_SCALE,
    TOTAL_TYPE,
    null_to_zero,
    round_to_scale,
)
from tablemend.ledger.balance import entry_precision
from tablemend.operators.joins import union_with_labels, lookup
from tablemend.sources.schemas import (
    ACCOUNTS,
    COMPANIES,
    MOVES,
    MOVE_LINES,
    declared_schema,
)
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Source, open_read_only


def audit_stored_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the derived values stored on lines that do not match their source columns.

    The application keeps a line's balance, account root and journal in sync with its debit and credit, its account
    and its entry; a raw update does not. Comparisons with a null on either side are not reported.
    """
    db = open_read_only(spark, source)

    def find_mismatches(lines: DataFrame, column: str, expected: Column) -> DataFrame:
        values = F.col(column).cast("string").alias("stored"), expected.cast(
            "string"
        ).alias("expected")
        return lines.filter(F.col(column) != expected).select("id", "move_id", *values)

    def find_parent_mismatches(
        column: str, foreign_key: str, parent_table: str, parent_column: str
    ) -> DataFrame:
        parents = db[parent_table].select("id", F.col(parent_column).alias("origin"))
        return find_mismatches(
            lookup(db[MOVE_LINES], parents, {foreign_key: "id"}, "inner"),
            column,
            F.col("origin"),
        )

    mismatches = {
        "balance": find_mismatches(
            db[MOVE_LINES], "balance", F.col("debit") - F.col("credit")
        ),
        "account_root_id": find_parent_mismatches(
            "account_root_id", "account_id", ACCOUNTS, "root_id"
        ),
        "journal_id": find_parent_mismatches(
            "journal_id", "move_id", MOVES, "journal_id"
        ),
    }
    return union_with_labels("column_name", mismatches)


def audit_repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate lines within an entry, such as those from a repeated import, ignoring id and write time.

    Returns one row per duplicate group with its lowest id and the balance added by the extra copies.
    ``explains_imbalance`` is true if the entry is unbalanced at its currency's precision but would balance with all
    its groups deduplicated. This distinguishes true duplicates from two identical purchases. Totals are not rounded
    if the currency is unknown.
    """
    db = open_read_only(spark, source)
    lines = db[MOVE_LINES].filter(F.col("move_id").isNotNull())
    dedup_columns = [
        column
        for column in declared_schema(MOVE_LINES).names
        if column not in ("id", "write_date")
    ]
    groups = lines.groupBy(dedup_columns).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    excess = (
        (null_to_zero("balance") * (F.col("copies") - 1))
        .cast(TOTAL_TYPE)
        .alias("excess")
    )
    duplicates = materialize(
        groups.filter(F.col("copies") > 1).select(
            "move_id", "first_id", "copies", excess
        )
    )

    by_entry = (
        lines.select("move_id", "balance")
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy("move_id")
    )
    totals = by_entry.agg(
        null_to_zero(F.sum("balance")).alias("total"),
        F.sum("excess").cast(TOTAL_TYPE).alias("repeated"),
    )
    totals = totals.dropna().join(
        entry_precision(db[MOVES], db[COMPANIES]), "move_id", "left"
    )

    def is_balanced(total: Column) -> Column:
        return (
            round_to_scale(total, F.coalesce("decimal_places", F.lit(MAX_SCALE))) == 0
        )

    explains_imbalance = ~is_balanced(F.col("total")) & is_balanced(
        F.col("total") - F.col("repeated")
    )
    return lookup(
        duplicates,
        totals.select("move_id", explains_imbalance.alias("explains_imbalance")),
        "move_id",
        "inner",
    )
