"""Filter, aggregate and sort journal entries and lines to review a ledger before and after a migration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.predicates import (
    contains_any_ignore_case,
    is_true,
    matches_pattern,
)
from tablemend.ledger.terms import LOCK_DATE, is_customer_entry, is_product_line
from tablemend.operators.numbering import number_rows
from tablemend.sources.schemas import MOVES, MOVE_LINES
from tablemend.sources.snapshot import Source, open_read_only


def search_entries(
    spark: SparkSession,
    source: Source,
    lock_date: date = LOCK_DATE,
    journals_below: int = 4,
) -> DataFrame:
    """Select the journal entries that need a year-end review.

    Returns unsettled customer entries from the closed fiscal year, plus unposted entries after the lock date that
    either have no reference or belong to a main journal (``journal_id < journals_below``).
    """
    entry_date = F.col("date")
    is_unsettled = (
        is_customer_entry()
        & ~F.col("payment_state").isin("paid", "reversed")
        & (entry_date > F.add_months(F.lit(lock_date), -12))
        & (entry_date <= lock_date)
        & F.col("partner_id").isNotNull()
    )
    is_unposted = (
        (F.col("state") != "posted")
        & (entry_date > lock_date)
        & (F.col("ref").isNull() | (F.col("journal_id") < journals_below))
    )
    entries_df = open_read_only(spark, source)[MOVES]
    return entries_df.filter(is_unsettled | is_unposted).select(
        "id", "move_type", "state", "payment_state", "date", "ref"
    )


def search_line_labels(
    spark: SparkSession,
    source: Source,
    anchored: str = "Location % - mois 0_",
    unanchored: str = "[LOC] %mois",
    any_case: str = "old grouped",
    literal: str = "5%",
) -> DataFrame:
    """Return the lines whose label matches any of four predicates, with a boolean column for each predicate.

    The ``anchored`` pattern must match the whole label, while ``unanchored`` may match any part of it. ``any_case`` is
    a substring matched ignoring ASCII case. ``literal`` is an exact substring, without wildcards, for product lines.
    """
    label = F.col("name")
    predicates = {
        "anchored": matches_pattern(label, anchored),
        "unanchored": matches_pattern(label, unanchored, anchored=False),
        "any_case": contains_any_ignore_case(label, [any_case]),
        "literal": is_true(is_product_line() & label.contains(literal)),
    }
    return (
        open_read_only(spark, source)[MOVE_LINES]
        .withColumns(predicates)
        .filter(F.greatest(*predicates))
        .select("id", *predicates)
    )


def group_entries_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count entries and distinct journals per calendar month. Entries with a null date form their own group."""
    entries_by_month = open_read_only(spark, source)[MOVES].groupBy(
        F.trunc("date", "month").alias("month_start")
    )
    return entries_by_month.agg(
        F.add_months(F.trunc(F.min("date"), "month"), 1).alias("next_month"),
        F.count("*").alias("entries"),
        F.count_distinct("journal_id").alias("journals"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def sort_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each entry a row number, ordered by date (nulls last), reference (null treated as empty) and id."""
    entries_df = open_read_only(spark, source)[MOVES].select("id", "date", "ref")
    sort_keys = [F.col("date").asc_nulls_last(), F.coalesce("ref", F.lit("")), "id"]
    return number_rows(entries_df, sort_keys, "position").select(
        "id", "position", "date", "ref"
    )
