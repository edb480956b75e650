"""Parse, audit, assign and void document numbers, which are legally required to be gapless."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.money import null_to_zero
from tablemend.functions.predicates import all_not_null
from tablemend.functions.sequences import (
    DocumentNumber,
    split_document_number,
    zero_padded,
)
from tablemend.functions.text import build_label
from tablemend.ledger.terms import UNNUMBERED
from tablemend.operators.joins import last_per_key, lookup
from tablemend.operators.mutate import update_from, update_where
from tablemend.operators.numbering import number_rows_within_group, with_successor
from tablemend.sources.schemas import MOVES
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Source, open_read_only
from tablemend.sources.working_copy import editing

NEW_NUMBERS = "new_document_numbers"
UNNUMBERED_ENTRIES = "unnumbered_entries"

SERIES_KEYS = ["journal_id", "prefix"]
ENTRY_TYPE_KEYS = ["journal_id", "move_type"]

# Matches a prefix that ends in a year, or in a year and a month. The capture groups are the text before the year,
# the text after the year, the month and the text after the month.
PERIODIC_PREFIX_PATTERN = (
    r"(?s)\A(.*?)(?:19|20)[0-9]{2}([^0-9]*)(?:(0[1-9]|1[0-2])([^0-9]*))?\z"
)


def split_document_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Split each entry's name into prefix, number and suffix, and build the next name in the series."""
    parts = split_document_number(F.col("name"))
    return open_read_only(spark, source)[MOVES].select(
        "id",
        parts.prefix.alias("prefix"),
        parts.number.alias("number"),
        parts.suffix.alias("suffix"),
        parts.name_for(parts.number + 1).alias("next_name"),
    )


def count_used_numbers(entries: DataFrame) -> DataFrame:
    """Return (journal_id, prefix, number, count) for each number used in a series."""
    parts = split_document_number(F.col("name"))
    numbers = entries.select("journal_id", parts.prefix, parts.number).toDF(
        *SERIES_KEYS, "number"
    )
    counts = numbers.groupBy(*SERIES_KEYS, "number").agg(
        F.count_if(all_not_null(["journal_id", "number"])).alias("count")
    )
    return counts.filter(F.col("count") > 0)


def find_number_gaps(entries: DataFrame) -> DataFrame:
    """Find missing ranges (kind ``gap``) and duplicate numbers (kind ``repeat``) for each journal and prefix.

    The next number comes from a global sort across all series, so a skewed series is spread over many tasks.
    """
    used_numbers = with_successor(
        count_used_numbers(entries), [*SERIES_KEYS, "number"], "next"
    )

    number = F.col("number")
    next_number = F.col("next.number")
    same_series = (F.col("next.journal_id") == F.col("journal_id")) & (
        F.col("next.prefix") == F.col("prefix")
    )

    def build_finding(*values: Column | str | int) -> Column:
        field_names = ("first_number", "last_number", "kind", "entries")
        return F.struct(
            *(F.lit(value).alias(name) for name, value in zip(field_names, values))
        )

    gap = F.when(
        same_series & (next_number > number + 1),
        build_finding(number + 1, next_number - 1, "gap", 0),
    )
    duplicate = F.when(
        F.col("count") > 1, build_finding(number, number, "repeat", F.col("count"))
    )
    return used_numbers.select(
        "journal_id", "prefix", F.inline(F.array_compact(F.array(gap, duplicate)))
    )


def audit_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the missing ranges and duplicate numbers in every document number series."""
    return find_number_gaps(open_read_only(spark, source)[MOVES])


def infer_numbering_styles(entries: DataFrame) -> DataFrame:
    """Return the most common numbering ``style`` per (journal_id, move_type), breaking ties by most recent use.

    A style holds the counter ``width`` and the text around the period in the prefix: ``head``, ``after_year``
    (null if the series never resets) and ``after_month`` (null unless it resets monthly).
    """
    parts = split_document_number(F.col("name"))
    parsed = entries.select(
        *ENTRY_TYPE_KEYS,
        "date",
        parts.prefix.alias("prefix"),
        parts.width.alias("width")
    )
    is_periodic = F.col("prefix").rlike(PERIODIC_PREFIX_PATTERN)
    head, after_year, month, after_month = (
        F.regexp_extract("prefix", PERIODIC_PREFIX_PATTERN, group)
        for group in range(1, 5)
    )
    style = F.struct(
        F.when(is_periodic, head).otherwise(F.col("prefix")).alias("head"),
        F.when(is_periodic, after_year).alias("after_year"),
        F.when(month != "", after_month).alias("after_month"),
        "width",
    )
    style_counts = parsed.groupBy(*ENTRY_TYPE_KEYS, style.alias("style")).agg(
        F.count("prefix").alias("uses"), F.max("date").alias("last")
    )
    return last_per_key(
        style_counts.filter(F.col("uses") > 0),
        ENTRY_TYPE_KEYS,
        ["uses", "last", "style"],
    ).select(*ENTRY_TYPE_KEYS, "style")


def _build_prefix(style: Column, entry_date: Column) -> Column:
    year = F.concat(zero_padded(F.year(entry_date), 4), style["after_year"])
    return F.concat_ws(
        "",
        style["head"],
        year,
        F.concat(zero_padded(F.month(entry_date), 2), style["after_month"]),
    )


def number_posted_entries(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Assign numbers to unnumbered posted entries, continuing the series in use for their journal and type.

    Prefix, period and width come from ``infer_numbering_styles``. Numbering continues from the highest number in the
    entry's period, ordered by date and id. Entries with no date, or whose journal has no numbered entry of the same
    type, are left unchanged and reported. Returns the new numbers.
    """
    needs_number = (F.col("state") == "posted") & (
        F.coalesce("name", F.lit(UNNUMBERED)) == UNNUMBERED
    )
    with editing(spark, source, target) as db:
        entries = db[MOVES]
        candidates = lookup(
            entries.filter(needs_number).select("id", "date", *ENTRY_TYPE_KEYS),
            infer_numbering_styles(entries),
            ENTRY_TYPE_KEYS,
        )
        candidates, is_eligible = materialize(candidates), all_not_null(
            ["style", "date"]
        )
        db.warn(
            UNNUMBERED_ENTRIES,
            candidates.filter(~is_eligible).drop("style"),
            "posted entries without a date or a series",
        )

        eligible_entries = candidates.filter(is_eligible).withColumn(
            "prefix", _build_prefix(F.col("style"), F.col("date"))
        )
        max_numbers = materialize(
            count_used_numbers(entries)
            .groupBy(SERIES_KEYS)
            .agg(F.max("number").alias("highest"))
        )
        series = DocumentNumber(
            F.col("prefix"), null_to_zero("highest"), F.col("style.width"), F.lit("")
        )
        number = series.number + F.col("place")
        new_numbers = lookup(
            number_rows_within_group(
                eligible_entries, SERIES_KEYS, ["date", "id"], "place"
            ),
            max_numbers,
            SERIES_KEYS,
        ).select(
            "id",
            series.prefix.alias("sequence_prefix"),
            number.alias("sequence_number"),
            series.name_for(number).alias("name"),
        )
        db.write_report(NEW_NUMBERS, new_numbers)
        updated_entries = update_from(
            entries, db.report(NEW_NUMBERS), "id", where=needs_number
        )
        db.update(MOVES, updated_entries, numbered=F.col("updated"))
    return db.report(NEW_NUMBERS)


def void_cancelled_numbers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Clear the document numbers of cancelled entries, recording the old name and entry type in ``ref``."""
    with editing(spark, source, target) as db:
        should_void = (F.col("state") == "cancel") & (F.col("name") != UNNUMBERED)
        assignments = {
            "name": UNNUMBERED,
            "ref": build_label(F.col("name"), " (", F.col("move_type"), ")"),
            "sequence_prefix": None,
            "sequence_number": 0,
        }
        entries = update_where(db[MOVES], should_void, assignments)
        db.update(MOVES, entries, voided=F.col("updated"))
    return entries.select("id", *assignments, "updated")
