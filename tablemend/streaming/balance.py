"""Incrementally update the balance audit while ledger lines are being loaded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemend.functions.money import null_to_zero, round_to_scale
from tablemend.ledger.balance import entry_precision
from tablemend.sources import folders
from tablemend.sources.buckets import BucketedTable
from tablemend.sources.schemas import COMPANIES, MOVES, MOVE_LINES
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Snapshot, Source, load_snapshot, open_read_only
from tablemend.sources.working_copy import BUCKET_COLUMN, WorkingCopy
from tablemend.streaming.arrivals import process_available_data
from tablemend.streaming.exactly_once import commit_batches

BALANCE_AUDIT = "balance_audit"
ENTRY_PRECISION = "entry_precision"

# Entries loaded together have adjacent ids, so each id range of this width maps to a single bucket.
RANGE_WIDTH = 1 << 16


def _bucket_by_move_range(
    db: WorkingCopy, table: str, buckets: int | None
) -> BucketedTable:
    return BucketedTable(db, table, F.floor(F.col("move_id") / RANGE_WIDTH), buckets)


def _get_source_fingerprint(books: Snapshot) -> list[str]:
    """Return a fingerprint that changes whenever the journal entry or company tables are modified."""
    paths = [
        path for table in (MOVES, COMPANIES) for path in books.dataset(table).paths
    ]
    return [
        f"{path}@{folders.get_modification_time(books.spark, path)}" for path in paths
    ]


def follow_balances(
    lines: DataFrame,
    target: str,
    books: Snapshot,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain the table of unbalanced entries in ``target``, using the entries and companies in ``books``.

    The query state holds the running totals of all entries; the audit table holds only the unbalanced ones. The
    entries' decimal places are cached once per version of ``books``. Both tables are split into ``buckets`` by entry
    id range. Each micro-batch contains the updated totals and reads and writes only the affected buckets.
    """
    fingerprint = _get_source_fingerprint(books)
    totals = lines.groupBy("move_id").agg(
        F.count("*").alias("line_count"),
        F.sum(null_to_zero("balance")).alias("balance"),
        F.max("write_date").alias("last_write"),
    )

    def update_audit(db: WorkingCopy, batch: DataFrame) -> None:
        audit_table = _bucket_by_move_range(db, BALANCE_AUDIT, buckets)
        if (
            db.properties.get(ENTRY_PRECISION) != fingerprint
            or db.dataset(ENTRY_PRECISION).buckets != audit_table.buckets
        ):
            decimal_places = entry_precision(books[MOVES], books[COMPANIES]).withColumn(
                BUCKET_COLUMN, audit_table.bucket
            )
            db.write_buckets(
                ENTRY_PRECISION,
                decimal_places.drop("company_id").repartition(BUCKET_COLUMN),
                audit_table.buckets,
            )
            db.properties[ENTRY_PRECISION] = fingerprint
        updated_totals = materialize(batch).dropna(subset="move_id")
        affected_buckets = audit_table.touched_by(updated_totals)
        precision = _bucket_by_move_range(db, ENTRY_PRECISION, buckets).read(
            affected_buckets
        )
        imbalance = round_to_scale(F.col("balance"), F.col("decimal_places")).alias(
            "imbalance"
        )
        nonzero_totals = updated_totals.filter(F.col("balance") != 0).join(
            precision, "move_id"
        )
        unbalanced = nonzero_totals.select(
            "move_id", "line_count", imbalance, "last_write"
        ).filter(F.col("imbalance") != 0)
        if BALANCE_AUDIT in db:
            unbalanced = unbalanced.unionByName(
                audit_table.read(affected_buckets).join(
                    updated_totals, "move_id", "anti"
                )
            )
        audit_table.replace(
            affected_buckets, unbalanced.repartition(audit_table.bucket)
        )

    return commit_batches(totals, target, update_audit, every)


def stream_balance_audit(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Audit incoming ledger lines against the source's journal entries. Returns the currently unbalanced entries."""
    db = open_read_only(spark, source)
    start_query = partial(follow_balances, books=db, buckets=buckets)
    target = process_available_data(
        db, MOVE_LINES, inbox, target, start_query, ["move_id", "balance", "write_date"]
    )
    return load_snapshot(spark, target)[BALANCE_AUDIT]
