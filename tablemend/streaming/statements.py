"""Streaming ingestion of bank statement files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemend.functions.money import split_debit_credit
from tablemend.operators.joins import first_per_key, keep_matching
from tablemend.payments.bank import STATEMENT_LINES, append_statements
from tablemend.sources.schemas import FILES
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Source, load_snapshot
from tablemend.sources.statements import BANKS, BankMapping, select_statement_files
from tablemend.sources.working_copy import WorkingCopy
from tablemend.streaming.arrivals import process_available_data
from tablemend.streaming.exactly_once import commit_batches

STATEMENT_DIGESTS = "bank_statement_digest"

CONTENT_KEY = ["bank", "digest"]


def import_new_contents(
    db: WorkingCopy, files: DataFrame, banks: Sequence[BankMapping]
) -> None:
    """Import one file for each (bank, digest) that is not yet in the target.

    Files are deduplicated using only their digests and paths, and only the selected files are parsed. Digests from
    earlier batches are only scanned for matches with the current batch.
    """
    new_digests = files.groupBy(*CONTENT_KEY, "path").agg(
        F.count("*").alias("deliveries")
    )
    new_digests = materialize(first_per_key(new_digests, CONTENT_KEY, ["path"]))
    if STATEMENT_DIGESTS in db:
        new_digests = materialize(
            new_digests.join(
                db[STATEMENT_DIGESTS].join(new_digests, CONTENT_KEY, "semi"),
                CONTENT_KEY,
                "anti",
            )
        )
    db.append(STATEMENT_DIGESTS, new_digests.drop("deliveries"))

    new_files = keep_matching(
        files, new_digests.filter("deliveries = 1"), [*CONTENT_KEY, "path"], unique=True
    )
    redelivered = new_digests.filter("deliveries > 1")
    if not redelivered.isEmpty():
        new_files = new_files.union(
            keep_matching(
                files, redelivered, [*CONTENT_KEY, "path"], unique=True
            ).dropDuplicates(CONTENT_KEY)
        )
    append_statements(db, new_files, banks, "digest")


def follow_statements(
    files: DataFrame,
    target: str,
    banks: Sequence[BankMapping] = BANKS,
    every: str | None = None,
) -> StreamingQuery:
    """Append records from new files to the tables in ``target``, deduplicating files by bank and content hash."""
    statements = select_statement_files(files, banks).withColumn(
        "digest", F.sha2("content", 256)
    )
    return commit_batches(
        statements, target, partial(import_new_contents, banks=banks), every
    )


def compute_monthly_cash_flow(statement_lines: DataFrame) -> DataFrame:
    """Aggregate imported statement lines into (bank, month, records, money_in, money_out)."""
    money_in, money_out = split_debit_credit(F.col("amount"))
    return statement_lines.groupBy("bank", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("records"),
        F.sum(money_in).alias("money_in"),
        F.sum(money_out).alias("money_out"),
    )


def stream_bank_statements(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    banks: Sequence[BankMapping] = BANKS,
) -> DataFrame:
    """Import each incoming statement file exactly once. Returns cash inflows and outflows by bank and month."""
    target = process_available_data(
        load_snapshot(spark, source),
        FILES,
        inbox,
        target,
        partial(follow_statements, banks=banks),
    )
    return compute_monthly_cash_flow(load_snapshot(spark, target)[STATEMENT_LINES])
