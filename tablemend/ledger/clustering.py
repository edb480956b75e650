"""Bucket lines and entries on their join key to speed up repeated ledger audits."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.joins import union_tables
from tablemend.sources.layouts import Clustering, split_by_key, write_clustered
from tablemend.sources.schemas import MOVES, MOVE_LINES
from tablemend.sources.snapshot import Snapshot, Source
from tablemend.sources.working_copy import editing

LINES_PER_BUCKET = 1 << 22


def compute_entry_totals(db: Snapshot) -> DataFrame:
    """Return (move_id, company_id, line_count, debit, credit, balance) for every entry that has lines."""
    entries = union_tables(split_by_key(db, MOVES, "id")).select(
        F.col("id").alias("move_id"), "company_id"
    )
    sum_exprs = [
        F.sum(column).alias(column) for column in ("debit", "credit", "balance")
    ]
    return union_tables(
        entries.join(
            lines.groupBy("move_id").agg(F.count("*").alias("line_count"), *sum_exprs),
            "move_id",
        )
        for lines in split_by_key(db, MOVE_LINES, "move_id")
    )


def cluster_ledger(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket lines and entries by entry id so that balance audits on the target avoid shuffling either table.

    By default, ``buckets`` is sized for a few million lines per bucket. Lines of skewed entries that would fill half a
    bucket are stored separately and aggregated across many tasks. Returns per-entry totals read from the new layout.
    """
    with editing(spark, source, target) as db:
        desired_buckets = max(
            math.ceil(db[MOVE_LINES].count() / LINES_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
        buckets = buckets or min(
            desired_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        write_clustered(db, MOVE_LINES, Clustering("move_id", buckets))
        write_clustered(db, MOVES, Clustering("id", buckets, unique=True))
    return compute_entry_totals(db)
