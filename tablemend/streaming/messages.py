"""Streaming jobs for messages: populating a sanitized test copy and aggregating ratings into net promoter scores."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemend.functions.ratings import HIGHEST_SCORE, LOWEST_SCORE, nps_bucket
from tablemend.messages.confidential import CONFIDENTIAL_WORDS, is_confidential
from tablemend.sources.schemas import MESSAGES, declared_schema
from tablemend.sources.snapshot import Source, load_snapshot
from tablemend.sources.working_copy import WorkingCopy
from tablemend.streaming.arrivals import process_available_data
from tablemend.streaming.exactly_once import commit_batches, deduplicate_stream, start

MONTHLY_NPS = "monthly_nps"
BUCKETS = {"promoters": "promoter", "neutrals": "neutral", "detractors": "detractor"}


def follow_safe_messages(
    messages: DataFrame,
    target: str,
    words: Sequence[str] = CONFIDENTIAL_WORDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated messages to the test copy. Confidential ones never reach the sink or the state store."""
    sanitized = deduplicate_stream(messages.filter(~is_confidential(words)), ["id"])
    writer = sanitized.writeStream.format("parquet").option(
        "path", f"{target}/{MESSAGES}.parquet"
    )
    return start(messages.sparkSession, writer, target, every)


def stream_sanitize_messages(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    words: Sequence[str] = CONFIDENTIAL_WORDS,
) -> DataFrame:
    """Stream production messages into a test copy, dropping confidential and duplicate ones. Returns the copy."""
    target = process_available_data(
        load_snapshot(spark, source),
        MESSAGES,
        inbox,
        target,
        partial(follow_safe_messages, words=words),
    )
    sanitized = spark.read.schema(declared_schema(MESSAGES)).parquet(
        f"{target}/{MESSAGES}.parquet"
    )
    return sanitized.select("id", "date", "model", "body")


def follow_scores(
    messages: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate new ratings into the NPS table in ``target``, which has one row per month and operator."""
    score = F.col("rating.score")
    ratings = messages.filter(
        F.col("date").isNotNull() & score.between(LOWEST_SCORE, HIGHEST_SCORE)
    ).select(
        "id",
        F.trunc(F.col("date").cast("date"), "month").alias("month"),
        "rating.operator",
        *(
            (nps_bucket(score) == bucket).cast("bigint").alias(column)
            for column, bucket in BUCKETS.items()
        ),
    )

    def update_monthly_nps(db: WorkingCopy, batch: DataFrame) -> None:
        counts = (
            batch.unionByName(db[MONTHLY_NPS].drop("nps"))
            if MONTHLY_NPS in db
            else batch
        )
        totals = counts.groupBy("month", "operator").agg(
            *(F.sum(column).alias(column) for column in BUCKETS)
        )
        promoters, neutrals, detractors = map(F.col, BUCKETS)
        nps = 100 * (promoters - detractors) / (promoters + neutrals + detractors)
        db.write(MONTHLY_NPS, totals.withColumn("nps", nps))

    return commit_batches(
        deduplicate_stream(ratings, ["id"]).drop("id"),
        target,
        update_monthly_nps,
        every,
    )


def stream_monthly_nps(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update each support operator's monthly net promoter score as ratings arrive."""
    target = process_available_data(
        load_snapshot(spark, source),
        MESSAGES,
        inbox,
        target,
        follow_scores,
        ["id", "date", "rating"],
    )
    return load_snapshot(spark, target)[MONTHLY_NPS]
