"""Customer notices for rejected payments. Notices are written to an outbox table; nothing is sent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.sources.schemas import MOVES, PARTNERS
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import editing

NOTICE_OUTBOX = "payment_notice_outbox"


@dataclass(frozen=True)
class NoticeTemplates:
    """Templates for the first notice and the reminder, and the minimum number of unpaid invoices for a reminder."""

    first: str = (
        "Your latest payment was rejected by your bank. We have sent you the details by e-mail."
    )
    reminder: str = (
        "Reminder: a payment was rejected and several invoices are still unpaid. Please contact us soon."
    )
    remind_from: int = 2


def build_payment_notices(
    moves_df: DataFrame,
    partners_df: DataFrame,
    texts: NoticeTemplates = NoticeTemplates(),
) -> DataFrame:
    """Return (partner_id, rejected, unpaid, variant, body) for each existing partner with a rejected payment."""
    is_rejected = (
        F.col("payment_id").isNotNull()
        & (F.col("payment_type") == "inbound")
        & (F.col("state") == "cancel")
    )
    is_unpaid = (
        (F.col("move_type") == "out_invoice")
        & (F.col("state") == "posted")
        & F.col("payment_state").isin("not_paid", "partial")
    )
    needs_reminder = F.col("unpaid") >= texts.remind_from
    return (
        moves_df.filter(is_rejected | is_unpaid)
        .groupBy("partner_id")
        .agg(
            F.count_if(is_rejected).alias("rejected"),
            F.count_if(is_unpaid).alias("unpaid"),
        )
        .filter(F.col("rejected") > 0)
        .join(partners_df.select(F.col("id").alias("partner_id")), "partner_id")
        .withColumn("variant", F.when(needs_reminder, "reminder").otherwise("first"))
        .withColumn(
            "body", F.when(needs_reminder, texts.reminder).otherwise(texts.first)
        )
    )


def render_payment_notices(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    texts: NoticeTemplates = NoticeTemplates(),
) -> DataFrame:
    """Write a first notice or a reminder to the outbox for every customer with a rejected payment."""
    with editing(spark, source, target) as db:
        db.write(NOTICE_OUTBOX, build_payment_notices(db[MOVES], db[PARTNERS], texts))
    return db[NOTICE_OUTBOX]
