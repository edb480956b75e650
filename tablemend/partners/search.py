"""Queries for partners to review before a migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.predicates import is_archived, is_active, is_true
from tablemend.ledger.terms import is_grouped_line
from tablemend.operators.joins import union_with_labels, keep_matching
from tablemend.sources.schemas import MOVES, MOVE_LINES, PARTNERS
from tablemend.sources.snapshot import Source, open_read_only


def search_partners(spark: SparkSession, source: Source) -> DataFrame:
    """List partners that are archived, are active without a user, or have a journal entry with a grouped line."""
    db = open_read_only(spark, source)
    partners_df = db[PARTNERS]
    has_user = is_true(F.exists("users", lambda user: user.isNotNull()))
    grouped_line_moves_df = keep_matching(
        db[MOVES], db[MOVE_LINES].filter(is_grouped_line()), {"id": "move_id"}
    )
    selections = {
        "archived": partners_df.filter(is_archived()),
        "live_without_user": partners_df.filter(is_active() & ~has_user),
        "with_grouped_line": keep_matching(
            partners_df, grouped_line_moves_df, {"id": "partner_id"}
        ),
    }
    labeled_df = union_with_labels("selection", selections)
    return labeled_df.select("selection", F.col("id").alias("partner_id"), "name")
