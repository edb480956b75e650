"""Delete views orphaned by removed modules, and their descendants. Both prevent the new version from loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.hierarchy import find_nearest_marked_ancestor
from tablemend.operators.joins import flag_matching
from tablemend.sources.schemas import MODEL_DATA, VIEW_MODEL, VIEWS
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import editing

DELETED_VIEWS = "deleted_views"

# Names of the views whose modules have been removed.
ORPHANED_VIEWS = (
    "phonecall.res.partner.form",
    "crm_phone.crm_lead.form",
    "crm.phone.preferences.option.view",
    "crm.phone.res.users.form",
    "automated_control.base_automation",
)


def find_views_to_delete(views_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return (id, reason, origin_id, depth) for the orphaned views and all their descendants.

    A view is orphaned if it is in ``names`` (reason ``listed``) or its parent is missing (``no_parent``). Other
    descendants get the reason ``inherits``, with their nearest orphaned ancestor as the origin.
    """
    is_extension = F.col("inherit_id").isNotNull()
    nodes_df = views_df.select("id", "name", "inherit_id")
    nodes_df = flag_matching(
        nodes_df,
        views_df,
        {"inherit_id": "id"},
        "has_parent",
        unique=True,
        where=is_extension,
    )
    orphan_reason = F.when(F.col("name").isin(*names), "listed").when(
        is_extension & ~F.col("has_parent"), "no_parent"
    )
    return find_nearest_marked_ancestor(
        nodes_df.select("id", "inherit_id", orphan_reason).toDF(
            "id", "parent_id", "mark"
        )
    ).select(
        "id",
        F.when(F.col("depth") == 0, F.col("mark"))
        .otherwise("inherits")
        .alias("reason"),
        F.col("ancestor_id").alias("origin_id"),
        F.col("depth").cast("int"),
    )


def delete_orphaned_views(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    names: Sequence[str] = ORPHANED_VIEWS,
) -> DataFrame:
    """Delete the named views and those with a missing parent, cascading to their descendants and external ids.

    Returns each deleted view with the reason, the originating orphaned view, and its external id count (``aliases``).
    """
    with editing(spark, source, target) as db:
        references_view = F.col("model") == VIEW_MODEL
        alias_counts_df = (
            db[MODEL_DATA]
            .filter(references_view)
            .groupBy("res_id")
            .count()
            .toDF("id", "aliases")
        )
        db.write_report(
            DELETED_VIEWS,
            find_views_to_delete(db[VIEWS], names)
            .join(alias_counts_df, "id", "left")
            .fillna(0, "aliases"),
        )
        to_delete_df = db.report(DELETED_VIEWS)
        flagged_tables = {
            VIEWS: flag_matching(db[VIEWS], to_delete_df, "id", "deleted", unique=True),
            MODEL_DATA: flag_matching(
                db[MODEL_DATA],
                to_delete_df,
                {"res_id": "id"},
                "deleted",
                unique=True,
                where=references_view,
            ),
        }
        for table, flagged_df in flagged_tables.items():
            db.update(table, flagged_df, deleted=F.col("deleted"))
    return to_delete_df
