"""Compute the order in which view extensions apply, and reprioritize or deactivate views by module."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.predicates import is_active, is_true
from tablemend.operators.hierarchy import compute_preorder_positions
from tablemend.operators.joins import lookup
from tablemend.operators.mutate import update_where
from tablemend.sources.schemas import MODEL_DATA, VIEW_MODEL, VIEWS
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import editing

LOWERED_MODULES = ("shop_b2b",)
SWITCHED_OFF_MODULES = ("self_help",)
LATE_PRIORITY = 99


def compute_extension_order(views_df: DataFrame) -> DataFrame:
    """Return (id, base_id, position) for the active views whose ancestors, up to a base view, are all active.

    Positions follow a preorder traversal, with siblings sorted by ascending priority (nulls last), then by id.
    """
    nodes_df = views_df.filter(is_active()).select(
        "id", F.col("inherit_id").alias("parent_id"), "priority"
    )
    return compute_preorder_positions(
        nodes_df, [F.asc_nulls_last("priority"), "id"]
    ).withColumnRenamed("root_id", "base_id")


def set_view_priorities(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    lowered: Sequence[str] = LOWERED_MODULES,
    priority: int = LATE_PRIORITY,
    switched_off: Sequence[str] = SWITCHED_OFF_MODULES,
) -> DataFrame:
    """Apply the same updates as ``reprioritize_views`` without computing the extension order. Returns all views."""
    modules_by_change = {"lowered": lowered, "switched_off": switched_off}
    with editing(spark, source, target) as db:
        external_ids_df = db[MODEL_DATA].filter(
            (F.col("model") == VIEW_MODEL)
            & F.col("module").isin(*lowered, *switched_off)
        )
        change_flags = (
            F.bool_or(F.col("module").isin(*modules)).alias(change)
            for change, modules in modules_by_change.items()
        )
        views_df = lookup(
            db[VIEWS],
            external_ids_df.groupBy("res_id").agg(*change_flags),
            {"id": "res_id"},
            one_to_one=True,
        )
        views_df = update_where(views_df, F.col("lowered"), {"priority": priority})
        views_df = update_where(views_df, F.col("switched_off"), {"active": False})
        db.update(
            VIEWS, views_df, **{change: is_true(change) for change in modules_by_change}
        )
    return db[VIEWS]


def reprioritize_views(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    lowered: Sequence[str] = LOWERED_MODULES,
    priority: int = LATE_PRIORITY,
    switched_off: Sequence[str] = SWITCHED_OFF_MODULES,
) -> DataFrame:
    """Set ``priority`` on the views of ``lowered`` modules so they apply late, and deactivate ``switched_off`` views.

    Returns every view with its position in the resulting order, which is null if the view does not apply.
    """
    views_df = set_view_priorities(
        spark, source, target, lowered, priority, switched_off
    )
    return views_df.select("id", "priority", "active").join(
        compute_extension_order(views_df), "id", "left"
    )
