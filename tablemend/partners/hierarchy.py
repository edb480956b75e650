"""Jobs for the hierarchy of companies and their contacts. Legacy data can contain missing parents and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.hierarchy import (
    find_nearest_marked_ancestor,
    compute_subtree_sizes,
)
from tablemend.operators.joins import flag_matching
from tablemend.sources.schemas import PARTNERS
from tablemend.sources.snapshot import Source, open_read_only


def partner_hierarchy_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Find the root ancestor and depth of every partner.

    ``status`` is ``ok``, ``orphan`` if the root references a missing parent, or ``cycle`` if there is no root.
    """
    partners_df = open_read_only(spark, source)[PARTNERS].select("id", "parent_id")
    flagged_df = flag_matching(
        partners_df, partners_df, {"parent_id": "id"}, "has_parent", unique=True
    )
    status = F.when(F.col("parent_id").isNull(), "ok").when(
        ~F.col("has_parent"), "orphan"
    )
    roots_df = find_nearest_marked_ancestor(flagged_df.withColumn("mark", status))
    return partners_df.join(roots_df, "id", "left").select(
        "id",
        F.col("ancestor_id").alias("root_id"),
        F.col("depth").cast("int"),
        F.coalesce("mark", F.lit("cycle")).alias("status"),
    )


def access_rule_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the partners each company loses access to when its rule narrows from its subtree to its direct children."""
    partners_df = open_read_only(spark, source)[PARTNERS]
    subtree_sizes_df = compute_subtree_sizes(
        partners_df.select("id", "parent_id")
    ).toDF("partner_id", "visible_before")
    child_counts_df = (
        partners_df.groupBy("parent_id").count().toDF("partner_id", "visible_after")
    )
    return (
        partners_df.filter("is_company")
        .select(F.col("id").alias("partner_id"))
        .join(subtree_sizes_df, "partner_id")
        .join(child_counts_df, "partner_id", "left")
        .fillna(0, "visible_after")
        .withColumn("lost", F.col("visible_before") - F.col("visible_after"))
    )
