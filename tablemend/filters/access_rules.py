"""Rewrite access rule domains, which are stored as strings like saved filter domains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.predicates import is_true
from tablemend.functions.text import count_literal, replace_literal
from tablemend.operators.joins import lookup
from tablemend.operators.mutate import update_where
from tablemend.registry.external_ids import find_external_ids
from tablemend.sources.schemas import ACCESS_RULES, MODEL_DATA
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import editing

RULE_MODEL = "ir.rule"
UNKNOWN_RULES = "unknown_access_rules"
RULES_TO_REVIEW = "access_rules_to_review"


def rewrite_access_rules(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    models: Sequence[str] = ("res.partner",),
    external_ids: Sequence[str] | None = None,
    old: str = "'id', 'child_of'",
    new: str = "'parent_id', '='",
    leftover: str = "child_of",
    strict: bool = False,
) -> DataFrame:
    """Restrict partner access rules from all descendants to direct children, using literal string replacement.

    Rules are selected by ``external_ids`` if given, otherwise by ``models``. Only exact matches are replaced, so a
    selected rule that still contains ``leftover`` is flagged as ``needs_review``. Unknown external ids are also
    reported, or fail the job in strict mode. Returns all rules.
    """
    domain = F.col("domain")
    with editing(spark, source, target) as db:
        registry_df, is_selected = db[MODEL_DATA].filter(
            F.col("model") == RULE_MODEL
        ), F.col("model").isin(*models)
        if external_ids is not None:
            resolved_ids = find_external_ids(registry_df, external_ids)
            unknown_ids = [
                name for name in external_ids if resolved_ids.get(name) is None
            ]
            db.warn_about(UNKNOWN_RULES, unknown_ids, "unknown access rules", strict)
            is_selected = F.col("id").isin(list(resolved_ids.values()))
        match_count = F.coalesce(
            F.when(is_selected, count_literal(domain, old)), F.lit(0)
        )
        rules_df = db[ACCESS_RULES].withColumn("replacements", match_count)
        rules_df = update_where(
            rules_df,
            F.col("replacements") > 0,
            {"domain": replace_literal(domain, old, new)},
        )
        db.update(ACCESS_RULES, rules_df, rewritten=F.col("updated"))
        needs_review = is_true(is_selected & domain.contains(leftover))
        db.warn(
            RULES_TO_REVIEW,
            db[ACCESS_RULES].filter(needs_review).select("id", "domain"),
            "access rules to review",
        )
    xmlids_df = registry_df.groupBy("res_id").agg(
        F.min_by(F.concat_ws(".", "module", "name"), "id").alias("xmlid")
    )
    joined_df = lookup(rules_df, xmlids_df, {"id": "res_id"}, one_to_one=True)
    return joined_df.select(
        "id", "xmlid", "domain", "replacements", needs_review.alias("needs_review")
    )
