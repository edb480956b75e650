"""Resolve, register and rename external IDs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.text import build_label, split_once
from tablemend.operators.checks import find_duplicate_keys, require_no_rows
from tablemend.operators.joins import (
    drop_matching,
    first_per_key,
    flag_matching,
    lookup,
)
from tablemend.operators.mutate import update_where
from tablemend.operators.numbering import insert_with_ids
from tablemend.sources.schemas import MESSAGES, MODEL_DATA, model_to_table
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import editing

MESSAGE_TEMPLATES = "message_templates"
UNRESOLVED_IDS = "unresolved_external_ids"
RENAME_COLLISIONS = "rename_collisions"
DUPLICATE_IDS = "repeated_external_ids"

EXTERNAL_ID_KEY = ["module", "name"]


@dataclass(frozen=True)
class RenameRule:
    """Assign a new module or name to matching external IDs. ``name``, ``name_prefix`` and ``model`` act as filters."""

    module: str
    name: str | None = None
    name_prefix: str = ""
    model: str | None = None
    new_module: str | None = None
    new_name: str | None = None

    def new_pair(self) -> Column:
        """Return the new (module, name) struct for a registry row, or null if the rule does not match."""
        matches = (F.col("module") == self.module) & F.col("name").startswith(
            self.name_prefix
        )
        for column, value in (("name", self.name), ("model", self.model)):
            if value is not None:
                matches &= F.col(column) == value
        module = F.coalesce(F.lit(self.new_module), "module")
        name = F.coalesce(F.lit(self.new_name), "name")
        return F.when(matches, F.struct(module.alias("module"), name.alias("name")))


RENAME_RULES = (
    RenameRule("l10n_fr", "1_pcg_58", model="account.account", new_name="1_pcg_58_"),
    RenameRule("gateway", "payment_acquirer", new_name="payment_provider"),
    RenameRule("team_manager", "group_customer_admin", new_module="manager_base"),
    RenameRule("shop_b2b", "b2b_website", new_module="site_b2b"),
    RenameRule("self_help", name_prefix="stage_", new_module="support"),
)


def find_external_ids(
    registry: DataFrame, external_ids: Sequence[str]
) -> dict[str, int | None]:
    """Map a small list of external IDs to their ``res_id``, omitting unknown IDs. Collects at most one row per ID."""
    modules = {external_id.partition(".")[0] for external_id in external_ids}
    names = {external_id.partition(".")[2] for external_id in external_ids}
    candidates = registry.filter(
        F.col("module").isin(modules) & F.col("name").isin(names)
    )
    res_ids = dict(
        candidates.groupBy(F.concat_ws(".", *EXTERNAL_ID_KEY))
        .agg(F.min_by("res_id", "id"))
        .collect()
    )
    return {
        external_id: res_ids[external_id]
        for external_id in external_ids
        if external_id in res_ids
    }


def find_external_id(registry: DataFrame, *external_ids: str) -> int | None:
    """Return the ``res_id`` of the first given external ID that exists, or None."""
    return next(iter(find_external_ids(registry, external_ids).values()), None)


def resolve(df: DataFrame, column: str, registry: DataFrame) -> DataFrame:
    """Add ``status`` (resolved, unknown or malformed), ``model``, ``res_id`` and ``registry_id`` for external IDs."""
    module, name = split_once(F.col(column), ".")
    registry_lookup = first_per_key(
        registry.selectExpr(*EXTERNAL_ID_KEY, "id AS registry_id", "model", "res_id"),
        EXTERNAL_ID_KEY,
        ["registry_id"],
    )
    with_join_keys = df.withColumns({"_module": module, "_name": name})
    joined = lookup(
        with_join_keys, registry_lookup, {"_module": "module", "_name": "name"}
    )
    status = (
        F.when(module.isNull(), "malformed")
        .when(F.col("model").isNull(), "unknown")
        .otherwise("resolved")
    )
    return joined.select(
        *df.columns, status.alias("status"), "model", "res_id", "registry_id"
    )


def resolve_external_ids(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Resolve each message's template external ID to a record. Report unresolved IDs, or fail in strict mode."""
    with editing(spark, source, target) as db:
        references = (
            db[MESSAGES]
            .filter(F.col("template_xmlid").isNotNull())
            .select("id", "template_xmlid")
            .distinct()
        )
        db.write_report(
            MESSAGE_TEMPLATES,
            resolve(references, "template_xmlid", db[MODEL_DATA]).drop("registry_id"),
        )
        resolved = db.report(MESSAGE_TEMPLATES)
        failures = (
            resolved.filter(F.col("status") != "resolved")
            .groupBy("template_xmlid", "status")
            .count()
        )
        db.warn(UNRESOLVED_IDS, failures, "unknown or malformed external ids", strict)
    return resolved


def plan_renames(registry: DataFrame, rules: Sequence[RenameRule]) -> DataFrame:
    """Return (id, module, name, status) for rows that match a rule, with the new key from the first matching rule.

    All rules are evaluated against the original registry. ``status`` is renamed, or collision if the new key already
    exists or is assigned to another external ID that sorts first.
    """
    old_key = F.struct(*EXTERNAL_ID_KEY)
    new_key = F.coalesce(*(rule.new_pair() for rule in rules))
    candidates = registry.select(
        "id", old_key.alias("old"), new_key.alias("new")
    ).filter(F.col("new").isNotNull())
    new_modules = {rule.new_module or rule.module for rule in rules}
    existing_keys = registry.filter(F.col("module").isin(new_modules)).select(
        old_key.alias("new")
    )
    by_new_key = candidates.unionByName(
        existing_keys, allowMissingColumns=True
    ).groupBy("new")
    accepted_renames = by_new_key.agg(
        F.when(F.count("old") == F.count("*"), F.min("old")).alias("winner")
    ).dropna()
    status = F.when(F.col("winner") == F.col("old"), "renamed").otherwise("collision")
    return lookup(candidates, accepted_renames, "new").select(
        "id", "new.*", status.alias("status")
    )


def rename_external_ids(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Sequence[RenameRule] = RENAME_RULES,
) -> DataFrame:
    """Rename external IDs or move them to other modules. Conflicting renames are reported and skipped."""
    with editing(spark, source, target) as db:
        rename_plan = materialize(plan_renames(db[MODEL_DATA], rules))
        is_renamed = F.col("status") == "renamed"
        db.warn(
            RENAME_COLLISIONS,
            rename_plan.filter(~is_renamed),
            "new external ids already in use",
        )
        registry = lookup(
            db[MODEL_DATA],
            rename_plan.toDF("id", "new_module", "new_name", "status"),
            "id",
        )
        registry = update_where(
            registry,
            is_renamed,
            {part: F.col(f"new_{part}") for part in EXTERNAL_ID_KEY},
        )
        db.update(MODEL_DATA, registry, renamed=is_renamed)
    return registry.select("id", *EXTERNAL_ID_KEY, "model", "res_id", "status").fillna(
        "kept", "status"
    )


def register_partner_ids(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    module: str = "__export__",
) -> DataFrame:
    """Register ``<module>.res_partner_<id>`` for each partner without an external ID, unless that ID already exists.

    The registry is checked for duplicate keys after the write. Pre-existing duplicates only produce a warning.
    """
    model = "res.partner"
    with editing(spark, source, target) as db:
        registry = db[MODEL_DATA]
        unregistered = drop_matching(
            db[model_to_table(model)],
            registry.filter(F.col("model") == model),
            {"id": "res_id"},
        )
        names = unregistered.select(
            build_label(f"{model_to_table(model)}_", F.col("id")), "id"
        ).toDF("name", "res_id")
        candidates = materialize(
            flag_matching(
                names, registry.filter(F.col("module") == module), "name", "taken"
            )
        )
        new_entries = candidates.filter(~F.col("taken")).withColumns(
            {"module": F.lit(module), "model": F.lit(model)}
        )
        updated_registry = insert_with_ids(registry, new_entries, ["res_id"])
        db.update(MODEL_DATA, updated_registry, inserted=F.col("inserted"))
        db.warn(
            DUPLICATE_IDS,
            find_duplicate_keys(db[MODEL_DATA], EXTERNAL_ID_KEY),
            "external ids that come twice",
        )
        if db.report_dataset(DUPLICATE_IDS).rows:
            require_no_rows(
                db.report(DUPLICATE_IDS).join(new_entries, EXTERNAL_ID_KEY),
                "added external ids come twice",
            )
    results = updated_registry.filter("inserted").unionByName(
        candidates.filter("taken"), allowMissingColumns=True
    )
    status = F.when(F.col("taken"), "conflict").otherwise("added")
    return results.select("res_id", "name", status, "id").toDF(
        "partner_id", "name", "status", "registry_id"
    )
