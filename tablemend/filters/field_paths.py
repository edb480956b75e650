"""Resolve the dotted field paths in saved filters against the new version's models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.predicates import is_true
from tablemend.functions.text import remap_values
from tablemend.operators.joins import (
    union_tables,
    first_per_key,
    flag_matching,
    create_literal_df,
    lookup,
)
from tablemend.sources.schemas import FIELDS, model_to_table
from tablemend.sources.scratch import observe_counts, materialize
from tablemend.sources.snapshot import Snapshot

RELATIONAL_TYPES = ("many2one", "one2many", "many2many")


@dataclass(frozen=True)
class ModelSpec:
    """Metadata for a model with a table in the snapshot: its non-column fields, selection fields and relations."""

    name: str
    further_fields: tuple[str, ...] = ()
    choices: tuple[str, ...] = ()
    relations: tuple[tuple[str, str], ...] = ()

    @property
    def counted_fields(self) -> tuple[str, ...]:
        return ("id", *self.choices)


MODEL_SPECS = (
    ModelSpec(
        "account.move",
        further_fields=("invoice_line_ids", "line_ids", "payment_reference", "user_id"),
        choices=("move_type", "payment_state", "payment_type", "state"),
        relations=(("partner_id", "res.partner"),),
    ),
    ModelSpec(
        "res.partner",
        further_fields=("comment", "customer_rank"),
        choices=("lang",),
        relations=(("parent_id", "res.partner"),),
    ),
)


def build_field_catalog(db: Snapshot, models: Sequence[ModelSpec]) -> DataFrame:
    """Return (model, name, relation, selection, computed, plain) from the field table, if any, and the model tables.

    Duplicate field definitions resolve to the field table row with the lowest id. ``plain`` is true if the field is
    known to be non-relational.
    """

    def infer_fields(model: ModelSpec) -> DataFrame:
        df = create_literal_df(
            db.spark,
            "name",
            [*db.schema(model_to_table(model.name)).names, *model.further_fields],
        )
        relation = remap_values(F.col("name"), dict(model.relations)).cast("string")
        metadata_types = {
            "id": "bigint",
            "type": "string",
            "selection": "array<string>",
            "store": "boolean",
        }
        null_cols = {
            column: F.lit(None).cast(dtype) for column, dtype in metadata_types.items()
        }
        return df.withColumns(
            {"model": F.lit(model.name), "relation": relation, **null_cols}
        )

    fields_df = union_tables(map(infer_fields, models))
    if FIELDS in db:
        fields_df = fields_df.unionByName(
            db[FIELDS].select(fields_df.columns).dropna(subset=["model", "name"])
        )
    return first_per_key(
        fields_df.withColumn("assumed", F.isnull("id")),
        ["model", "name"],
        ["assumed", "id"],
    ).select(
        "model",
        "name",
        "relation",
        F.when(F.size(F.array_compact("selection")) > 0, F.col("selection")).alias(
            "selection"
        ),
        is_true(~F.col("store")).alias("computed"),
        is_true(~F.col("type").isin(*RELATIONAL_TYPES)).alias("plain"),
    )


def resolve_field_paths(
    conditions_df: DataFrame, db: Snapshot, models: Sequence[ModelSpec]
) -> DataFrame:
    """Return (model_id, field, path, selection) for each distinct model and field path in the conditions.

    ``path`` is ``unknown`` if a segment is missing from a known model, and ``unchecked`` if the path reaches a model
    without field metadata. Otherwise it is ``computed`` if any segment is computed, else ``stored``. Each iteration
    resolves one segment.
    """
    fields_df = materialize(build_field_catalog(db, models))
    paths_df = conditions_df.select("model_id", "field").dropna().distinct()
    paths_df = paths_df.withColumns(
        {
            "model": F.col("model_id"),
            "rest": F.split("field", r"\."),
            "via": F.lit(False),
        }
    )
    is_last_segment = F.size("rest") == 1
    is_computed = F.col("via") | F.col("computed")
    path_status = (
        F.when(~F.col("known_model"), "unchecked")
        .when(F.col("plain").isNull() | (F.col("plain") & ~is_last_segment), "unknown")
        .when(is_last_segment, F.when(is_computed, "computed").otherwise("stored"))
    )
    resolved_dfs = []
    while True:
        paths_df = flag_matching(
            paths_df.withColumn("name", F.col("rest")[0]),
            fields_df,
            "model",
            "known_model",
        )
        paths_df = lookup(paths_df, fields_df, ["model", "name"]).withColumn(
            "path", path_status
        )
        paths_df, counts = observe_counts(paths_df, open=F.isnull("path"))
        paths_df = materialize(paths_df)
        resolved_dfs.append(
            paths_df.dropna(subset="path").select(
                "model_id", "field", "path", "selection"
            )
        )
        if not counts.get["open"]:
            return union_tables(resolved_dfs)
        next_state = {
            "model": F.col("relation"),
            "rest": F.slice("rest", 2, F.size("rest")),
            "via": is_computed,
        }
        paths_df = (
            paths_df.filter(F.isnull("path"))
            .withColumns(next_state)
            .select("model_id", "field", *next_state)
        )
