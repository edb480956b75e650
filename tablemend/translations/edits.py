"""Language edits for selected templates. Most are not idempotent, so each snapshot tracks which have been applied."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import PlanError
from tablemend.functions.language_maps import (
    BASE_LANGUAGE,
    translation_copy,
    translation_get,
    translation_replace,
)
from tablemend.functions.predicates import is_distinct_from, is_true
from tablemend.operators.joins import (
    union_tables,
    drop_matching,
    create_literal_df,
    lookup,
)
from tablemend.registry.external_ids import find_external_ids
from tablemend.sources.schemas import MODEL_DATA, TEMPLATE_MODEL, TEMPLATES
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import WorkingCopy, editing
from tablemend.translations.fields import BODY, NAME, edit_field
from tablemend.translations.templates import NEW_REFERENCE, OLD_REFERENCE

APPLIED_EDITS = "applied_language_edit"
UNKNOWN_NAMES = "unknown_names_to_edit"
UNKNOWN_TEMPLATES = "unknown_templates_to_edit"

CHANGES_TYPE = (
    "array<struct<field: string, lang: string, old_text: string, text: string>>"
)


@dataclass(frozen=True)
class LanguageEdit:
    """An edit to the given ``languages`` of a field: copy from another language, replace a substring, append a suffix.

    Templates, whether active or not, are selected by id, by external id, or by the module that registers them. Missing
    texts are skipped. ``name`` identifies the edit in the table of applied edits.
    """

    name: str
    field: str = BODY
    languages: tuple[str, ...] = (BASE_LANGUAGE,)
    ids: tuple[int, ...] = ()
    external_ids: tuple[str, ...] = ()
    modules: tuple[str, ...] = ()
    copy_from: str | None = None
    replace: tuple[str, str] | None = None
    append: str = ""

    def apply(self, language_map: Column) -> Column:
        for lang in self.languages if self.copy_from else ():
            language_map = translation_copy(language_map, self.copy_from, lang)
        if self.replace:
            language_map = translation_replace(
                language_map, self.languages, *self.replace
            )
        return F.transform_values(
            language_map,
            lambda lang, text: F.concat(
                text, F.when(lang.isin(*self.languages), self.append).otherwise("")
            ),
        )


UPGRADE_EDITS = (
    LanguageEdit(
        "french body as base", ids=(278, 340), modules=("support",), copy_from="fr_FR"
    ),
    LanguageEdit(
        "several users per task",
        languages=(BASE_LANGUAGE, "de_DE"),
        ids=(406,),
        modules=("account", "core"),
        replace=(OLD_REFERENCE, NEW_REFERENCE),
    ),
    LanguageEdit(
        "after-sale tag", NAME, modules=("survey",), append=" [after-sale: pending]"
    ),
)


def _resolve_edit_targets(
    db: WorkingCopy, edits: Sequence[LanguageEdit], strict: bool
) -> DataFrame:
    """Return the distinct (id, edit) pairs to apply. Unknown templates cause a warning, or an error in strict mode."""
    registry = db[MODEL_DATA].filter(F.col("model") == TEMPLATE_MODEL)
    external_ids = sorted({name for edit in edits for name in edit.external_ids})
    resolved_ids = {
        name: res_id
        for name, res_id in find_external_ids(registry, external_ids).items()
        if res_id is not None
    }

    def select_targets(edit: LanguageEdit) -> DataFrame:
        explicit_ids = [
            *edit.ids,
            *(resolved_ids[name] for name in edit.external_ids if name in resolved_ids),
        ]
        module_targets = registry.filter(F.col("module").isin(*edit.modules)).select(
            F.col("res_id").alias("id")
        )
        return module_targets.union(
            create_literal_df(db.spark, "id", explicit_ids)
        ).withColumn("edit", F.lit(edit.name))

    edit_targets = materialize(
        union_tables(map(select_targets, edits)).dropna().distinct()
    )
    db.warn_about(
        UNKNOWN_NAMES,
        [name for name in external_ids if name not in resolved_ids],
        "unknown templates to edit",
        strict,
    )
    db.warn(
        UNKNOWN_TEMPLATES,
        drop_matching(edit_targets, db[TEMPLATES], "id", unique=True),
        "ids of no template",
        strict,
    )
    return edit_targets


def get_pending_edits(
    db: WorkingCopy, edits: Sequence[LanguageEdit]
) -> list[LanguageEdit]:
    """Return the edits that the snapshot has not recorded as applied."""
    names = [edit.name for edit in edits]
    if len(set(names)) < len(names):
        raise PlanError("every language edit needs a name of its own")
    applied_edits = (
        db[APPLIED_EDITS].filter(F.col("name").isin(names)).collect()
        if APPLIED_EDITS in db
        else []
    )
    return [edit for edit in edits if (edit.name,) not in applied_edits]


def mark_edits_applied(db: WorkingCopy, edits: Sequence[LanguageEdit]) -> None:
    """Record the edits as applied, in the same snapshot version as their results."""
    db.append(
        APPLIED_EDITS,
        create_literal_df(db.spark, "name", [edit.name for edit in edits]),
    )


def apply_edits_to_map(language_map: Column, edits: Sequence[LanguageEdit]) -> Column:
    """Return the language map after applying the edits listed in the row's ``chosen`` column."""

    def apply_edit(acc: Column, edit_name: Column) -> Column:
        return F.coalesce(
            *(F.when(edit_name == edit.name, edit.apply(acc)) for edit in edits)
        )

    return F.aggregate(
        F.array_intersect(F.lit([edit.name for edit in edits]), "chosen"),
        language_map,
        apply_edit,
    )


def apply_edits_to_field(
    templates: DataFrame, field: str, edits: Sequence[LanguageEdit]
) -> DataFrame:
    """Apply the edits listed in each row's ``chosen`` column to one field, in order, and append to ``changes``."""

    def build_change_record(entry: Column) -> Column:
        old_text = translation_get(F.col("before"), entry["key"])
        columns = {
            "field": F.lit(field),
            "lang": entry["key"],
            "old_text": old_text,
            "text": entry["value"],
        }
        return F.when(
            is_distinct_from(old_text, entry["value"]),
            F.struct(*(column.alias(name) for name, column in columns.items())),
        )

    is_targeted = F.arrays_overlap(F.lit([edit.name for edit in edits]), "chosen")
    edited = edit_field(
        templates,
        field,
        lambda language_map: apply_edits_to_map(language_map, edits),
        is_targeted,
    )
    changes = F.array_compact(F.transform(F.map_entries("after"), build_change_record))
    return edited.withColumn("changes", F.concat("changes", changes))


def apply_language_edits(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    edits: Sequence[LanguageEdit] = UPGRADE_EDITS,
    strict: bool = False,
) -> DataFrame:
    """Apply the edits in order to their target templates, and record their names with the result.

    An edit is applied once per template, even if several of its selectors match, and is skipped if the source records
    it as already applied. Returns the final texts that were added or changed, along with their previous values.
    """
    with editing(spark, source, target) as db:
        pending_edits = get_pending_edits(db, edits)
        templates = db[TEMPLATES].withColumn("changes", F.array().cast(CHANGES_TYPE))
        if pending_edits:
            edits_by_template = (
                _resolve_edit_targets(db, pending_edits, strict)
                .groupBy("id")
                .agg(F.collect_set("edit").alias("chosen"))
            )
            templates = lookup(templates, edits_by_template, "id", one_to_one=True)
            for field in dict.fromkeys(edit.field for edit in pending_edits):
                templates = apply_edits_to_field(
                    templates,
                    field,
                    [edit for edit in pending_edits if edit.field == field],
                )
            db.update(TEMPLATES, templates, changed=is_true(F.size("changes") > 0))
            mark_edits_applied(db, pending_edits)
    # Exploding the column directly would make Spark infer a non-empty filter that parses every map multiple times.
    return templates.select(
        F.col("id").alias("template_id"), F.inline(F.reverse("changes"))
    )
