"""Apply language edits to the records of any model, regardless of how their translations are stored.

A field is a language map, or a plain column with the English text and translation rows for other languages. The texts
of the selected records are aggregated into maps and edited in that form. Only changed texts are written back, each in
its original storage format.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tablemend.errors import PlanError
from tablemend.functions.language_maps import (
    BASE_LANGUAGE,
    translation_get,
    translation_merge,
    translation_set,
)
from tablemend.functions.predicates import is_distinct_from, is_true
from tablemend.operators.joins import (
    union_with_labels,
    union_tables,
    first_per_key,
    flag_matching,
    keep_matching,
    create_literal_df,
    lookup,
    sparse_lookup,
)
from tablemend.operators.mutate import update_where
from tablemend.operators.names import column_named, unique_column_name
from tablemend.operators.numbering import get_next_id, number_rows
from tablemend.registry.external_ids import resolve
from tablemend.sources.schemas import (
    MODEL_DATA,
    TEMPLATE_MODEL,
    TRANSLATIONS,
    VIEW_MODEL,
)
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Snapshot, Source
from tablemend.sources.working_copy import WorkingCopy, editing
from tablemend.translations.edits import (
    LanguageEdit,
    apply_edits_to_map,
    get_pending_edits,
    mark_edits_applied,
)
from tablemend.translations.fields import NAME, update_language_map, get_language_map
from tablemend.translations.preserve import TranslatedField
from tablemend.translations.rows import TRANSLATION_KEY

EDITED_TEXTS = "edited_texts"
UNEDITABLE_RECORDS = "uneditable_records"

CHANGE_COLUMNS = ["model", "field", "res_id", "lang", "old_text", "text"]


@dataclass(frozen=True)
class RecordEdit(LanguageEdit):
    """A ``LanguageEdit`` scoped to ``models`` (by default, all that have its field). ``ids`` apply to each model."""

    models: tuple[str, ...] = ()

    def concerns(self, field: TranslatedField) -> bool:
        return field.field == self.field and (
            not self.models or field.model in self.models
        )


NAME_FIELDS = (
    TranslatedField(TEMPLATE_MODEL, NAME),
    *(
        TranslatedField(model, NAME, in_rows=True)
        for model in ("account.account", VIEW_MODEL, "ir.rule")
    ),
)

NAME_EDITS = (
    RecordEdit(
        "french names as base", NAME, modules=("l10n_fr", "account"), copy_from="fr_FR"
    ),
    RecordEdit(
        "german names for imports",
        NAME,
        ("de_DE",),
        modules=("__import__",),
        copy_from=BASE_LANGUAGE,
    ),
    RecordEdit(
        "german accounts",
        NAME,
        ("de_DE",),
        modules=("__import__", "l10n_fr"),
        replace=("Account", "Konto"),
    ),
    RecordEdit(
        "manual after-sale tag",
        NAME,
        modules=("account", "self_help"),
        append=" [after-sale: manual]",
    ),
)


def _resolve_edit_targets(
    db: Snapshot, edit: RecordEdit, fields: Sequence[TranslatedField]
) -> DataFrame:
    """Return (edit, xmlid, model, res_id, is_editable) per edit target. Unresolved external ids have a null model."""
    registry_df = db[MODEL_DATA]
    models = [field.model for field in fields if edit.concerns(field)]
    module_records_df = registry_df.filter(F.col("module").isin(*edit.modules))
    target_dfs = [
        module_records_df.select(
            F.concat_ws(".", "module", "name").alias("xmlid"), "model", "res_id"
        )
    ]
    if edit.external_ids:
        resolved_df = resolve(
            create_literal_df(db.spark, "xmlid", edit.external_ids),
            "xmlid",
            registry_df,
        )
        target_dfs.append(resolved_df.select("xmlid", "model", "res_id"))
    for model in models if edit.ids else ():
        ids_df = create_literal_df(db.spark, "res_id", edit.ids)
        target_dfs.append(
            ids_df.withColumns({"xmlid": F.lit(None), "model": F.lit(model)})
        )
    is_editable = F.col("model").isin(*models).alias("is_editable")
    return union_tables(target_dfs).select(
        F.lit(edit.name).alias("edit"), "*", is_editable
    )


def _select_records_to_edit(
    db: WorkingCopy,
    fields: Sequence[TranslatedField],
    edits: Sequence[RecordEdit],
    strict: bool,
) -> DataFrame:
    """(model, res_id, chosen): the names of each existing record's edits. What cannot be edited is reported."""
    targets_df = union_tables(_resolve_edit_targets(db, edit, fields) for edit in edits)
    existing_df = union_with_labels(
        "model",
        {field.model: db[field.table].select("id").toDF("res_id") for field in fields},
    )
    problem = (
        F.when(F.isnull("model"), "unknown_name")
        .when(~F.col("is_editable"), "other_model")
        .when(~F.col("exists"), "missing")
    )
    flagged_df = flag_matching(targets_df, existing_df, ["model", "res_id"], "exists")
    validated_df = materialize(
        flagged_df.select("edit", "xmlid", "model", "res_id", problem.alias("problem"))
    )
    db.warn(
        UNEDITABLE_RECORDS,
        validated_df.dropna(subset="problem"),
        "chosen records that cannot be edited",
        strict,
    )
    grouped_by_record = validated_df.filter(F.isnull("problem")).groupBy(
        "model", "res_id"
    )
    return materialize(grouped_by_record.agg(F.collect_set("edit").alias("chosen")))


def _uses_translation_rows(db: Snapshot, field: TranslatedField) -> bool:
    """Return whether a field still uses translation rows, as a schema upgrade may have migrated it to a map column."""
    return field.in_rows and not isinstance(
        db.schema(field.table)[field.field].dataType, MapType
    )


def _with_texts(
    db: Snapshot, field: TranslatedField, selected_df: DataFrame, languages: set[str]
) -> DataFrame:
    """Return the selected records with their ``texts`` and translation ``row_ids``, both as maps keyed by language."""
    records_df = (
        db.stored(field.table)
        .filter(field.where)
        .select("id", column_named(field.field))
        .toDF("res_id", "own")
    )
    records_df = sparse_lookup(records_df, selected_df, "res_id", "inner")
    if not _uses_translation_rows(db, field):
        empty_row_ids = F.create_map().cast("map<string,bigint>")
        return records_df.withColumns(
            {"texts": get_language_map(records_df, "own"), "row_ids": empty_row_ids}
        )
    row_filter = (
        (F.col("name") == field.row_name)
        & F.col("lang").isin(*languages - {BASE_LANGUAGE})
        & F.isnotnull("value")
    )
    translations_df = keep_matching(
        db[TRANSLATIONS].filter(row_filter), selected_df, "res_id", unique=True
    )
    grouped_by_record = first_per_key(
        translations_df.select("res_id", "lang", "id", "value"), ["res_id", "lang"]
    ).groupBy("res_id")
    maps_df = grouped_by_record.agg(
        *(
            F.map_from_entries(F.collect_list(F.struct("lang", value_col)))
            for value_col in ("value", "id")
        )
    )
    joined_df = lookup(
        records_df,
        maps_df.toDF("res_id", "texts", "row_ids"),
        "res_id",
        one_to_one=True,
    )
    return joined_df.withColumn(
        "texts",
        translation_set(
            F.coalesce("texts", F.create_map()), BASE_LANGUAGE, F.col("own")
        ),
    )


def _changes(
    db: Snapshot,
    field: TranslatedField,
    edits: Sequence[RecordEdit],
    selected_df: DataFrame,
) -> DataFrame:
    """Return a field's new or changed texts, with ``in_row`` and ``row_id`` indicating where to write each one."""
    edits = [edit for edit in edits if edit.concerns(field)]
    languages = {
        lang
        for edit in edits
        for lang in (*edit.languages, edit.copy_from)
        if lang is not None
    }
    records_df = _with_texts(
        db,
        field,
        selected_df.filter(F.col("model") == field.model).drop("model"),
        languages,
    )
    edited_map = apply_edits_to_map(F.col("texts").cast("map<string,string>"), edits)
    lang = F.col("lang")
    texts_df = records_df.select(
        "*", F.inline(F.map_entries(edited_map)).alias("lang", "text")
    ).withColumns(
        {
            "model": F.lit(field.model),
            "field": F.lit(field.field),
            "old_text": translation_get(F.col("texts"), lang),
            "in_row": F.lit(_uses_translation_rows(db, field))
            & (lang != BASE_LANGUAGE),
            "row_id": F.try_element_at("row_ids", lang),
        }
    )
    return texts_df.filter(is_distinct_from(F.col("text"), F.col("old_text"))).select(
        *CHANGE_COLUMNS, "in_row", "row_id"
    )


def _update_records(
    db: WorkingCopy,
    table: str,
    fields: Sequence[TranslatedField],
    changes_df: DataFrame,
) -> None:
    records_df, change_flags = db.stored(table), {}
    for field in fields:
        new_map_col = unique_column_name("texts", records_df)
        flag_col = unique_column_name("edited", records_df)
        grouped_by_record = changes_df.filter(
            (F.col("model") == field.model) & (F.col("field") == field.field)
        ).groupBy("res_id")
        maps_df = grouped_by_record.agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("lang", "text")))
            ).alias(new_map_col)
        )
        records_df = sparse_lookup(records_df, maps_df, {"id": "res_id"})
        if _uses_translation_rows(db, field):
            base_text = translation_get(F.col(new_map_col), BASE_LANGUAGE)
            records_df = update_where(
                records_df, F.isnotnull(new_map_col), {field.field: base_text}, flag_col
            )
        else:
            old_map_col = unique_column_name("before", records_df)
            records_df = records_df.withColumn(
                old_map_col,
                F.when(
                    F.isnotnull(new_map_col), get_language_map(records_df, field.field)
                ),
            )
            merged_map = translation_merge(F.col(old_map_col), F.col(new_map_col))
            records_df = update_language_map(
                records_df, field.field, F.col(old_map_col), merged_map, flag_col
            )
        change_flags[f"{field.field} edited"] = F.col(flag_col)
    db.update(table, records_df, **change_flags)


def _upsert_translation_rows(db: WorkingCopy, changes_df: DataFrame) -> None:
    existing_df = db[TRANSLATIONS]
    row_name = F.concat_ws(",", "model", "field")
    updated_df = sparse_lookup(
        existing_df,
        changes_df.dropna(subset="row_id").select("row_id", "text"),
        {"id": "row_id"},
    )
    updated_df = update_where(updated_df, F.isnotnull("text"), {"value": F.col("text")})
    new_df = changes_df.filter(F.isnull("row_id")).select(
        row_name, "res_id", "lang", "text", F.lit("translated")
    )
    new_df = number_rows(
        new_df.toDF(*TRANSLATION_KEY, "value", "state"),
        TRANSLATION_KEY,
        "id",
        get_next_id(existing_df),
    )
    merged_df = updated_df.unionByName(new_df, allowMissingColumns=True)
    db.update(
        TRANSLATIONS, merged_df, edited=is_true("updated"), inserted=F.isnull("updated")
    )


def _create_empty_changes(spark: SparkSession) -> DataFrame:
    def make_typed_column(name: str) -> Column:
        return F.col("id").cast("bigint" if name == "res_id" else "string").alias(name)

    return spark.range(0).select(*map(make_typed_column, CHANGE_COLUMNS))


def edit_translations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    fields: Sequence[TranslatedField],
    edits: Sequence[RecordEdit],
    strict: bool = False,
) -> DataFrame:
    """Apply language edits to translated fields in order, and mark them as applied, by name, in the output.

    Each edit runs once per record, skips missing texts but not empty ones, and is a no-op if the source marks it as
    applied. Among duplicate translation rows with a non-null value, the oldest is read and updated regardless of state.
    If a language has no such row, a ``translated`` row is inserted. Selected records that are missing or belong to
    another model are reported, or fail the run if ``strict`` is set.
    Returns (model, field, res_id, lang, old_text, text) for the texts that are new or changed after all edits.
    """
    if unmatched_edits := [
        edit.name for edit in edits if not any(map(edit.concerns, fields))
    ]:
        raise PlanError(f"no field is given for the edits {', '.join(unmatched_edits)}")
    with editing(spark, source, target) as db:
        pending_edits = get_pending_edits(db, edits)
        if not pending_edits:
            return _create_empty_changes(spark)
        fields = [
            field
            for field in dict.fromkeys(fields)
            if any(edit.concerns(field) for edit in pending_edits)
        ]
        selected_df = _select_records_to_edit(db, fields, pending_edits, strict)
        db.write_report(
            EDITED_TEXTS,
            union_tables(
                _changes(db, field, pending_edits, selected_df) for field in fields
            ),
        )

        changes_df = db.report(EDITED_TEXTS)
        write_targets = (
            changes_df.select("model", "field", "in_row").distinct().collect()
        )
        edited_fields = [
            field
            for field in fields
            if (field.model, field.field, False) in write_targets
        ]
        for table in dict.fromkeys(field.table for field in edited_fields):
            table_fields = [field for field in edited_fields if field.table == table]
            _update_records(
                db, table, table_fields, changes_df.filter(~F.col("in_row"))
            )
        if any(write_target.in_row for write_target in write_targets):
            _upsert_translation_rows(db, changes_df.filter("in_row"))
        mark_edits_applied(db, pending_edits)
    return changes_df.select(CHANGE_COLUMNS)


def edit_record_names(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    edits: Sequence[RecordEdit] = NAME_EDITS,
    strict: bool = False,
) -> DataFrame:
    """Apply ``edit_translations`` to the names of templates, accounts, views and access rules."""
    return edit_translations(
        spark, source, target, fields=NAME_FIELDS, edits=edits, strict=strict
    ).drop("field")
