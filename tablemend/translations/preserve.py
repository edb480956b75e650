"""Back up and restore translated fields, stored as maps or translation rows, that an upgrade would otherwise lose."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.language_maps import (
    BASE_LANGUAGE,
    translation_get,
    translation_merge,
    translation_set,
)
from tablemend.operators.checks import require_no_rows
from tablemend.operators.joins import (
    union_tables,
    drop_matching,
    first_per_key,
    flag_matching,
    lookup,
)
from tablemend.operators.names import unique_column_name
from tablemend.operators.numbering import get_next_id, number_rows
from tablemend.sources.schemas import TEMPLATE_MODEL, TRANSLATIONS, model_to_table
from tablemend.sources.snapshot import Snapshot, Source
from tablemend.sources.working_copy import WorkingCopy, editing
from tablemend.translations.backup import SAVED_LANGUAGES
from tablemend.translations.fields import (
    BODY,
    NAME,
    update_language_map,
    get_language_map,
)
from tablemend.translations.rows import TRANSLATION_KEY

SAVED_FIELDS = "saved_translated_fields"
TEXT_KEY = ["table_name", "field", "res_id", "lang"]


@dataclass(frozen=True)
class TranslatedField:
    """A translated column, limited to the records that match the SQL predicate ``where``.

    The column holds a language map or, if ``in_rows`` is set, the English text, with translations in a separate table.
    """

    model: str
    field: str
    in_rows: bool = False
    where: str = "true"

    @property
    def table(self) -> str:
        return model_to_table(self.model)

    @property
    def row_name(self) -> str:
        return f"{self.model},{self.field}"

    def owns_text(self) -> Column:
        return (F.col("table_name") == self.table) & (F.col("field") == self.field)


TRANSLATED_FIELDS = (
    TranslatedField(TEMPLATE_MODEL, NAME, where="active"),
    TranslatedField(TEMPLATE_MODEL, BODY, where="active"),
    TranslatedField("account.account", "name", in_rows=True),
)


def _aggregate_to_maps(texts_df: DataFrame, output_col: str) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("lang", "text")))
    return texts_df.groupBy(F.col("res_id").alias("id")).agg(
        F.map_from_entries(entries).alias(output_col)
    )


def _load_language_maps(
    db: Snapshot, field: TranslatedField, languages: Sequence[str]
) -> DataFrame:
    """Return (id, texts) for a field. Duplicate translation rows resolve to the oldest non-empty one, in any state."""
    records_df = (
        db.stored(field.table)
        .filter(field.where)
        .select("id", F.col(field.field).alias("own"))
    )
    if not field.in_rows:
        return records_df.select(
            "id", get_language_map(records_df, "own").alias("texts")
        )
    row_filter = (
        (F.col("name") == field.row_name)
        & F.col("lang").isin(*languages)
        & (F.col("value") != "")
    )
    translations_df = (
        db[TRANSLATIONS]
        .filter(row_filter)
        .select("res_id", "lang", "id", F.col("value").alias("text"))
    )
    joined_df = lookup(
        records_df,
        _aggregate_to_maps(first_per_key(translations_df, ["res_id", "lang"]), "texts"),
        "id",
        one_to_one=True,
    )
    texts = F.coalesce("texts", F.create_map())
    return joined_df.select(
        "id", translation_set(texts, BASE_LANGUAGE, F.col("own")).alias("texts")
    )


def resolve_texts_with_fallback(
    db: Snapshot, fields: Sequence[TranslatedField], languages: Sequence[str]
) -> DataFrame:
    """Return (table_name, field, res_id, lang, text, fallback) with each field's effective text per language.

    Missing translations fall back to English. Records without an English text are excluded.
    """
    texts, lang = F.col("texts"), F.col("lang")
    exploded_lang = F.explode(
        F.when(
            F.map_contains_key(texts, BASE_LANGUAGE),
            F.lit(list(dict.fromkeys(languages))),
        )
    )
    resolved_cols = (
        translation_get(texts, lang, fallback=BASE_LANGUAGE),
        translation_get(texts, lang).isNull(),
    )
    return union_tables(
        _load_language_maps(db, field, languages)
        .select("*", exploded_lang.alias("lang"))
        .select(F.lit(field.table), F.lit(field.field), "id", lang, *resolved_cols)
        .toDF(*TEXT_KEY, "text", "fallback")
        for field in fields
    )


def save_translated_fields(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fields: Sequence[TranslatedField] = TRANSLATED_FIELDS,
    languages: Sequence[str] = SAVED_LANGUAGES,
) -> DataFrame:
    """Save translated fields with one row per record and language, in a dataset partitioned by table and field."""
    with editing(spark, source, target) as db:
        db.write_report(
            SAVED_FIELDS,
            resolve_texts_with_fallback(db, fields, languages),
            partition_by=["table_name", "field"],
        )
    return db.report(SAVED_FIELDS).select(*TEXT_KEY, "text", "fallback")


def _restore_maps(
    db: WorkingCopy, table: str, fields: Sequence[TranslatedField], saved_df: DataFrame
) -> None:
    records_df, change_flags = db.stored(table), {}
    for field in fields:
        old_map_col = unique_column_name("before", records_df)
        new_map_col = unique_column_name("update", records_df)
        records_df = lookup(
            records_df,
            _aggregate_to_maps(saved_df.filter(field.owns_text()), new_map_col),
            "id",
            one_to_one=True,
        )
        records_df = records_df.withColumn(
            old_map_col, get_language_map(records_df, field.field)
        )
        records_df = records_df.withColumn(
            new_map_col, translation_merge(F.col(old_map_col), F.col(new_map_col))
        )
        flag_col = change_flags[f"{field.field} restored"] = unique_column_name(
            "restored", records_df
        )
        records_df = update_language_map(
            records_df, field.field, F.col(old_map_col), F.col(new_map_col), flag_col
        )
    db.update(
        table,
        records_df,
        **{change: F.col(flag_col) for change, flag_col in change_flags.items()},
    )


def _restore_rows(
    db: WorkingCopy, fields: Sequence[TranslatedField], saved_df: DataFrame
) -> None:
    translations_df = saved_df.filter(F.col("lang") != BASE_LANGUAGE).withColumnRenamed(
        "text", "value"
    )
    new_df = union_tables(
        translations_df.filter(field.owns_text()).select(
            F.lit(field.row_name).alias("name"), "res_id", "lang", "value"
        )
        for field in fields
    )
    new_df = number_rows(new_df, TRANSLATION_KEY, "id", get_next_id(db[TRANSLATIONS]))
    is_restored_field = F.col("name").isin([field.row_name for field in fields])
    existing_df = flag_matching(
        db[TRANSLATIONS],
        new_df,
        TRANSLATION_KEY,
        "replaced",
        unique=True,
        where=is_restored_field,
    )
    merged_df = existing_df.unionByName(
        new_df.withColumn("state", F.lit("translated")), allowMissingColumns=True
    )
    db.update(
        TRANSLATIONS,
        merged_df,
        deleted=F.col("replaced"),
        inserted=F.isnull("replaced"),
    )


def restore_translated_fields(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fields: Sequence[TranslatedField] = TRANSLATED_FIELDS,
    languages: Sequence[str] = SAVED_LANGUAGES,
) -> DataFrame:
    """Restore each saved text into its language map, or as one ``translated`` row that replaces any existing rows.

    Fails before writing if any of a record's texts is missing from the backup. Returns the effective texts of the
    restored tables, and whether each was a fallback when it was saved.
    """
    with editing(spark, source, target) as db:
        saved_df = db.report(SAVED_FIELDS).filter(
            F.col("lang").isin(*languages) & F.col("text").isNotNull()
        )
        required_keys_df = resolve_texts_with_fallback(db, fields, languages).select(
            TEXT_KEY
        )
        require_no_rows(
            drop_matching(required_keys_df, saved_df, TEXT_KEY, unique=True),
            "saved translations are missing",
        )
        map_fields, row_fields = (
            [field for field in fields if field.in_rows == in_rows]
            for in_rows in (False, True)
        )
        for table in dict.fromkeys(field.table for field in map_fields):
            _restore_maps(
                db,
                table,
                [field for field in map_fields if field.table == table],
                saved_df,
            )
        if row_fields:
            _restore_rows(db, row_fields, saved_df)
    return (
        resolve_texts_with_fallback(db, fields, languages)
        .drop("fallback")
        .join(saved_df.drop("text"), TEXT_KEY)
    )
