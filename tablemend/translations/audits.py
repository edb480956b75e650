"""Read-only audits of translation coverage and consistency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.language_maps import BASE_LANGUAGE, translation_get
from tablemend.functions.predicates import is_distinct_from, is_active
from tablemend.sources.schemas import TEMPLATES, TRANSLATIONS
from tablemend.sources.snapshot import Source, open_read_only
from tablemend.translations.fields import (
    BODY,
    NAME,
    explode_by_language,
    get_language_map,
)
from tablemend.translations.rows import TRANSLATION_KEY, is_finished

# Matches a record field referenced by a template, such as object.partner_id.name.
FIELD_PATH_PATTERN = r"(?<![\w.])object(?:\.\w++)++"


def audit_translation_coverage(
    spark: SparkSession, source: Source, languages: Sequence[str] = ("fr_FR", "de_DE")
) -> DataFrame:
    """Count active templates by the translation status of their name and body, per model and language.

    Each text is classified as translated, identical to the English text, falling back to English, or missing.
    """
    templates = open_read_only(spark, source)[TEMPLATES].filter(is_active())
    parsed = templates.withColumns(
        {field: get_language_map(templates, field) for field in (NAME, BODY)}
    )
    language_maps = parsed.unpivot("model", [NAME, BODY], "field", "texts")
    text, base_text = (
        translation_get(F.col("texts"), lang) for lang in (F.col("lang"), BASE_LANGUAGE)
    )
    return (
        language_maps.withColumn("lang", F.explode(F.lit(list(languages))))
        .groupBy("model", "field", "lang")
        .agg(
            F.count_if(text.isNotNull() & is_distinct_from(text, base_text)).alias(
                "translated"
            ),
            F.count_if(text == base_text).alias("same_as_base"),
            F.count_if(text.isNull() & base_text.isNotNull()).alias("falls_back"),
            F.count_if(text.isNull() & base_text.isNull()).alias("missing"),
        )
    )


def audit_template_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Find translated bodies whose field references differ from those in the English body.

    A renamed field is usually updated in only some languages, and the others then fail when the mail is sent.
    Returns the missing and extra field references for each such translation of an active template.
    """

    def extract_field_paths(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(FIELD_PATH_PATTERN), 0)

    def format_difference(left_column: str, right_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_except(left_column, right_column)), ","
        )

    templates = open_read_only(spark, source)[TEMPLATES].filter(is_active())
    bodies = templates.withColumn("texts", get_language_map(templates, BODY))
    bodies = bodies.withColumn(
        "expected", extract_field_paths(translation_get(F.col("texts"), BASE_LANGUAGE))
    )
    return (
        explode_by_language(
            bodies,
            "texts",
            expected=F.col("expected"),
            found=extract_field_paths(F.col("text")),
        )
        .withColumns(
            {
                "lacking": format_difference("expected", "found"),
                "extra": format_difference("found", "expected"),
            }
        )
        .filter(F.concat("lacking", "extra") != "")
        .select("template_id", "lang", "lacking", "extra")
    )


def audit_translation_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find records with conflicting finished translations for the same field and language.

    A language map holds only one of them. Returns the ids of the row kept by the conversion to language maps and of the
    most recently edited row. ``loses_latest`` is true if their texts differ, meaning the latest edit would be lost.
    """
    by_text = (
        open_read_only(spark, source)[TRANSLATIONS]
        .filter(is_finished())
        .groupBy(*TRANSLATION_KEY, "value")
    )
    variants = by_text.agg(
        F.min("id").alias("first_id"),
        F.max(F.struct("write_date", "id")).alias("latest"),
    )
    return (
        variants.groupBy(TRANSLATION_KEY)
        .agg(
            F.count("*").alias("texts"),
            F.min("first_id").alias("kept_id"),
            F.max("latest")["id"].alias("latest_id"),
            (F.max_by("first_id", "latest") != F.min("first_id")).alias("loses_latest"),
        )
        .filter(F.col("texts") > 1)
    )
