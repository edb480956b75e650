"""Helpers for reading and editing translated fields. A stored map is parsed once per row, even across chained edits."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tablemend.functions.language_maps import (
    BASE_LANGUAGE,
    format_language_map,
    parse_language_map,
    language_maps_equal,
    translation_get,
)
from tablemend.operators.mutate import update_where
from tablemend.sources.schemas import TEMPLATE_MODEL
from tablemend.sources.working_copy import PASSTHROUGH_PREFIX

NAME, BODY = "name", "body_html"


def row_name(field: str) -> str:
    """Return the ``name`` value that identifies a template field in the translation table."""
    return f"{TEMPLATE_MODEL},{field}"


def _is_map_column(df: DataFrame, field: str) -> bool:
    return isinstance(df.schema[field].dataType, MapType)


def get_language_map(df: DataFrame, field: str) -> Column:
    """Return the language map of a field stored as JSON or, after the schema upgrade, as a map column.

    Reuses the parsed map cached on the row by an earlier edit, provided the stored value has not changed since.
    """
    if _is_map_column(df, field):
        return F.coalesce(field, F.create_map())
    parsed = parse_language_map(F.col(field))
    last_edit = F.col(PASSTHROUGH_PREFIX + field)
    if PASSTHROUGH_PREFIX + field not in df.columns:
        return parsed
    return F.when(
        last_edit["stored"].eqNullSafe(F.col(field)), last_edit["texts"]
    ).otherwise(parsed)


def get_base_text(df: DataFrame, field: str) -> Column:
    """Return the English text of a field, or null if it is missing."""
    return translation_get(get_language_map(df, field), BASE_LANGUAGE)


def update_language_map(
    df: DataFrame, field: str, before: Column, after: Column, flag: str
) -> DataFrame:
    """Write the map ``after`` to a field, in the field's storage format, on rows where it differs from ``before``."""
    stored_value = after if _is_map_column(df, field) else format_language_map(after)
    return update_where(
        df, ~language_maps_equal(before, after), {field: stored_value}, flag
    )


def edit_field(
    df: DataFrame,
    field: str,
    edit_fn: Callable[[Column], Column],
    condition: Column | None = None,
) -> DataFrame:
    """Apply ``edit_fn`` to the field's language map on rows that match ``condition``.

    Adds the map columns ``before`` and ``after`` and the flag ``edited``. Only maps that changed are rewritten;
    all other stored values, including malformed ones, are preserved byte for byte.
    """
    before, after = F.col("before"), F.col("after")
    edited_map = (
        edit_fn(before)
        if condition is None
        else F.when(condition, edit_fn(before)).otherwise(before)
    )
    with_maps = df.withColumn("before", get_language_map(df, field)).withColumn(
        "after", edited_map
    )
    updated = update_language_map(with_maps, field, before, after, "edited")
    return updated.withColumn(
        PASSTHROUGH_PREFIX + field,
        F.struct(F.col(field).alias("stored"), after.alias("texts")),
    )


def explode_by_language(
    templates: DataFrame, language_map: Column | str, **extra_columns: Column
) -> DataFrame:
    """Explode ``language_map`` into one (template_id, lang, text) row per language, followed by ``extra_columns``."""
    # Exploding the column directly would make Spark infer a non-empty filter that parses every map multiple times.
    exploded = templates.drop("lang").select(
        "*", F.inline(F.map_entries(language_map)).alias("lang", "text")
    )
    return exploded.withColumns(extra_columns).select(
        F.col("id").alias("template_id"), "lang", "text", *extra_columns
    )


def get_stored_texts(templates: DataFrame, field: str) -> DataFrame:
    """Return (template_id, lang, text) for every language stored in a field."""
    return explode_by_language(templates, get_language_map(templates, field))
