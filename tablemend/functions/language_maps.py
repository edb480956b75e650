"""Column expressions for translated fields, stored as JSON objects that map language codes to strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemend.functions.text import UNLIMITED_JSON_OPTIONS, replace_literal

BASE_LANGUAGE = "en_US"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_OPTIONS,
}

# Matches a JSON string, capturing all but the opening quote. Accepting unterminated strings keeps matching linear.
JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
STRING_MARKER = "s"


def parse_language_map(json_col: Column) -> Column:
    """Parse a JSON object of any size into a map of its string entries. Null or any other input gives an empty map.

    For duplicate language keys, the last entry is used. Spark's parser does not distinguish the number 1 from the
    string "1", so every string is first prefixed with a marker. The parser also ignores trailing content after the
    first value, so the input is wrapped in an array, which must parse through to its end.
    """
    marked = F.regexp_replace(json_col, JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')
    parsed = F.from_json(
        F.concat(F.lit("["), marked, F.lit(",null]")),
        "array<map<string,string>>",
        STRICT_JSON_OPTIONS,
    )
    # Bind the array to a lambda variable with a single-element transform so the JSON is parsed only once.
    lang_map = F.transform(
        F.array(parsed),
        lambda arr: F.when(F.size(arr) == 2, _extract_string_members(arr[0])),
    )[0]
    return F.coalesce(lang_map, F.create_map().cast("map<string,string>"))


def _extract_string_members(marked_map: Column) -> Column:
    def should_keep(entry: Column, index: Column) -> Column:
        later_keys = F.slice(F.map_keys(marked_map), index + 2, F.size(marked_map))
        return entry["value"].startswith(STRING_MARKER) & ~F.array_contains(
            later_keys, entry["key"]
        )

    def strip_markers(entry: Column) -> Column:
        return F.struct(
            *(
                F.substr(entry[field], F.lit(len(STRING_MARKER) + 1))
                for field in ("key", "value")
            )
        )

    return F.map_from_entries(
        F.transform(F.filter(F.map_entries(marked_map), should_keep), strip_markers)
    )


def format_language_map(lang_map: Column) -> Column:
    """Serialize a language map to JSON for storage."""
    return F.to_json(lang_map)


def language_maps_equal(left: Column, right: Column) -> Column:
    """Return whether two maps have the same entries, ignoring order."""
    return F.sort_array(F.map_entries(left)) == F.sort_array(F.map_entries(right))


def translation_get(
    lang_map: Column, lang: Column | str, fallback: str | None = None
) -> Column:
    """Return the translation for ``lang``, or else for ``fallback``; null if neither exists."""
    text = F.try_element_at(lang_map, F.lit(lang))
    return (
        text
        if fallback is None
        else F.coalesce(text, translation_get(lang_map, fallback))
    )


def translation_merge(lang_map: Column, updates: Column) -> Column:
    """Upsert ``updates`` into the map. A null value removes its language, and a null ``updates`` map is a no-op."""
    merged = F.map_zip_with(
        lang_map,
        updates,
        lambda lang, old, new: F.when(F.map_contains_key(updates, lang), new).otherwise(
            old
        ),
    )
    return F.coalesce(F.map_filter(merged, lambda _, text: text.isNotNull()), lang_map)


def translation_set(lang_map: Column, lang: str, text: Column) -> Column:
    """Set the translation for one language and keep the others. A null ``text`` removes the language."""
    return translation_merge(lang_map, F.create_map(F.lit(lang), text.cast("string")))


def translation_copy(lang_map: Column, source_lang: str, target_lang: str) -> Column:
    """Overwrite the ``target_lang`` translation with that of ``source_lang``. No-op if the source is missing."""
    return translation_set(
        lang_map,
        target_lang,
        translation_get(lang_map, source_lang, fallback=target_lang),
    )


def translation_replace(
    lang_map: Column, languages: tuple[str, ...], old: str, new: str
) -> Column:
    """Replace a literal substring in the given languages. Missing languages are not added."""
    return F.transform_values(
        lang_map,
        lambda lang, text: F.when(
            lang.isin(*languages), replace_literal(text, old, new)
        ).otherwise(text),
    )
