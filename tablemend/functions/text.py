"""Column helpers for literal string replacement, escaping and parsing."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to escape in HTML text and attribute values. The ampersand comes first to avoid double escaping.
HTML_ENTITIES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#x27;"),
)

# By default, Spark's JSON parser treats very long strings and numbers and very deep nesting as malformed.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)


def build_label(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Returns null if any part is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def replace_literal(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` in one pass, including matches inside longer words."""
    return F.replace(text, F.lit(old), F.lit(new))


def count_literal(text: Column, substring: str) -> Column:
    """Count the non-overlapping occurrences of ``substring``."""
    return (
        (F.length(text) - F.length(replace_literal(text, substring, "")))
        / len(substring)
    ).cast("int")


def replace_in_order(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply replacements sequentially, each to the output of the previous one."""
    for old, new in replacements:
        text = replace_literal(text, old, new)
    return text


def remap_values(
    value: Column, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Map values to literals or columns. Unmapped values and nulls become ``otherwise``."""
    case_expr = F.when(F.lit(False), None)
    for old, new in mapping.items():
        case_expr = case_expr.when(value == old, new)
    return case_expr.otherwise(otherwise)


def rewrite_by_rules(
    text: Column, scope: Column, rules: Mapping[str, Iterable[tuple[str, str]]]
) -> Column:
    """Apply the ordered replacements that ``rules`` lists for the row's ``scope``."""
    return remap_values(
        scope,
        {name: replace_in_order(text, pairs) for name, pairs in rules.items()},
        text,
    )


def escape_html(text: Column) -> Column:
    """Escape a string for use in HTML text or a quoted attribute."""
    return replace_in_order(text, HTML_ENTITIES)


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Return the substrings before and after the first separator. Both are null if it is not found."""
    has_separator = text.contains(separator)
    remainder = F.substr(text, F.instr(text, separator) + len(separator))
    return F.when(has_separator, F.substring_index(text, separator, 1)), F.when(
        has_separator, remainder
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(content.cast("string"))


def parse_id(token: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits, which always fits in a bigint. Returns null for any other input."""
    return F.when(token.rlike(r"\A[0-9]{1,18}\z"), token.try_cast("bigint"))
