"""Column predicates that follow the application's null semantics."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Check whether a condition or flag is true, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all of the columns are non-null."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty."""
    return is_true(text != "")


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def is_active() -> Column:
    """Check whether a row is active. Jobs include archived rows unless documented otherwise."""
    return F.col("active").eqNullSafe(True)


def is_archived() -> Column:
    """Check whether a row is archived, meaning ``active`` is false or null."""
    return ~is_active()


def matches_pattern(text: Column, pattern: str, anchored: bool = True) -> Column:
    """Match a LIKE pattern in which only ``%`` (zero or more characters) and ``_`` (exactly one) are special.

    Substring checks on the literal fragments run first, so nearly all rows skip the much slower LIKE match.
    """
    escaped = pattern.replace("\\", "\\\\")
    prefilters = [text.contains(fragment) for fragment in re.findall("[^%_]+", pattern)]
    return is_true(
        reduce(
            operator.and_,
            [*prefilters, text.like(escaped if anchored else f"%{escaped}%")],
        )
    )


def contains_any_ignore_case(text: Column, words: Iterable[str]) -> Column:
    """Check whether the string contains any of the words. Case-insensitive for ASCII letters only."""
    alternatives = "|".join(re.escape(word) for word in words)
    return is_true(text.rlike(f"(?i){alternatives}")) if alternatives else F.lit(False)
