"""Data quality checks that must pass before a job publishes its result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.errors import DataError

MAX_ERROR_EXAMPLES = 3


def require_no_rows(violations: DataFrame, message: str) -> None:
    """Raise ``DataError`` with a few sample rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataError(
            f"{message}, such as {[example.asDict() for example in examples]}"
        )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*key).count().filter(F.col("count") > 1)
