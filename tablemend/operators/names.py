"""Names for working columns that leave a table's own columns alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unique_column_name(stem: str, *tables: DataFrame | StructType) -> str:
    """A column name made from ``stem`` that none of the tables uses, in any letter case."""
    taken = {
        column.lower()
        for table in tables
        for column in getattr(table, "schema", table).names
    }
    name = f"_{stem}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def quote_identifier(name: str) -> str:
    """A name as SQL spells it, even if it has dots or backticks in it."""
    return f"`{name.replace('`', '``')}`"


def column_named(name: str) -> Column:
    """The column with exactly this name."""
    return F.col(quote_identifier(name))
