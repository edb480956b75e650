"""Schema change operations for migrating between versions. All are lossless unless configured otherwise.

Each is called with the rows of its ``table`` after any earlier changes and with the pre-upgrade snapshot. It returns
the updated table, followed by any tables split off from it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.functions.language_maps import (
    BASE_LANGUAGE,
    parse_language_map,
    translation_merge,
)
from tablemend.functions.predicates import any_of, is_distinct_from
from tablemend.operators.joins import first_per_key, lookup
from tablemend.operators.names import unique_column_name
from tablemend.partners.channels import memberships
from tablemend.sources.schemas import (
    MEMBERSHIPS,
    PARTNERS,
    TABLES_WITH_DUPLICATES,
    TRANSLATIONS,
)
from tablemend.sources.snapshot import Snapshot
from tablemend.translations.rows import language_maps

Tables = dict[str, DataFrame]


class SchemaChange(Protocol):
    """Interface that custom schema changes must implement."""

    table: str

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables: ...


def _expand_struct_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        f"{name}.*" if isinstance(rows.schema[name].dataType, StructType) else name
        for name in columns
    ]


def _with_new_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append columns. Unlike ``withColumns``, this never overwrites one; a name collision fails the conversion."""
    return rows.select("*", *(expr.alias(name) for name, expr in columns.items()))


@dataclass(frozen=True)
class RenameColumn:
    """Rename a column. Unlike ``withColumnRenamed``, this fails if the column does not exist."""

    table: str
    old: str
    new: str

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        return {
            self.table: rows.withColumn(self.old, F.col(self.old)).withColumnRenamed(
                self.old, self.new
            )
        }


@dataclass(frozen=True)
class AddColumn:
    """Add a stored column, computed by a SQL expression."""

    table: str
    column: str
    expression: str

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        return {
            self.table: _with_new_columns(rows, {self.column: F.expr(self.expression)})
        }


@dataclass(frozen=True)
class CopyFromParent:
    """Denormalize columns from the parent row that ``key`` references. ``columns`` maps their names to new names."""

    table: str
    key: str
    parent: str
    columns: Mapping[str, str]

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        parent_df = old_db[self.parent].select(
            "id", *(F.col(name).alias(alias) for name, alias in self.columns.items())
        )
        return {self.table: lookup(rows, parent_df, {self.key: "id"})}


@dataclass(frozen=True)
class DeduplicateById:
    """Deduplicate rows that were delivered more than once, keeping one row per id."""

    table: str

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        return {self.table: rows.dropDuplicates(["id"])}


@dataclass(frozen=True)
class SplitTable:
    """Move sparse columns to a new table with one row per id and ``owner`` as its foreign key.

    A row is included if any of the columns is non-null or, when ``only_with`` is set, if that column is non-null.
    """

    table: str
    columns: tuple[str, ...]
    new_table: str
    owner: str
    only_with: str | None = None

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        has_value = any_of(
            map(F.isnotnull, [self.only_with] if self.only_with else self.columns)
        )
        split_df = rows.filter(has_value).select(
            F.col("id").alias(self.owner), *_expand_struct_columns(rows, self.columns)
        )
        deduplicated_df = (
            split_df.dropDuplicates([self.owner])
            if self.table in TABLES_WITH_DUPLICATES
            else split_df
        )
        return {self.table: rows.drop(*self.columns), self.new_table: deduplicated_df}


@dataclass(frozen=True)
class Unnest:
    """Explode an array into a child table with ``owner`` as its foreign key, dropping nulls and keeping duplicates.

    If ``ordered`` is set, each row also gets a 1-based ``position``, and the parent stores the array length in
    ``<column>_count``, which is null for a null array. A missing position indicates a null element.
    """

    table: str
    column: str
    new_table: str
    owner: str
    element: str = "element"
    ordered: bool = True

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        exploded_df = rows.select(
            F.col("id").alias(self.owner),
            F.posexplode(self.column).alias("index", self.element),
        )
        position_cols = [(F.col("index") + 1).alias("position")] if self.ordered else []
        count_cols = (
            {f"{self.column}_count": F.array_size(self.column)} if self.ordered else {}
        )
        value_cols = _expand_struct_columns(exploded_df, [self.element])
        child_df = exploded_df.filter(F.col(self.element).isNotNull()).select(
            self.owner, *position_cols, *value_cols
        )
        return {
            self.table: _with_new_columns(rows, count_cols).drop(self.column),
            self.new_table: child_df,
        }


@dataclass(frozen=True)
class LinkMemberships:
    """Move the partners' channel arrays into the membership link table, which may already contain rows.

    Each array is treated as a set: order and null elements are discarded, and so are duplicates by default.
    """

    table: str = PARTNERS
    keep_repeats: bool = False

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        if not self.keep_repeats:
            return {
                self.table: rows.drop("channel_ids"),
                MEMBERSHIPS: memberships(old_db),
            }
        tables = Unnest(
            self.table,
            "channel_ids",
            MEMBERSHIPS,
            "partner_id",
            "channel_id",
            ordered=False,
        )(rows, old_db)
        if MEMBERSHIPS in old_db:
            tables[MEMBERSHIPS] = tables[MEMBERSHIPS].unionByName(old_db[MEMBERSHIPS])
        return tables


@dataclass(frozen=True)
class ExtractParent:
    """Normalize a column that is repeated for each ``key`` into a parent table (id, name) with one row per key.

    The parent takes its value from the row with the lowest id. Conflicting rows are flagged in ``has_legacy_<column>``
    and keep their original value, which may be null, in ``legacy_<column>``.
    """

    table: str
    key: str
    column: str
    new_table: str

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        canonical_col = unique_column_name("agreed", rows)
        candidates_df = rows.filter(F.col(self.key).isNotNull()).select(
            self.key, "id", F.col(self.column).alias(canonical_col)
        )
        parent_df = first_per_key(candidates_df, self.key).drop("id")
        is_conflict = is_distinct_from(F.col(self.column), F.col(canonical_col))
        legacy_cols = {
            f"has_legacy_{self.column}": is_conflict,
            f"legacy_{self.column}": F.when(is_conflict, F.col(self.column)),
        }
        child_df = _with_new_columns(lookup(rows, parent_df, self.key), legacy_cols)
        return {
            self.table: child_df.drop(self.column, canonical_col),
            self.new_table: parent_df.toDF("id", "name"),
        }


@dataclass(frozen=True)
class ParseLanguageMap:
    """Parse a JSON string column into a typed map. Values that yield an empty map are kept in ``legacy_<column>``."""

    table: str
    column: str

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        legacy_col = f"legacy_{self.column}"
        parsed_df = _with_new_columns(rows, {legacy_col: F.col(self.column)})
        parsed_df = parsed_df.withColumn(
            self.column, parse_language_map(F.col(self.column))
        )
        return {
            self.table: parsed_df.withColumn(
                legacy_col, F.when(F.size(self.column) == 0, F.col(legacy_col))
            )
        }


@dataclass(frozen=True)
class MakeTranslatable:
    """Add a language map ``<column>_texts`` built from the column's value (as English) and its translation rows.

    With ``in_place``, the map replaces the original column instead.
    """

    table: str
    column: str
    model: str
    in_place: bool = False

    def __call__(self, rows: DataFrame, old_db: Snapshot) -> Tables:
        translations_df = language_maps(
            old_db[TRANSLATIONS].filter(F.col("name") == f"{self.model},{self.column}")
        )
        translations_col = unique_column_name("folded", rows)
        joined_df = lookup(
            rows,
            translations_df.select("res_id", F.col("texts").alias(translations_col)),
            {"id": "res_id"},
        )
        base_map = F.when(
            F.col(self.column).isNotNull(),
            F.create_map(F.lit(BASE_LANGUAGE), self.column),
        )
        merged_map = F.coalesce(
            translation_merge(F.col(translations_col), base_map), base_map
        )
        if self.in_place:
            return {
                self.table: joined_df.withColumn(self.column, merged_map).drop(
                    translations_col
                )
            }
        return {
            self.table: _with_new_columns(
                joined_df, {f"{self.column}_texts": merged_map}
            ).drop(translations_col)
        }
