"""Sorted and clustered table layouts that speed up queries while remaining readable as plain Parquet."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.operators.names import column_named, unique_column_name, quote_identifier
from tablemend.sources import folders
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Dataset, Snapshot
from tablemend.sources.working_copy import WorkingCopy, table_writer

ROW_GROUP_ROWS = 1 << 16

SORTING, CLUSTERING = "sorting", "clustering"
BUCKETED, HOT = "bucketed", "hot"

# Maps the layout type (sorting or clustering) to its settings. Empty for a table that has neither.
TableLayout = Mapping[str, Mapping]


def write_sorted(
    db: WorkingCopy,
    table: str,
    rows: DataFrame,
    columns: Sequence[str],
    row_group_rows: int = ROW_GROUP_ROWS,
) -> None:
    """Write a table sorted by ``columns`` to enable data skipping for filters on the leading column.

    Each file is sorted and split into row groups, for which Parquet records min/max statistics. There is no shuffle,
    so even a heavily skewed value cannot overload a single task.
    """

    def save(sorted_df: DataFrame, folder: str) -> None:
        table_writer(sorted_df).option(
            "parquet.block.row.count.limit", row_group_rows
        ).parquet(folder)

    build_metadata = partial(
        replace,
        layout={SORTING: {"columns": list(columns), "row_group_rows": row_group_rows}},
    )
    db.write_arranged(
        table,
        rows.sortWithinPartitions(*map(column_named, columns)),
        save,
        build_metadata,
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table leaves its files in place.
    """
    name = f"tablemend_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class Clustering:
    """A Spark bucketing spec with a ``key`` and a number of ``buckets``. Grouping or joining by key needs no shuffle.

    Each bucket is read by a single task. To avoid skew, rows with a hot key (one that would fill over half a bucket)
    are stored in separate unbucketed files that any number of tasks can read. A ``unique`` key has no hot values.
    """

    key: str
    buckets: int
    unique: bool = False

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows to bucket and any hot-key rows. The hot keys, fewer than two per bucket, are broadcast."""
        hot_rows = None
        if not self.unique:
            hot_key_col = unique_column_name("hot", rows)
            count_col = unique_column_name("size", rows)
            counts = rows.groupBy(F.col(self.key).alias(hot_key_col)).agg(
                F.count("*").alias(count_col)
            )
            hot = materialize(
                counts.filter(
                    F.col(count_col) > max(rows.count() / self.buckets / 2, 1)
                ).drop(count_col)
            )
            if not hot.isEmpty():
                cond = F.col(self.key).eqNullSafe(F.col(hot_key_col))
                rows, hot_rows = rows.join(F.broadcast(hot), cond, "anti"), rows.join(
                    F.broadcast(hot), cond, "semi"
                )
        return rows.repartition(self.buckets, self.key), hot_rows

    def save(self, rows: DataFrame, folder: str, hot_rows: DataFrame | None) -> None:
        with _temporary_catalog_table(rows.sparkSession) as name:
            writer = (
                table_writer(rows).bucketBy(self.buckets, self.key).sortBy(self.key)
            )
            writer.saveAsTable(
                name,
                "parquet",
                path=folders.qualify_path(rows.sparkSession, f"{folder}/{BUCKETED}"),
            )
        if hot_rows is not None:
            table_writer(hot_rows).parquet(f"{folder}/{HOT}")

    def paths(self, spark: SparkSession, folder: str) -> tuple[str, ...]:
        """Return the path of the bucketed data, followed by the path of the hot-key data if it exists."""
        return tuple(
            path
            for path in (f"{folder}/{BUCKETED}", f"{folder}/{HOT}")
            if folders.exists(spark, path)
        )

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> list[DataFrame]:
        bucketed_path, *hot_paths = paths
        location = (
            folders.qualify_path(spark, bucketed_path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_catalog_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({quote_identifier(self.key)}) "
                f"SORTED BY ({quote_identifier(self.key)}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return [
                spark.table(name),
                *(spark.read.schema(schema).parquet(path) for path in hot_paths),
            ]


def materialize_clustered(
    rows: DataFrame, folder: str, clustering: Clustering
) -> list[DataFrame]:
    """Write ``rows`` to a new folder, clustered by key, and read them back as DataFrames with disjoint keys."""
    regular_rows, hot_rows = clustering.split(rows)
    clustering.save(regular_rows, folder, hot_rows)
    return clustering.read(
        rows.sparkSession, clustering.paths(rows.sparkSession, folder), rows.schema
    )


def write_clustered(
    db: WorkingCopy, table: str, clustering: Clustering, rows: DataFrame | None = None
) -> None:
    """Rewrite a table clustered by key, from ``rows`` if given. The clustering lasts until a job modifies the table."""
    rows = db.stored(table) if rows is None else rows
    regular_rows, hot_rows = clustering.split(rows)

    def build_metadata(written: Dataset) -> Dataset:
        paths = clustering.paths(db.spark, *written.paths)
        return Dataset(
            paths, written.schema, rows.count(), layout={CLUSTERING: asdict(clustering)}
        )

    db.write_arranged(
        table, regular_rows, partial(clustering.save, hot_rows=hot_rows), build_metadata
    )


def get_table_layout(db: Snapshot, table: str) -> TableLayout:
    """Return the layout settings needed to copy a table. Key ranges are omitted, as the next merge rebuilds them."""
    return {
        kind: settings
        for kind, settings in db.layout(table).items()
        if kind in (SORTING, CLUSTERING)
    }


def write_with_layout(
    db: WorkingCopy, table: str, rows: DataFrame, layout: TableLayout
) -> None:
    """Write a copied table with the original's layout to preserve query performance."""
    if CLUSTERING in layout:
        write_clustered(db, table, Clustering(**layout[CLUSTERING]), rows)
    elif SORTING in layout:
        write_sorted(db, table, rows, **layout[SORTING])
    else:
        db.write(table, rows)


def split_by_key(db: Snapshot, table: str, key: str) -> list[DataFrame]:
    """Read a table as DataFrames with disjoint keys. If it is clustered by ``key``, the first is a bucketed table."""
    clustering = db.layout(table).get(CLUSTERING)
    if clustering is None or clustering["key"] != key:
        return [db[table]]
    return Clustering(**clustering).read(
        db.spark, db.dataset(table).paths, db.schema(table)
    )
