"""A snapshot is a consistent set of Parquet tables in one folder.

A *plain dump* has one ``<table>.parquet`` per table. A folder written by jobs also has numbered manifests under
``_manifests``, each listing the data folders of one complete version. Readers use the latest manifest, so partial
output from an interrupted run is never visible and nothing ever has to be overwritten or deleted.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.errors import SnapshotError
from tablemend.operators.names import column_named, unique_column_name
from tablemend.sources import folders
from tablemend.sources.schemas import TABLE_SCHEMAS, TABLE_KEYS, declared_schema

MAINTENANCE = "maintenance"


@dataclass(frozen=True)
class Dataset:
    """Storage metadata for a table or report. Schema and row count are unknown for tables in a plain dump.

    A table with ``buckets`` has one path per non-empty bucket. ``layout`` describes any other physical layout,
    for readers that can take advantage of it.
    """

    paths: tuple[str, ...]
    schema: StructType | None = None
    rows: int | None = None
    buckets: int | None = None
    layout: Mapping[str, Any] = field(default_factory=dict)


class Snapshot:
    """One version of a database: its tables, the reports written by jobs, and free-form properties."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, Dataset] | None = None,
        reports: Mapping[str, Dataset] | None = None,
        properties: Mapping[str, Any] | None = None,
        version: int = 0,
    ):
        self.spark = spark
        self.folder = folder
        self.version = version
        self.properties = dict(properties or {})
        self._tables = dict(tables or {})
        self._reports = dict(reports or {})
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    @property
    def table_names(self) -> list[str]:
        return list(self._tables)

    @property
    def database_tables(self) -> list[str]:
        """All tables of a committed version, or only the known tables of a plain dump, which may contain other files."""
        return [table for table in self._tables if self.version or table in TABLE_KEYS]

    @property
    def report_names(self) -> list[str]:
        return list(self._reports)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __getitem__(self, table: str) -> DataFrame:
        return self.stored(table)

    def stored(self, table: str) -> DataFrame:
        """Read a table with all of its columns under their stored names."""
        return self._read(self.dataset(table).paths, self.schema(table))

    def columns(self, table: str, column_names: Sequence[str]) -> DataFrame:
        """Select the given columns from a table."""
        return self[table].select(*column_names)

    def report(self, name: str) -> DataFrame:
        """Read a report, such as audit findings or quarantined records."""
        dataset = self.report_dataset(name)
        return self._read(dataset.paths, dataset.schema)

    def dataset(self, table: str) -> Dataset:
        return self._find(self._tables, "table", table)

    def layout(self, table: str) -> Mapping[str, Any]:
        return self.dataset(table).layout

    def report_dataset(self, name: str) -> Dataset:
        return self._find(self._reports, "report", name)

    def schema(self, table: str) -> StructType:
        """Return a table's recorded schema or, for a plain dump, its declared columns plus any extra columns."""
        dataset = self.dataset(table)
        if dataset.schema is not None:
            return dataset.schema
        actual = _read_parquet_schema(
            self.spark,
            dataset.paths[0],
            folders.get_modification_time(self.spark, dataset.paths[0]),
        )
        if table not in TABLE_SCHEMAS:
            return actual
        self._require_declared_columns(table, actual)
        declared = declared_schema(table)
        return StructType(
            [
                *declared,
                *(column for column in actual if column.name not in declared.names),
            ]
        )

    def restricted_to(
        self, tables: Iterable[str], reports: Iterable[str] | None = None
    ) -> "Snapshot":
        """Return a snapshot of the given tables and reports (all reports by default).

        Later changes to a working copy do not affect the result.
        """
        selected_reports = {
            name: self.report_dataset(name)
            for name in (self.report_names if reports is None else reports)
        }
        return Snapshot(
            self.spark,
            self.folder,
            {name: self.dataset(name) for name in tables},
            selected_reports,
        )

    def emptied(self) -> "Snapshot":
        """Return a snapshot with the same tables, reports and schemas, but no rows."""
        tables = {name: Dataset((), self.schema(name), 0) for name in self.table_names}
        reports = {
            name: Dataset((), self.report_dataset(name).schema, 0)
            for name in self.report_names
        }
        return Snapshot(self.spark, self.folder, tables, reports)

    def require(self, tables: Iterable[str]) -> None:
        """Raise ``SnapshotError`` unless the tables exist with all their declared columns."""
        for table in tables:
            self._require_declared_columns(table, self.schema(table))

    def _require_declared_columns(self, table: str, actual_schema: StructType) -> None:
        declared = declared_schema(table).names if table in TABLE_SCHEMAS else []
        missing = [column for column in declared if column not in actual_schema.names]
        if missing:
            raise SnapshotError(
                f"table {table} in {self.folder} lacks the columns {', '.join(missing)}"
            )

    def _find(self, datasets: Mapping[str, Dataset], kind: str, name: str) -> Dataset:
        if name not in datasets:
            raise SnapshotError(f"{self.folder} has no {kind} {name}")
        return datasets[name]

    def _read(self, paths: tuple[str, ...], schema: StructType) -> DataFrame:
        """Read Parquet paths and memoize the DataFrame. Data folders are immutable, so one file listing is enough."""
        if not paths or paths not in self._opened:
            self._opened[paths] = self.spark.read.schema(schema).parquet(*paths)
        return self._opened[paths]


class JobView(Snapshot):
    """A view of a snapshot for jobs, with each table's undeclared columns packed into a single struct.

    This prevents name collisions with a job's temporary columns or with the columns of a joined table.
    """

    def __getitem__(self, table: str) -> DataFrame:
        df, (struct_name, extra_columns) = self.stored(table), self._packing(table)
        if not extra_columns:
            return df
        return df.withColumn(
            struct_name, F.struct(*map(column_named, extra_columns))
        ).drop(*extra_columns)

    def own_columns(self, table: str, df: DataFrame) -> list[Column]:
        """Return the column expressions that project ``df`` back to the table's stored schema."""
        struct_name, extra_columns = self._packing(table)
        packed_columns = extra_columns if struct_name in df.columns else []
        names = self.schema(table).names
        return [
            (
                F.col(struct_name)[name].alias(name)
                if name in packed_columns
                else column_named(name)
            )
            for name in names
        ]

    def _packing(self, table: str) -> tuple[str, list[str]]:
        schema = self.schema(table)
        declared = (
            declared_schema(table).names if table in TABLE_SCHEMAS else schema.names
        )
        return unique_column_name("further", schema), [
            name for name in schema.names if name not in declared
        ]


Source = str | Snapshot


@lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, path: str, modified_at: int
) -> StructType:
    """Read the schema from a Parquet footer, cached by path and modification time.

    Needed to detect missing columns, which Spark would otherwise fill with nulls.
    """
    return spark.read.parquet(path).schema


def load_snapshot(spark: SparkSession, source: Source) -> Snapshot:
    """Load the current version of a folder. An already loaded snapshot is returned unchanged."""
    if isinstance(source, Snapshot):
        return source
    folder = folders.qualify_path(spark, source)
    current = load_latest_version(spark, folder)
    if current is None:
        names = [
            name
            for name in folders.list_names(spark, folder)
            if name.endswith(".parquet")
        ]
        tables = {
            name.removesuffix(".parquet"): Dataset((f"{folder}/{name}",))
            for name in names
        }
        return Snapshot(spark, folder, tables)
    if current.properties.get(MAINTENANCE):
        raise SnapshotError(f"{folder} is under maintenance")
    return current


def open_read_only(spark: SparkSession, source: Source) -> JobView:
    """Open ``source`` for a read-only job."""
    db = load_snapshot(spark, source)
    if isinstance(db, JobView):
        return db
    return JobView(spark, db.folder, db._tables, db._reports, db.properties, db.version)


def load_latest_version(spark: SparkSession, folder: str) -> Snapshot | None:
    """Load the latest committed version of a folder, or return None if there is none."""
    return next(versions(spark, folder), None)


def versions(spark: SparkSession, folder: str) -> Iterator[Snapshot]:
    """Yield the committed versions of a folder, newest first."""
    folder = folders.qualify_path(spark, folder)
    for version in list_versions(spark, folder):
        manifest = json.loads(folders.read_text(spark, _manifest_path(folder, version)))
        tables, reports = (
            {
                name: _dataset_from_json(folder, entry)
                for name, entry in manifest[kind].items()
            }
            for kind in ("tables", "reports")
        )
        yield Snapshot(spark, folder, tables, reports, manifest["properties"], version)


def list_versions(spark: SparkSession, folder: str) -> Iterator[int]:
    """Return the committed version numbers of a folder, newest first."""
    return (
        int(name.removesuffix(".json"))
        for name in folders.iter_names_descending(spark, f"{folder}/_manifests/*.json")
    )


def write_manifest(snapshot: Snapshot, version: int) -> None:
    """Write the manifest that publishes ``snapshot`` as a version of its folder."""
    folder = snapshot.folder
    manifest = {
        "properties": snapshot.properties,
        "tables": {
            name: _dataset_to_json(folder, snapshot.dataset(name))
            for name in snapshot.table_names
        },
        "reports": {
            name: _dataset_to_json(folder, snapshot.report_dataset(name))
            for name in snapshot.report_names
        },
    }
    folders.create_text(
        snapshot.spark, _manifest_path(folder, version), json.dumps(manifest, indent=1)
    )


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/_manifests/{version:08d}.json"


def _dataset_to_json(folder: str, dataset: Dataset) -> dict[str, Any]:
    """Serialize a dataset to a manifest entry. Paths inside the folder are relative, so the folder can be moved."""
    return {
        "rows": dataset.rows,
        "buckets": dataset.buckets,
        "layout": dataset.layout,
        "paths": [path.replace(f"{folder}/", "./", 1) for path in dataset.paths],
        "schema": dataset.schema.json() if dataset.schema is not None else None,
    }


def _dataset_from_json(folder: str, entry: Mapping[str, Any]) -> Dataset:
    paths = tuple(
        folder + path[1:] if path.startswith("./") else path for path in entry["paths"]
    )
    schema = (
        StructType.fromJson(json.loads(entry["schema"])) if entry["schema"] else None
    )
    return Dataset(
        paths, schema, entry["rows"], entry.get("buckets"), entry.get("layout", {})
    )
