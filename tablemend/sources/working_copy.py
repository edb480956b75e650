"""Copy-on-write snapshot updates: jobs write whole tables to new folders, and one manifest commits them atomically."""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.operators.checks import require_no_rows
from tablemend.operators.joins import create_literal_df
from tablemend.operators.mutate import delete_where
from tablemend.session import MAX_CONCURRENT_QUERIES
from tablemend.sources import folders
from tablemend.sources.scratch import observe_counts, new_scratch_path
from tablemend.sources.snapshot import (
    Dataset,
    JobView,
    Snapshot,
    Source,
    load_snapshot,
    list_versions,
    write_manifest,
)

log = logging.getLogger(__name__)

REPORTS = "reports"
# Matches the folder name of a single write: its target version and a random suffix.
DATA_FOLDER_PATTERN = re.compile(r"v\d+-[0-9a-f]{12}")
BUCKET_COLUMN = "bucket"

# Temporary columns with this prefix are passed through to downstream jobs while a table's write is deferred.
PASSTHROUGH_PREFIX = "_carried_"

# Writes a DataFrame as Parquet files to a new folder or its subfolders.
SaveFunction = Callable[[DataFrame, str], None]


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's codec, defaulting to Zstandard because every version stays on disk."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def make_partitioned_writer(*columns: str) -> SaveFunction:
    """Return a function that writes Parquet partitioned by the given columns."""
    return lambda rows, folder: table_writer(rows).partitionBy(*columns).parquet(folder)


@dataclass
class _PendingUpdates:
    """A table with deferred updates. Each change type is either tracked in a flag column or already counted.

    ``intact`` contains the stored table's columns that are known to be unaffected by the updates.
    """

    rows: DataFrame
    schema: StructType
    intact: DataFrame | None = None
    flags: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


class WorkingCopy(JobView):
    """The next version of a folder. Use it as a context manager, which commits unless an error is raised.

    Unmodified tables are referenced rather than copied. Writes are submitted to Spark concurrently so that a small
    report does not leave the cluster idle; reading a table blocks until its write completes. Updates to the tables
    in ``held`` are deferred, and are written together with the first non-deferred update.
    """

    def __init__(self, spark: SparkSession, folder: str, base: Snapshot | None = None):
        folder = folders.qualify_path(spark, folder)
        super().__init__(spark, folder, version=next(list_versions(spark, folder), 0))
        self.job: str | None = None
        self.held: Collection[str] = ()
        self._unwritten: dict[str, _PendingUpdates] = {}
        self._writes: list[Future] = []
        self._journal: list[dict] = []
        self._pool = ThreadPoolExecutor(
            MAX_CONCURRENT_QUERIES, thread_name_prefix="tablemend-write"
        )
        if base is not None:
            self.adopt(base, base.table_names, base.report_names)

    def __enter__(self) -> "WorkingCopy":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._commit()
        finally:
            self._pool.shutdown(cancel_futures=True)

    def __getitem__(self, table: str) -> DataFrame:
        return (
            self._unwritten[table].rows
            if table in self._unwritten
            else super().__getitem__(table)
        )

    def schema(self, table: str) -> StructType:
        return (
            self._unwritten[table].schema
            if table in self._unwritten
            else super().schema(table)
        )

    def dataset(self, table: str) -> Dataset:
        if table in self._unwritten:
            self._write_update(table, self[table], {})
        return super().dataset(table)

    def columns(self, table: str, column_names: Sequence[str]) -> DataFrame:
        pending = self._unwritten.get(table)
        if pending is not None and set(column_names) <= set(pending.intact.columns):
            return pending.intact.select(*column_names)
        return super().columns(table, column_names)

    def layout(self, table: str) -> Mapping[str, Any]:
        return {} if table in self._unwritten else super().layout(table)

    def adopt(
        self, other: Snapshot, tables: Iterable[str] = (), reports: Iterable[str] = ()
    ) -> None:
        """Reference tables and reports from another snapshot without copying their data."""
        self._tables.update({name: other.dataset(name) for name in tables})
        self._reports.update({name: other.report_dataset(name) for name in reports})

    def write(
        self,
        table: str,
        rows: DataFrame,
        columns: Sequence[Column | str] = ("*",),
        **changes: Column,
    ) -> None:
        """Create or replace a table with the given ``columns`` of ``rows``, regardless of its previous schema.

        Each keyword maps a change type to the condition that identifies it; the counts are logged and recorded
        in the manifest. Rows matching ``deleted`` are dropped.
        """
        self._unwritten.pop(table, None)
        self._tables[table] = self._submit(self._prepare(table, rows, columns, changes))

    def update(
        self,
        table: str,
        rows: DataFrame,
        updated_columns: Collection[str] | None = None,
        **changes: Column,
    ) -> None:
        """Like ``write``, but preserve the columns of an existing table. ``rows`` may contain extra columns.

        Passing ``updated_columns`` guarantees that all rows are retained and only those columns change. While the
        update is deferred, jobs that need only other columns then read them from the stored table.
        """
        if table in self.held and set(self[table].columns) <= set(rows.columns):
            self._hold_update(table, rows, changes, updated_columns)
        else:
            self._write_update(table, rows, changes)

    def write_arranged(
        self,
        table: str,
        rows: DataFrame,
        save: SaveFunction,
        build_entry: Callable[[Dataset], Dataset] = lambda dataset: dataset,
    ) -> None:
        """Like ``write``, with a custom layout. ``build_entry`` maps the written dataset to its manifest entry."""
        run_write = self._prepare(table, rows, save=save)
        self._unwritten.pop(table, None)
        self._tables[table] = self._submit(lambda: build_entry(run_write()))

    def write_buckets(
        self,
        table: str,
        rows: DataFrame,
        buckets: int,
        retained_paths: Sequence[str] = (),
    ) -> None:
        """Write ``rows`` partitioned by the ``bucket`` column, reusing ``retained_paths`` for the other buckets."""

        def build_entry(dataset: Dataset) -> Dataset:
            (folder,) = dataset.paths
            new_paths = [
                f"{folder}/{name}"
                for name in folders.list_names(self.spark, folder)
                if name.startswith(BUCKET_COLUMN)
            ]
            return Dataset(
                (*retained_paths, *new_paths),
                rows.drop(BUCKET_COLUMN).schema,
                buckets=buckets,
            )

        self.write_arranged(
            table, rows, make_partitioned_writer(BUCKET_COLUMN), build_entry
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if necessary. Only the new rows are written."""
        existing = self.dataset(table) if table in self else Dataset((), rows=0)
        run_write = self._prepare(table, rows)

        def run_append() -> Dataset:
            appended = run_write()
            if existing.paths and not appended.rows:
                return existing
            total_rows = (
                None if existing.rows is None else existing.rows + appended.rows
            )
            return Dataset(existing.paths + appended.paths, appended.schema, total_rows)

        self._tables[table] = self._submit(run_append)

    def drop_reports(self) -> None:
        """Remove all current reports from this version. Their files remain for the versions that reference them."""
        self._reports.clear()

    def write_report(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        columns: Sequence[Column | str] = ("*",),
        **changes: Column,
    ) -> None:
        """Write a report, replacing any existing report with the same name. See ``write`` for the options."""
        run_write = self._prepare(
            f"{REPORTS}/{name}",
            rows,
            columns,
            changes,
            make_partitioned_writer(*partition_by),
        )
        self._reports[name] = self._submit(run_write)

    def warn(
        self, name: str, findings_df: DataFrame, message: str, strict: bool = False
    ) -> None:
        """Write findings as a report and log a warning if there are any.

        With ``strict``, nothing is written and any finding raises an error.
        """
        if strict:
            require_no_rows(findings_df, message)
            self._reports.pop(name, None)
            return
        run_write = self._prepare(f"{REPORTS}/{name}", findings_df)

        def write_and_warn() -> Dataset:
            dataset = run_write()
            if dataset.rows:
                log.warning(
                    "%s: %d, listed in %s", message, dataset.rows, dataset.paths[0]
                )
            return dataset

        self._reports[name] = self._submit(write_and_warn)

    def warn_about(
        self, name: str, values: Sequence[str], message: str, strict: bool = False
    ) -> None:
        """Like ``warn``, for configured values missing from the data. There is no report if ``values`` is empty."""
        self._reports.pop(name, None)
        if values:
            self.warn(
                name, create_literal_df(self.spark, "value", values), message, strict
            )

    def finish_writes(self) -> list[dict]:
        """Wait for all submitted writes, raising the first error. Return the job, name and counts of each."""
        for future in self._writes:
            future.result()
        return list(self._journal)

    def _hold_update(
        self,
        table: str,
        rows: DataFrame,
        changes: Mapping[str, Column],
        updated_columns: Collection[str] | None,
    ) -> None:
        columns = [
            name
            for name in self[table].columns
            if not name.startswith(PASSTHROUGH_PREFIX)
        ]
        pending = self._unwritten.setdefault(
            table, _PendingUpdates(rows, self.schema(table), self[table])
        )
        pending.intact = (
            pending.intact.select()
            if updated_columns is None
            else pending.intact.drop(*updated_columns)
        )
        for change_type, condition in changes.items():
            flag = pending.flags.setdefault(
                f"{change_type} by {self.job}",
                f"{PASSTHROUGH_PREFIX}{len(pending.flags)}",
            )
            rows = rows.withColumn(flag, condition)
        if "deleted" in changes:
            # Deleted rows are filtered out before the write, so they have to be counted now.
            counts = (
                F.count_if(flag).alias(change_type)
                for change_type, flag in pending.flags.items()
            )
            pending.counts |= rows.agg(*counts).first().asDict()
            rows, pending.flags = (
                delete_where(rows, changes["deleted"]).drop(*pending.flags.values()),
                {},
            )
        pending.rows = rows.select(
            *columns,
            *(name for name in rows.columns if name.startswith(PASSTHROUGH_PREFIX)),
        )

    def _write_update(
        self, table: str, rows: DataFrame, changes: Mapping[str, Column]
    ) -> None:
        columns = self.own_columns(table, rows)
        pending = self._unwritten.pop(table, None) or _PendingUpdates(rows, rows.schema)
        pending_changes = {
            change_type: F.col(flag)
            for change_type, flag in pending.flags.items()
            if flag in rows.columns
        }
        self._tables[table] = self._submit(
            self._prepare(
                table, rows, columns, pending_changes | changes, counted=pending.counts
            )
        )

    def _prepare(
        self,
        name: str,
        rows: DataFrame,
        columns: Sequence[Column | str] = ("*",),
        changes: Mapping[str, Column] | None = None,
        save: SaveFunction = make_partitioned_writer(),
        counted: Mapping[str, int] | None = None,
    ) -> Callable[[], Dataset]:
        """Plan a write to a unique folder and return the function that runs it."""
        changes = changes or {}
        observed_df, observation = observe_counts(rows, **changes)
        output_df = (
            delete_where(observed_df, changes["deleted"])
            if "deleted" in changes
            else observed_df
        ).select(*columns)
        path = f"{self.folder}/{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        job = self.job

        def run_write() -> Dataset:
            save(output_df, path)
            metrics = observation.get | dict(counted or {})
            metrics["rows"] -= metrics.get("deleted", 0)
            self._journal.append({"job": job, "name": name, **metrics})
            log.info(
                "%s wrote %s: %s",
                job or "job",
                name,
                ", ".join(f"{n} {metric}" for metric, n in metrics.items()),
            )
            return Dataset((path,), output_df.schema, metrics["rows"])

        return run_write

    def _submit(self, run_write: Callable[[], Dataset]) -> Future:
        self._writes.append(
            self._pool.submit(
                copy_context().run, inheritable_thread_target(self.spark)(run_write)
            )
        )
        return self._writes[-1]

    def _find(
        self, datasets: Mapping[str, Dataset | Future], kind: str, name: str
    ) -> Dataset:
        dataset = super()._find(datasets, kind, name)
        return dataset.result() if isinstance(dataset, Future) else dataset

    def _commit(self) -> None:
        for table in list(self._unwritten):
            self._write_update(table, self[table], {})
        self.properties["writes"] = self.finish_writes()
        write_manifest(self, self.version + 1)
        self.version += 1
        log.info("committed version %d of %s", self.version, self.folder)


@contextmanager
def editing(
    spark: SparkSession, source: Source, target: str | None = None
) -> Iterator[WorkingCopy]:
    """Open a working copy of ``source`` whose changes are committed as the next version of ``target``.

    The target defaults to a new folder under the shared checkpoint folder. A versioned folder may be its own target,
    in which case its properties are preserved; a plain dump is never written to. If ``source`` is an open working
    copy, as in a migration step, it is reused and its owner is responsible for the commit.
    """
    if isinstance(source, WorkingCopy) and target is None:
        yield source
        return
    base = load_snapshot(spark, source)
    if target is not None and not base.version:
        folders.require_target_outside_source(spark, base.folder, target)
    with WorkingCopy(
        spark, target or new_scratch_path(spark, "output"), base
    ) as working_copy:
        if working_copy.folder == base.folder:
            working_copy.properties.update(base.properties)
        yield working_copy


def write_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, **properties
) -> Snapshot:
    """Commit a new version of a folder that contains only the given tables."""
    with WorkingCopy(spark, folder) as working_copy:
        working_copy.properties.update(properties)
        for name, rows in tables.items():
            working_copy.write(name, rows)
    return load_snapshot(spark, folder)
