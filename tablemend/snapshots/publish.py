"""Export a database and deploy the export over an existing snapshot."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablemend.errors import DataError
from tablemend.operators.joins import union_with_labels
from tablemend.snapshots.profile import profile_tables
from tablemend.sources import folders
from tablemend.sources.layouts import get_table_layout, write_with_layout
from tablemend.sources.scratch import new_scratch_path
from tablemend.sources.snapshot import (
    MAINTENANCE,
    Snapshot,
    Source,
    load_latest_version,
    load_snapshot,
)
from tablemend.sources.working_copy import WorkingCopy


def copy_tables(
    db: Snapshot, folder: str, tables: Sequence[str] | None = None, **properties
) -> Snapshot:
    """Write a self-contained copy of ``tables`` (default: all), with their row counts in the manifest.

    Sorting and clustering are preserved.
    """
    with WorkingCopy(db.spark, folder) as working_copy:
        working_copy.properties.update(properties)
        for table in tables or db.table_names:
            write_with_layout(
                working_copy, table, db.stored(table), get_table_layout(db, table)
            )
    return load_snapshot(db.spark, folder)


def verify_export(export: Snapshot) -> None:
    """Raise an error unless every table is readable and its row count matches the manifest."""
    labeled_df = union_with_labels(
        "table_name", {table: export[table].select() for table in export.table_names}
    )
    row_counts = dict(labeled_df.groupBy("table_name").count().collect())
    mismatched = [
        table
        for table in export.table_names
        if row_counts.get(table, 0) != export.dataset(table).rows
    ]
    if mismatched:
        raise DataError(
            f"the export in {export.folder} does not have the listed rows of {', '.join(mismatched)}"
        )


@contextmanager
def under_maintenance(spark: SparkSession, folder: str) -> Iterator[None]:
    """Reject reads until the next version is committed. If the block fails, roll back to the previous content."""
    previous = load_latest_version(spark, folder) or load_snapshot(spark, folder)

    def set_maintenance_mode(enabled: bool) -> None:
        with WorkingCopy(spark, folder, previous) as working_copy:
            working_copy.properties = previous.properties | {MAINTENANCE: enabled}

    set_maintenance_mode(True)
    try:
        yield
    except Exception:
        set_maintenance_mode(False)
        raise


def deploy(export: Snapshot, target: str) -> Snapshot:
    """Verify an export, then atomically replace the entire target with it."""
    verify_export(export)
    with under_maintenance(export.spark, target):
        return copy_tables(export, target, export=export.folder)


def publish_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    export: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Export ``tables`` (default: all) to ``export``, deploy them to ``target``, and return its table profile."""
    db = load_snapshot(spark, source)
    target = target or new_scratch_path(spark, "deployed")
    export = export or new_scratch_path(spark, "export")
    for folder in (target, export):
        folders.require_target_outside_source(spark, db.folder, folder)
    folders.require_target_outside_source(spark, export, target)
    return profile_tables(spark, deploy(copy_tables(db, export, tables), target))
