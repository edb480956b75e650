"""Standalone version upgrade: pre-migration jobs, schema conversion, and post-migration jobs."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablemend.errors import DataError, PlanError
from tablemend.filters.repair import repair_saved_filters
from tablemend.payments.bank import recompute_reconciled
from tablemend.payments.methods import assign_payment_method_lines
from tablemend.plans.conversion import FLAT_VERSION_CHANGES, Conversion, convert_tables
from tablemend.plans.schema_changes import SchemaChange
from tablemend.plans.steps import Job, run_jobs
from tablemend.registry.external_ids import rename_external_ids
from tablemend.registry.removal import delete_retired_templates
from tablemend.snapshots.profile import count_distinct_values
from tablemend.sources.schemas import FILES
from tablemend.sources.scratch import new_scratch_path, temporary_results
from tablemend.sources.snapshot import Snapshot, Source, load_snapshot
from tablemend.sources.working_copy import WorkingCopy, editing

CONVERTED_TABLES = "converted_tables"


def _run_upgrade(
    db: WorkingCopy,
    changes: Sequence[SchemaChange],
    before: Sequence[Job],
    after: Sequence[Job],
) -> Conversion:
    run_jobs(db, before)
    conversion = convert_tables(db, changes)
    run_jobs(db, after)
    return conversion


def dry_run_upgrade(
    source: Snapshot,
    changes: Sequence[SchemaChange],
    before: Sequence[Job],
    after: Sequence[Job],
) -> None:
    """Run all schema changes and jobs on empty tables in a scratch directory, failing on missing tables or columns.

    This takes a few seconds regardless of database size. The dry run stops early if a job requires specific rows.
    """
    spark = source.spark
    try:
        with temporary_results(spark), suppress(DataError):
            with WorkingCopy(
                spark, new_scratch_path(spark, "rehearsal"), source.emptied()
            ) as db:
                _run_upgrade(db, changes, before, after)
    except AnalysisException as error:
        raise PlanError(f"the job {db.job} does not fit the tables: {error}") from error


def upgrade_schema_version(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changes: Sequence[SchemaChange] = FLAT_VERSION_CHANGES,
    before: Sequence[Job] = (rename_external_ids, delete_retired_templates),
    after: Sequence[Job] = (
        recompute_reconciled,
        assign_payment_method_lines,
        repair_saved_filters,
    ),
) -> DataFrame:
    """Migrate all tables to the next schema version and return row, value and distinct counts for each column.

    The ``before`` jobs run against the old schema and the ``after`` jobs against the new one. All jobs and changes are
    validated against the table schemas before anything is written, and the result is committed atomically. A report
    lists the source and changed columns of each converted table.
    """
    source = load_snapshot(spark, source)
    dry_run_upgrade(source, changes, before, after)
    excluded_from_profile = {FILES, *source.table_names} - (
        set(source.database_tables) - {FILES}
    )
    with editing(spark, source, target) as db:
        conversion = _run_upgrade(db, changes, before, after)
        if changes:
            db.write_report(CONVERTED_TABLES, conversion.summary(db))
    return count_distinct_values(
        spark,
        db,
        [table for table in db.table_names if table not in excluded_from_profile],
    )
