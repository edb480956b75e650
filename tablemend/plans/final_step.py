"""The final upgrade step as a single resumable job, with a record-level change log.

The step runs as substeps, each of which writes a checkpoint to the working directory. The first stages the input and
the delete requests, so a restart needs no other input. See ``plans.migration`` for how checkpoints work.
"""

import json
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import SnapshotError
from tablemend.filters.access_rules import rewrite_access_rules
from tablemend.filters.repair import repair_saved_filters
from tablemend.ledger.accounts import normalize_account_codes
from tablemend.ledger.depreciation import (
    move_depreciation_entries,
    renumber_depreciation_entries,
)
from tablemend.ledger.repair import repair_ledger
from tablemend.messages.ratings import recompute_rating_text
from tablemend.operators.joins import create_literal_df
from tablemend.partners.users import grant_groups
from tablemend.payments.methods import migrate_payment_methods
from tablemend.plans.migration import BACKUP, last_checkpoint, run_steps, steps_left
from tablemend.plans.steps import Step
from tablemend.registry.removal import delete_requested, purge_module_records
from tablemend.reporting.kpis import refresh_kpi_tables
from tablemend.snapshots.compare import changed_records
from tablemend.snapshots.configuration import apply_configuration_patches
from tablemend.sources import folders
from tablemend.sources.schemas import (
    ACCESS_RULES,
    ACCOUNTS,
    ASSET_LINES,
    ASSET_PROFILES,
    COMPANIES,
    DATABASE_TABLES,
    MOVES,
    FIELDS,
    FILES,
    FILTERS,
    MOVE_LINES,
    MESSAGES,
    PARTNERS,
    MODEL_DATA,
    TEMPLATES,
    TRANSLATIONS,
    VIEWS,
)
from tablemend.sources.scratch import new_scratch_path
from tablemend.sources.snapshot import (
    Snapshot,
    Source,
    load_latest_version,
    load_snapshot,
    versions,
)
from tablemend.sources.working_copy import WorkingCopy
from tablemend.translations.approved import load_template_files
from tablemend.translations.edits import apply_language_edits
from tablemend.translations.rows import apply_translations
from tablemend.translations.templates import (
    archive_listed_templates,
    delete_superseded_templates,
    reset_templates_from_base,
)
from tablemend.views.orphans import delete_orphaned_views
from tablemend.views.priorities import set_view_priorities

log = logging.getLogger(__name__)

DELETE_REQUESTS = "delete_requests"
CHANGED_RECORDS = "changed_records"
JOB_CHANGES = "job_changes"

# Checkpoint numbers before the first substep and after the last one.
TAKEN_OVER, LOGGED = 600, 699


def delete_requested_records(spark: SparkSession, db: WorkingCopy) -> None:
    """Delete the records whose external ids were staged at the start of the step."""
    delete_requested(db, db.report(DELETE_REQUESTS))


SUBSTEPS = (
    Step(
        601,
        "clear away what the new version cannot load, and bring codes and templates in line with it",
        jobs=(
            delete_orphaned_views,
            delete_superseded_templates,
            normalize_account_codes,
            apply_translations,
            set_view_priorities,
            reset_templates_from_base,
            load_template_files,
        ),
        tables=(VIEWS, MODEL_DATA, TEMPLATES, ACCOUNTS, TRANSLATIONS, FILES),
        written_by={
            ACCOUNTS: apply_translations,
            TEMPLATES: load_template_files,
            VIEWS: set_view_priorities,
        },
    ),
    Step(
        602,
        "hand the channels over to support, and adapt users, settings, ratings and payment methods",
        jobs=(
            grant_groups,
            apply_configuration_patches,
            recompute_rating_text,
            migrate_payment_methods,
        ),
        tables=(PARTNERS, COMPANIES, MODEL_DATA, FIELDS, MESSAGES),
    ),
    Step(
        603,
        "delete obsolete records, edit texts, filters and access rules, and rebuild the reports",
        jobs=(
            delete_requested_records,
            apply_language_edits,
            archive_listed_templates,
            repair_saved_filters,
            rewrite_access_rules,
            refresh_kpi_tables,
        ),
        tables=(
            MODEL_DATA,
            TEMPLATES,
            VIEWS,
            ACCESS_RULES,
            FIELDS,
            FILTERS,
            FILES,
            MOVE_LINES,
            MOVES,
            ACCOUNTS,
            PARTNERS,
        ),
        reports=(DELETE_REQUESTS,),
        written_by={
            TEMPLATES: archive_listed_templates,
            ACCESS_RULES: rewrite_access_rules,
        },
    ),
    Step(
        604,
        "renumber the depreciations, repair and audit the ledger, and remove uninstalled modules",
        jobs=(
            move_depreciation_entries,
            renumber_depreciation_entries,
            repair_ledger,
            purge_module_records,
        ),
        tables=(
            MOVES,
            MOVE_LINES,
            ASSET_LINES,
            ASSET_PROFILES,
            COMPANIES,
            MODEL_DATA,
            TEMPLATES,
        ),
        written_by={MOVES: renumber_depreciation_entries, MOVE_LINES: repair_ledger},
    ),
)


def _iter_job_changes(checkpoints: Sequence[Snapshot]) -> Iterator[dict]:
    """Yield the checkpoints' row counts, attributed to the job that made each change even if another job wrote it."""
    for write in (
        write for checkpoint in checkpoints for write in checkpoint.properties["writes"]
    ):
        for metric, row_count in write.items():
            if metric not in ("job", "name"):
                change, _, job = ("written" if metric == "rows" else metric).partition(
                    " by "
                )
                yield {
                    "job": job or write["job"],
                    "table_name": write["name"],
                    "change": change,
                    "rows": row_count,
                }


def log_changes(spark: SparkSession, db: WorkingCopy) -> None:
    """Write reports of the records changed since the first checkpoint and the number of rows each job changed."""
    baseline, *later_checkpoints = reversed(list(versions(spark, db.folder)))
    db.write_report(
        CHANGED_RECORDS,
        changed_records(
            baseline, db, [table for table in DATABASE_TABLES if table in baseline]
        ),
    )
    job_changes = list(_iter_job_changes(later_checkpoints))
    for job_change in job_changes:
        log.info("%(job)s: %(rows)d rows of %(table_name)s %(change)s", job_change)
    parsed = F.from_json(
        F.col("count").cast("string"),
        "job string, table_name string, change string, rows bigint",
    )
    json_df = create_literal_df(spark, "count", map(json.dumps, job_changes))
    db.write_report(JOB_CHANGES, json_df.select(F.inline(F.array(parsed))))


def _finish(
    backup: Snapshot,
    checkpoint: Snapshot | None,
    work_dir: str,
    staging_step: Step,
    substeps: Sequence[Step],
) -> DataFrame:
    pending_steps = steps_left(
        checkpoint,
        [staging_step, *substeps, Step(LOGGED, "log the changes", [log_changes], ())],
    )
    return run_steps(backup, checkpoint, work_dir, pending_steps)[-1].report(
        CHANGED_RECORDS
    )


def run_with_delete_requests(
    source: Snapshot,
    work_dir: str,
    requests_df: DataFrame,
    refer_to_input: bool = False,
    substeps: Sequence[Step] = SUBSTEPS,
) -> DataFrame:
    """Run like ``run_final_step``, reading any number of external ids to delete from ``requests_df.xmlid``."""
    folders.require_target_outside_source(source.spark, source.folder, work_dir)

    def take_over_input(spark: SparkSession, db: WorkingCopy) -> None:
        db.write_report(
            DELETE_REQUESTS, requests_df.select(F.col("xmlid").cast("string"))
        )
        for table in () if refer_to_input else db.table_names:
            db.write(table, db.stored(table))

    staging_step = Step(TAKEN_OVER, "take over the input", [take_over_input], ())
    return _finish(
        source.restricted_to(source.database_tables),
        last_checkpoint(source, work_dir),
        work_dir,
        staging_step,
        substeps,
    )


def run_final_step(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    obsolete: Sequence[str] = (),
    refer_to_input: bool = False,
) -> DataFrame:
    """Run the final upgrade step in a working directory, including views, settings, named records and access rules.

    ``obsolete`` lists the external ids of the records to delete. The input is copied first; set ``refer_to_input`` to
    skip the copy if the input will stay in place. A rerun resumes from the last checkpoint without reapplying any edit.
    The balance audit and per-job row counts are saved as reports. Returns (table_name, id, change, changed_columns) for
    every inserted, deleted or updated record.
    """
    work_dir = target or new_scratch_path(spark, "final-step")
    return run_with_delete_requests(
        load_snapshot(spark, source),
        work_dir,
        create_literal_df(spark, "xmlid", obsolete),
        refer_to_input,
    )


def resume_final_step(
    spark: SparkSession, source: str, steps: Sequence[Step] = SUBSTEPS
) -> DataFrame:
    """Resume an interrupted ``run_final_step`` from its working directory alone. A completed run is left unchanged."""
    checkpoint = load_latest_version(spark, source)
    if checkpoint is None or BACKUP not in checkpoint.properties:
        raise SnapshotError(f"{source} has no checkpoint to resume from")
    completed_staging_step = Step(TAKEN_OVER, "take over the input", (), ())
    return _finish(
        Snapshot(spark, checkpoint.properties[BACKUP]),
        checkpoint,
        source,
        completed_staging_step,
        steps,
    )
