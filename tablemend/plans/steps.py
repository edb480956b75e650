"""Migration step definitions. Each step is a sequence of regular jobs committed atomically."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from tablemend.filters.repair import repair_saved_filters
from tablemend.ledger.accounts import backfill_account_roots, normalize_account_codes
from tablemend.ledger.depreciation import (
    move_depreciation_entries,
    renumber_depreciation_entries,
)
from tablemend.ledger.repair import AMOUNT_COLUMNS, repair_ledger
from tablemend.messages.ratings import recompute_rating_text
from tablemend.partners.channels import prune_channel_members
from tablemend.partners.users import grant_groups
from tablemend.payments.bank import recompute_reconciled
from tablemend.payments.methods import (
    assign_payment_method_lines,
    link_used_payment_methods,
    migrate_payment_methods,
)
from tablemend.plans.conversion import convert_schema
from tablemend.registry.external_ids import rename_external_ids
from tablemend.registry.removal import delete_retired_templates, purge_module_records
from tablemend.reporting.kpis import refresh_kpi_tables
from tablemend.snapshots.sanitize import sanitize_snapshot
from tablemend.sources.schemas import (
    ACCOUNTS,
    ASSET_PROFILES,
    COMPANIES,
    CORE_TABLES,
    MOVES,
    FILES,
    FILTERS,
    MOVE_LINES,
    MESSAGES,
    PARTNERS,
    MODEL_DATA,
    TEMPLATES,
    TRANSLATIONS,
)
from tablemend.sources.working_copy import WorkingCopy
from tablemend.translations.approved import detect_content_drift, load_template_files
from tablemend.translations.backup import (
    SAVED_TRANSLATIONS,
    export_translations,
    import_translations,
    mark_translated,
)
from tablemend.translations.rows import apply_translations
from tablemend.translations.templates import (
    archive_listed_templates,
    copy_template_language,
    delete_superseded_templates,
    replace_in_template_languages,
    reset_templates_from_base,
    tag_template_names,
)

# Wrap a job in functools.partial to override its default options.
Job = Callable[[SparkSession, WorkingCopy], object]


@dataclass(frozen=True)
class Step:
    """An ordered sequence of jobs, their required tables and reports, and the columns they modify.

    ``written_by`` maps each table updated by multiple jobs to the last of those jobs. Earlier updates are deferred
    and included in that job's write.
    """

    number: int
    purpose: str
    jobs: Sequence[Job]
    tables: Sequence[str]
    reports: Sequence[str] = ()
    logged: Mapping[str, Sequence[str]] = field(default_factory=dict)
    written_by: Mapping[str, Job] = field(default_factory=dict)


def run_jobs(
    db: WorkingCopy, jobs: Sequence[Job], written_by: Mapping[str, Job] | None = None
) -> None:
    """Run jobs sequentially on an open working copy. Each job sees the changes made by previous jobs."""
    deferred_writes = dict(written_by or {})
    for job in jobs:
        db.held = deferred_writes = {
            table: writer
            for table, writer in deferred_writes.items()
            if writer is not job
        }
        db.job = getattr(job, "func", job).__name__
        job(db.spark, db)
    db.job, db.held = None, ()


STEPS = (
    Step(
        0,
        "make the copy safe",
        jobs=(sanitize_snapshot,),
        tables=(MESSAGES, COMPANIES),
        logged={COMPANIES: ("settings",)},
    ),
    Step(
        1,
        "check the texts before anything touches them",
        jobs=(detect_content_drift,),
        tables=(TEMPLATES, FILES),
    ),
    Step(
        2,
        "save translations and complete the account roots",
        jobs=(export_translations, backfill_account_roots),
        tables=(TEMPLATES, MOVE_LINES, ACCOUNTS),
        logged={MOVE_LINES: ("account_root_id",)},
    ),
    Step(
        3,
        "link payment methods, restore translations and refresh the bank lines",
        jobs=(
            link_used_payment_methods,
            import_translations,
            mark_translated,
            recompute_reconciled,
        ),
        tables=(COMPANIES, MOVES, MOVE_LINES, TEMPLATES, TRANSLATIONS),
        reports=(SAVED_TRANSLATIONS,),
        logged={TRANSLATIONS: ("state",), MOVES: ("is_reconciled",)},
    ),
    Step(
        4,
        "give payments their method lines",
        jobs=(assign_payment_method_lines,),
        tables=(MOVES, COMPANIES),
        logged={MOVES: ("payment_method_line_id",)},
    ),
    Step(
        5,
        "follow the modules that were renamed or retired",
        jobs=(rename_external_ids, delete_retired_templates),
        tables=(MODEL_DATA, TEMPLATES),
        logged={MODEL_DATA: ("module", "name")},
    ),
    Step(
        6,
        "adapt the data to the final version and repair the ledger",
        jobs=(
            delete_superseded_templates,
            normalize_account_codes,
            apply_translations,
            reset_templates_from_base,
            load_template_files,
            grant_groups,
            prune_channel_members,
            recompute_rating_text,
            migrate_payment_methods,
            copy_template_language,
            replace_in_template_languages,
            archive_listed_templates,
            repair_saved_filters,
            tag_template_names,
            refresh_kpi_tables,
            move_depreciation_entries,
            renumber_depreciation_entries,
            repair_ledger,
            purge_module_records,
        ),
        tables=(*CORE_TABLES, FILES),
        logged={
            ACCOUNTS: ("code", "name"),
            ASSET_PROFILES: ("journal_id",),
            COMPANIES: ("method_lines", "journals"),
            MOVES: ("journal_id", "name", "ref", "sequence_prefix", "sequence_number"),
            FILTERS: ("domain", "action_id", "active"),
            MOVE_LINES: ("journal_id", "date_maturity", *AMOUNT_COLUMNS),
            MESSAGES: ("rating",),
            PARTNERS: ("users", "channel_ids", "follows"),
            TEMPLATES: ("name", "body_html", "partner_to", "lang", "active"),
        },
        written_by={
            ACCOUNTS: apply_translations,
            COMPANIES: move_depreciation_entries,
            MOVES: renumber_depreciation_entries,
            MOVE_LINES: repair_ledger,
            PARTNERS: prune_channel_members,
            TEMPLATES: purge_module_records,
        },
    ),
)


def with_conversion(step: Step, after: Job) -> Step:
    """Return the step with schema conversion inserted after the given job, logging only columns it does not alter."""
    index = step.jobs.index(after) + 1
    logged_columns = {
        **step.logged,
        PARTNERS: ("users", "follows"),
        TEMPLATES: ("partner_to", "lang", "active"),
    }
    return replace(
        step,
        jobs=(*step.jobs[:index], convert_schema, *step.jobs[index:]),
        logged=logged_columns,
    )


# Variant of STEPS that also converts the tables to the next schema version.
STEPS_WITH_CONVERSION = (
    *STEPS[:-1],
    with_conversion(STEPS[-1], after=apply_translations),
)
