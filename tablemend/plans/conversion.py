"""Convert tables from one schema version to the next."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.errors import PlanError
from tablemend.operators.checks import require_no_rows
from tablemend.operators.joins import union_tables
from tablemend.plans import schema_changes as change
from tablemend.sources.schemas import (
    ACCOUNTS,
    ASSET_LINES,
    ASSETS,
    BANK_LINES,
    COMPANIES,
    MOVES,
    FILTERS,
    JOURNALS,
    MOVE_LINES,
    MEMBERSHIPS,
    MESSAGES,
    METHOD_LINES,
    PARTNERS,
    PAYMENTS,
    MODEL_DATA,
    TEMPLATES,
    TRANSLATIONS,
)
from tablemend.sources.snapshot import Snapshot, Source
from tablemend.sources.working_copy import WorkingCopy, editing

ENTRY_COLUMNS_ON_LINES = {
    "company_id": "company_id",
    "date": "date",
    "state": "parent_state",
}
PAYMENT_COLUMNS = (
    "payment_id",
    "payment_type",
    "payment_method_id",
    "payment_method_line_id",
)
BANK_COLUMNS = ("statement_line_id", "is_reconciled")

# The next version moves payments, bank lines, assets, settings and channel links to separate tables, and stores
# translations as typed maps. All jobs in the final migration step support both this schema and the old one.
NEXT_VERSION_CHANGES = (
    change.CopyFromParent(MOVE_LINES, "move_id", MOVES, ENTRY_COLUMNS_ON_LINES),
    change.SplitTable(MOVES, PAYMENT_COLUMNS, PAYMENTS, "move_id"),
    change.SplitTable(MOVES, BANK_COLUMNS, BANK_LINES, "move_id"),
    change.ExtractParent(ASSET_LINES, "asset_id", "asset_name", ASSETS),
    change.MakeTranslatable(ACCOUNTS, "name", "account.account"),
    change.Unnest(COMPANIES, "settings", "res_company_setting", "company_id"),
    change.LinkMemberships(PARTNERS),
    change.DeduplicateById(MESSAGES),
    change.Unnest(
        MESSAGES, "channel_names", "mail_message_channel", "message_id", "channel_name"
    ),
    change.RenameColumn(MESSAGES, "model", "res_model"),
    change.ParseLanguageMap(TEMPLATES, "name"),
    change.ParseLanguageMap(TEMPLATES, "body_html"),
    change.AddColumn(
        TRANSLATIONS,
        "model",
        "if(contains(name, ','), substring_index(name, ',', 1), null)",
    ),
    change.AddColumn(MODEL_DATA, "complete_name", "concat(module, '.', name)"),
    change.AddColumn(FILTERS, "table_name", "replace(model_id, '.', '_')"),
)

# The flat version normalizes all nested records into separate tables, and stores account names as language maps.
FLAT_VERSION_CHANGES = (
    change.SplitTable(
        MOVES, PAYMENT_COLUMNS, PAYMENTS, "move_id", only_with="payment_id"
    ),
    change.SplitTable(
        MOVES, BANK_COLUMNS, BANK_LINES, "move_id", only_with="statement_line_id"
    ),
    change.Unnest(COMPANIES, "journals", JOURNALS, "company_id", ordered=False),
    change.Unnest(COMPANIES, "method_lines", METHOD_LINES, "company_id", ordered=False),
    change.Unnest(
        COMPANIES, "settings", "res_company_setting", "company_id", ordered=False
    ),
    change.Unnest(PARTNERS, "users", "res_users", "partner_id", ordered=False),
    change.Unnest(PARTNERS, "follows", "mail_followers", "partner_id", ordered=False),
    change.LinkMemberships(PARTNERS, keep_repeats=True),
    change.SplitTable(MESSAGES, ("rating",), "rating_rating", "message_id"),
    change.MakeTranslatable(ACCOUNTS, "name", "account.account", in_place=True),
)


@dataclass(frozen=True)
class Conversion:
    """The snapshot before a conversion, and a mapping from each output table to its source table."""

    old: Snapshot
    made_from: dict[str, str]

    def summary(self, new_db: Snapshot) -> DataFrame:
        """Return the source table, row count and column changes for each output table."""
        return union_tables(
            _summary(self.old, new_db, table, source_table)
            for table, source_table in self.made_from.items()
        )


def convert_tables(
    db: WorkingCopy, changes: Sequence[change.SchemaChange]
) -> Conversion:
    """Apply the schema changes and verify that every converted table keeps the same set of ids.

    All changes are validated against the schemas before the first write. Each table is written once, regardless of
    how many changes apply to it.
    """
    old_db = db.restricted_to(db.table_names)
    converted: dict[str, DataFrame] = {}
    lineage: dict[str, str] = {}
    for schema_change in changes:
        try:
            outputs = schema_change(
                (
                    converted[schema_change.table]
                    if schema_change.table in converted
                    else old_db[schema_change.table]
                ),
                old_db,
            )
        except AnalysisException as error:
            raise PlanError(
                f"{schema_change} does not fit the tables: {error}"
            ) from error
        for table, df in outputs.items():
            if table not in (schema_change.table, MEMBERSHIPS) and (
                table in old_db or table in converted
            ):
                raise PlanError(f"{schema_change} would replace the table {table}")
            if len({column.lower() for column in df.columns}) < len(df.columns):
                raise PlanError(
                    f"{schema_change} would give {table} a column that it has already"
                )
            lineage.setdefault(table, schema_change.table)
        converted.update(outputs)

    for table, df in converted.items():
        db.write(table, df)
    if altered_tables := [
        table for table, source_table in lineage.items() if table == source_table
    ]:
        require_no_rows(
            _find_mismatched_ids(old_db, db, altered_tables), "ids were lost or added"
        )
    return Conversion(old_db, lineage)


def _find_mismatched_ids(
    old_db: Snapshot, new_db: Snapshot, tables: Sequence[str]
) -> DataFrame:
    """Return ids that are new, or whose row count after the conversion is neither 1 nor the original count."""
    ids_df = union_tables(
        snapshot[table].select(
            F.lit(table).alias("table_name"),
            "id",
            F.lit(snapshot is new_db).alias("converted"),
        )
        for snapshot in (old_db, new_db)
        for table in tables
    )
    old_count = F.count_if(~F.col("converted")).alias("before")
    new_count = F.count_if("converted").alias("after")
    return (
        ids_df.groupBy("table_name", "id")
        .agg(old_count, new_count)
        .filter("before = 0 OR after NOT IN (1, before)")
    )


def _summary(
    old_db: Snapshot, new_db: Snapshot, table: str, source_table: str
) -> DataFrame:
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (
            old_db.schema(table) if table in old_db else StructType(),
            new_db.schema(table),
        )
    )
    schema_diff = {
        "added_columns": [name for name in new_types if name not in old_types],
        "removed_columns": [name for name in old_types if name not in new_types],
        "retyped_columns": [
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ],
    }
    return new_db[table].agg(
        F.lit(table).alias("table_name"),
        F.lit(source_table).alias("made_from"),
        F.count("*").alias("row_count"),
        *(
            F.lit(",".join(names)).alias(change_type)
            for change_type, names in schema_diff.items()
        ),
    )


def convert_schema(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changes: Sequence[change.SchemaChange] = NEXT_VERSION_CHANGES,
) -> DataFrame:
    """Run the schema conversion as a job. In a step, list it between the jobs for the old and the new schema."""
    with editing(spark, source, target) as db:
        return convert_tables(db, changes).summary(db)
