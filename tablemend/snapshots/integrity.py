"""Referential integrity of foreign keys, polymorphic references and manually maintained id lists."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.predicates import any_of, is_true
from tablemend.functions.text import remap_values, decode_utf8
from tablemend.operators.joins import (
    union_with_labels,
    union_tables,
    flag_matching,
    keep_matching,
    create_literal_df,
    lookup,
)
from tablemend.sources import id_lists
from tablemend.sources.schemas import (
    ACCOUNTS,
    ASSET_LINES,
    ASSET_PROFILES,
    COMPANIES,
    DATABASE_TABLES,
    MOVES,
    FILES,
    FILTERS,
    MOVE_LINES,
    MESSAGES,
    PARTNERS,
    TABLES_WITH_DUPLICATES,
    MODEL_DATA,
    TEMPLATES,
    TRANSLATIONS,
    VIEWS,
    model_to_table,
)
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Snapshot, Source
from tablemend.sources.working_copy import editing

DANGLING_REFERENCES = "dangling_references"
DANGLING_COUNTS = "dangling_reference_counts"
UNREADABLE_LISTS = "unreadable_id_lists"

KEEP, CLEAR, DELETE = "keep", "clear", "delete"


@dataclass(frozen=True)
class ForeignKey:
    """A column that references ids in the table ``target``, on rows matching the SQL condition ``where``.

    ``if_missing`` is the repair action for a dangling value: keep it, set it to null, or delete its row. If
    ``within`` is set, the ids refer to the records nested in that array column of the target.
    """

    table: str
    column: str
    target: str
    if_missing: str = KEEP
    where: str = "true"
    within: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"

    @property
    def target_name(self) -> str:
        return f"{self.target}.{self.within}" if self.within else self.target

    @property
    def value(self) -> Column:
        """A struct describing a row's reference through this key, with a null ``missing_id`` if it has none."""
        target_id = F.when(F.expr(self.where), F.col(self.column)).alias("missing_id")
        return F.struct(
            F.lit(self.name).alias("reference"),
            "id",
            F.lit(self.target_name).alias("target_table"),
            target_id,
        )

    def reported(self) -> Column:
        """Return a predicate that matches the findings for this key."""
        return (F.col("reference") == self.name) & (
            F.col("target_table") == self.target_name
        )

    def exists_in(self, db: Snapshot) -> bool:
        required_cols = (self.table, self.column), (self.target, self.within or "id")
        return all(
            table in db and column in db.schema(table).names
            for table, column in required_cols
        )

    def target_ids(self, db: Snapshot) -> DataFrame:
        ids = F.explode(F.col(self.within)["id"]) if self.within else F.col("id")
        return db[self.target].select(ids.alias("id"))


# Models that registry and translation rows reference polymorphically, by model name and id.
TABLES_BY_MODEL = {
    model: model_to_table(model)
    for model in ("account.account", "res.partner", "mail.template")
}

FOREIGN_KEYS = (
    ForeignKey(MOVE_LINES, "move_id", MOVES),
    ForeignKey(MOVE_LINES, "account_id", ACCOUNTS),
    ForeignKey(MOVE_LINES, "partner_id", PARTNERS, CLEAR),
    ForeignKey(ASSET_LINES, "move_id", MOVES, CLEAR),
    ForeignKey(MOVES, "partner_id", PARTNERS, CLEAR),
    ForeignKey(MOVES, "company_id", COMPANIES),
    ForeignKey(PARTNERS, "account_id", ACCOUNTS, CLEAR),
    ForeignKey(PARTNERS, "parent_id", PARTNERS, CLEAR),
    *(
        ForeignKey(MODEL_DATA, "res_id", table, DELETE, f"model = '{model}'")
        for model, table in TABLES_BY_MODEL.items()
    ),
    *(
        ForeignKey(
            TRANSLATIONS, "res_id", table, DELETE, f"startswith(name, '{model},')"
        )
        for model, table in TABLES_BY_MODEL.items()
    ),
)

# Tables that an external id or a translation row can reference.
RECORD_TABLES = tuple(
    table for table in DATABASE_TABLES if table not in (MODEL_DATA, TRANSLATIONS)
)

# All foreign keys between the database's tables. An orphaned view must not become a base view, so its reference is
# kept for ``delete_orphaned_views``.
ALL_FOREIGN_KEYS = (
    *(key for key in FOREIGN_KEYS if key.column != "res_id"),
    ForeignKey(MESSAGES, "partner_id", PARTNERS, CLEAR),
    ForeignKey(MESSAGES, "parent_id", MESSAGES, CLEAR),
    ForeignKey(VIEWS, "inherit_id", VIEWS),
    *(
        ForeignKey(table, "journal_id", COMPANIES, within="journals")
        for table in (MOVE_LINES, MOVES, ASSET_PROFILES)
    ),
    ForeignKey(MOVES, "payment_method_line_id", COMPANIES, within="method_lines"),
    *(
        ForeignKey(
            MODEL_DATA, "res_id", table, DELETE, f"replace(model, '.', '_') = '{table}'"
        )
        for table in RECORD_TABLES
    ),
    *(
        ForeignKey(
            TRANSLATIONS,
            "res_id",
            table,
            DELETE,
            f"startswith(replace(name, '.', '_'), '{table},')",
        )
        for table in RECORD_TABLES
    ),
)

# Maps each id list to the table it references.
TABLES_BY_ID_LIST = {
    id_lists.OUTDATED_FILTERS: FILTERS,
    id_lists.INACTIVE_FILTERS: FILTERS,
    id_lists.OUTDATED_TEMPLATES: TEMPLATES,
}


def _group_by_table(keys: Iterable[ForeignKey]) -> dict[str, list[ForeignKey]]:
    grouped = defaultdict(list)
    for key in keys:
        grouped[key.table].append(key)
    return grouped


def dangling_references(
    db: Snapshot, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return (reference, id, target_table, missing_id) for each reference whose target does not exist.

    The distinct values are checked first. The few missing ones are materialized so that Spark knows their size and
    can find the referencing rows without shuffling any table.
    """
    join_keys = ["target_table", "missing_id"]
    references_df = union_tables(
        db.stored(table).select(F.inline(F.array(*(key.value for key in table_keys))))
        for table, table_keys in _group_by_table(keys).items()
    ).dropna(subset="missing_id")
    target_ids_df = union_with_labels(
        "target_table", {key.target_name: key.target_ids(db) for key in keys}
    )
    all_ids_df = references_df.select(*join_keys, F.lit(False).alias("exists")).union(
        target_ids_df.withColumn("exists", F.lit(True))
    )
    missing_df = materialize(
        all_ids_df.groupBy(join_keys)
        .agg(F.bool_or("exists").alias("exists"))
        .filter(~F.col("exists"))
    )
    dangling_df = keep_matching(references_df, missing_df, join_keys, unique=True)
    return (
        dangling_df.distinct()
        if any(key.table in TABLES_WITH_DUPLICATES for key in keys)
        else dangling_df
    )


def audit_dangling_references(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Report the rows with dangling references and their count per foreign key column."""
    with editing(spark, source, target) as db:
        db.warn(
            DANGLING_REFERENCES, dangling_references(db, keys), "dangling references"
        )
        findings_df = db.report(DANGLING_REFERENCES)
        key_names_df = create_literal_df(spark, "reference", (key.name for key in keys))
        by_reference = findings_df.unionByName(
            key_names_df, allowMissingColumns=True
        ).groupBy("reference")
        db.write_report(
            DANGLING_COUNTS, by_reference.agg(F.count("missing_id").alias("findings"))
        )
    return findings_df


def _apply_repairs(
    df: DataFrame, findings_df: DataFrame, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Null out a table's dangling values and add the ``repaired`` and ``deleted`` flags, using a single join."""
    cols_to_clear = {key.column for key in keys if key.if_missing == CLEAR}

    def has_finding(action: str, column: str | None = None) -> Column:
        matching_keys = (
            key
            for key in keys
            if key.if_missing == action and column in (None, key.column)
        )
        return F.bool_or(any_of(key.reported() for key in matching_keys))

    clear_flags = [
        has_finding(CLEAR, column).alias(f"clear_{column}") for column in cols_to_clear
    ]
    findings_by_id = findings_df.filter(any_of(key.reported() for key in keys)).groupBy(
        "id"
    )
    flagged_df = lookup(
        df,
        findings_by_id.agg(
            F.lit(True).alias("repaired"),
            has_finding(DELETE).alias("deleted"),
            *clear_flags,
        ),
        "id",
    )
    return flagged_df.withColumns(
        {
            column: F.when(~is_true(f"clear_{column}"), F.col(column))
            for column in cols_to_clear
        }
    )


def repair_dangling_references(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    keys: Sequence[ForeignKey] = ALL_FOREIGN_KEYS,
) -> DataFrame:
    """Emulate the database's ON DELETE behavior: null out optional references and delete dependent metadata rows.

    References that accounting depends on are kept for an accountant to review. Keys whose table or column is missing
    from the source are skipped. Returns each finding with its ``action``. Only tables that need repair are rewritten.
    """
    with editing(spark, source, target) as db:
        keys = [key for key in keys if key.exists_in(db)]
        findings_df = audit_dangling_references(spark, db, keys=keys)
        counts = dict(db.report(DANGLING_COUNTS).collect())
        for table, table_keys in _group_by_table(
            key for key in keys if key.if_missing != KEEP and counts[key.name]
        ).items():
            db.update(
                table,
                _apply_repairs(db[table], findings_df, table_keys),
                repaired=F.col("repaired"),
                deleted=F.col("deleted"),
            )
    return findings_df.withColumn(
        "action", F.coalesce(*(F.when(key.reported(), key.if_missing) for key in keys))
    )


def check_id_lists(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    lists: Mapping[str, str] = TABLES_BY_ID_LIST,
) -> DataFrame:
    """Classify each distinct id list token as ``found`` in the list's table, ``unknown``, or ``bad`` (not an id).

    Files that are not valid UTF-8 are reported and skipped.
    """
    with editing(spark, source, target) as db:
        files_df = id_lists.list_files(db[FILES], lists)
        is_utf8 = decode_utf8(F.col("content")).isNotNull()
        db.warn(
            UNREADABLE_LISTS,
            files_df.filter(~is_utf8).select("list_name", "path"),
            "id lists that are not UTF-8",
        )
    tokens_df = id_lists.list_tokens(files_df.filter(is_utf8))
    token_counts_df = tokens_df.groupBy("list_name", "token", "id").agg(
        F.count("*").alias("occurrences")
    )
    references_df = token_counts_df.withColumn(
        "table", remap_values(F.col("list_name"), lists)
    )
    target_ids_df = union_with_labels(
        "table", {table: db[table].select("id") for table in lists.values()}
    )
    flagged_df = flag_matching(
        references_df, target_ids_df, ["table", "id"], "found", unique=True
    )
    status = (
        F.when(F.col("id").isNull(), "bad")
        .when(F.col("found"), "found")
        .otherwise("unknown")
    )
    return flagged_df.select(*token_counts_df.columns, status.alias("status"))
