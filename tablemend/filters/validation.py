"""Find saved filters that are still invalid after repair.

The repair uses literal string replacement, so it misses some syntax variants and corrupts some unrelated names.
Validation parses each domain into ``(field, operator, value)`` conditions and checks them against the pre-repair
conditions, the model fields, and the values and ids present in the tables. Domains are never executed, and a
condition on a model without field metadata is marked as unchecked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.filters.field_paths import MODEL_SPECS, ModelSpec, resolve_field_paths
from tablemend.filters.repair import repaired_filters
from tablemend.filters.rules import (
    ACTION_SUCCESSORS,
    DOMAIN_REWRITES,
    Actions,
    Rewrites,
)
from tablemend.functions.money import null_to_zero
from tablemend.functions.predicates import is_non_empty
from tablemend.functions.text import remap_values
from tablemend.operators.joins import union_with_labels, lookup
from tablemend.operators.mutate import delete_where
from tablemend.sources.schemas import model_to_table
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Snapshot, Source
from tablemend.sources.working_copy import editing

FILTER_PROBLEMS = "filter_problems"
RECORD_COUNT_COLUMNS = ("records_before", "records_after")

# Problems where the filter still runs but does not select the intended records.
SELECTION_MISMATCH_PROBLEMS = (
    "rewritten_value",
    "unknown_choice",
    "unused_value",
    "missing_record",
)
# Conditions that cannot be verified. All remaining problems prevent the filter from running.
UNCHECKED_PROBLEMS = ("unchecked_field", "computed_field")
VERDICTS = ("cannot_run", "selects_other_records", "unchecked")

# Inclusion, exclusion and hierarchy operators.
EQUAL = ("=", "in")
UNEQUAL = ("!=", "<>", "not in")
RELATED = ("child_of", "parent_of")

# Comparison operators allowed in a condition.
OPERATORS = (
    "=",
    "!=",
    "<>",
    "<",
    "<=",
    ">",
    ">=",
    "=?",
    "in",
    "not in",
    "like",
    "not like",
    "ilike",
    "not ilike",
    "=like",
    "=ilike",
    "child_of",
    "parent_of",
)

STRING_LITERAL_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
BRACKETED_PATTERN = (
    rf"""[(\[](?:{STRING_LITERAL_PATTERN}|[^()\[\]"']++|\([^()]*+\))*+[)\]]"""
)
VALUE_PATTERN = (
    rf"""(?:{STRING_LITERAL_PATTERN}|{BRACKETED_PATTERN}|[^()\[\]"',]++)++"""
)
CONDITION_PATTERN = rf"""[(\[]\s*+["']([\w.]++)["']\s*+,\s*+["']([^"']*+)["']\s*+,\s*+({VALUE_PATTERN}),?\s*+[)\]]"""
# Matches a domain after each condition has been replaced with a NUL character.
DOMAIN_STRUCTURE_PATTERN = (
    r"""\A\s*+\[\s*+(?:(?:\x00|"[|&!]"|'[|&!]')\s*+(?:,\s*+|(?=\])))*+\]\s*+\z"""
)


def is_well_formed(domain: Column) -> Column:
    """Return whether a domain is a list of conditions and prefix operators with no missing operands."""
    structure = F.regexp_replace(domain, CONDITION_PATTERN, "\x00")
    tokens = F.regexp_extract_all(structure, F.lit(r"[\x00|&!]"), 0)

    def count_pending_operands(acc: Column, token: Column) -> Column:
        return F.greatest(acc, F.lit(1)) + remap_values(token, {"\x00": -1, "!": 0}, 1)

    return structure.rlike(DOMAIN_STRUCTURE_PATTERN) & (
        F.aggregate(tokens, F.lit(0), count_pending_operands) == 0
    )


def find_filter_level_problems(filters_df: DataFrame) -> DataFrame:
    """Return (id, problem, detail) for each filter's syntax and action checks; ``problem`` is null on success."""
    domain = F.col("domain")
    syntax_problem = F.when(~is_non_empty(domain), "no_domain").when(
        ~is_well_formed(domain), "malformed_domain"
    )
    action_problem = F.when(F.col("status") == "unresolved", "outdated_action")
    checks = F.stack(
        F.lit(2),
        syntax_problem,
        domain,
        action_problem,
        F.col("action_id").cast("string"),
    )
    return filters_df.select("id", checks.alias("problem", "detail"))


def parse_filter_conditions(filters_df: DataFrame) -> DataFrame:
    """Explode filters into one row per parsed condition, including its pre-repair field and value."""
    matches = (
        F.regexp_extract_all(name, F.lit(CONDITION_PATTERN), 0).alias(name)
        for name in ("domain", "old_domain")
    )
    exploded_df = filters_df.select(
        "id", "model_id", F.posexplode(F.arrays_zip(*matches)).alias("place", "pair")
    )
    pairs_df = exploded_df.select("id", "model_id", "place", "pair.*").toDF(
        "id", "model_id", "place", "detail", "old"
    )

    def extract(condition_col: str, group: int) -> Column:
        return F.trim(F.regexp_extract(condition_col, CONDITION_PATTERN, group))

    parts = {
        "field": extract("detail", 1),
        "operator": extract("detail", 2),
        "value": extract("detail", 3),
    }
    return pairs_df.withColumns(
        {**parts, "old_field": extract("old", 1), "old_value": extract("old", 3)}
    ).drop("old")


def _is_listed(field: Column, fields_by_model: Mapping[str, Sequence[str]]) -> Column:
    """Return whether the field is listed for the filter's model, or null if the model is not in the mapping."""
    return remap_values(
        F.col("model_id"),
        {model: field.isin(*fields) for model, fields in fields_by_model.items()},
    )


def _extract_literals(value_col: str) -> Column:
    matches = F.regexp_extract_all(
        value_col, F.lit(rf"{STRING_LITERAL_PATTERN}|\b[0-9]++\b"), 0
    )
    return F.array_distinct(
        F.transform(matches, lambda literal: F.btrim(literal, F.lit("\"'")))
    )


def _is_constant(value_col: str) -> Column:
    """Return whether a value consists only of literals and so needs no evaluation."""
    return F.regexp_replace(value_col, STRING_LITERAL_PATTERN, "").rlike(
        r"\A[0-9\s,()\[\]]*+\z"
    )


def classify_condition_problem(rewrites: Rewrites) -> Column:
    """Return a condition's most severe problem, or null. Requires resolved field paths and record counts."""
    renamed_fields = {
        model: [old for old, _ in pairs if old.isidentifier()]
        for model, pairs in rewrites.items()
    }
    root_field, old_root_field = (
        F.substring_index(name, ".", 1) for name in ("field", "old_field")
    )
    placeholder = r"""\A["']TODAY["']\z"""
    path_status = F.col("path")
    operator = F.col("operator")
    field_exists = path_status.isin("stored", "computed")
    is_unintended_rewrite = (F.col("field") != F.col("old_field")) & ~_is_listed(
        old_root_field, renamed_fields
    )
    has_unknown_choice = (
        F.size(F.array_except(_extract_literals("value"), "selection")) > 0
    )
    return (
        F.when(is_unintended_rewrite & ~field_exists, "damaged_field")
        .when(_is_listed(root_field, renamed_fields) & ~field_exists, "obsolete_field")
        .when(path_status == "unknown", "unknown_field")
        .when(~operator.isin(*OPERATORS), "unknown_operator")
        .when(F.col("value").rlike(placeholder), "date_placeholder")
        .when(
            (F.col("value") != F.col("old_value"))
            & ~F.col("old_value").rlike(placeholder),
            "rewritten_value",
        )
        .when(
            operator.isin(*EQUAL) & _is_constant("value") & has_unknown_choice,
            "unknown_choice",
        )
        .when(F.col("unmatched") & (F.col("field") == "id"), "missing_record")
        .when(F.col("unmatched") & F.col("selection").isNull(), "unused_value")
        .when(path_status == "computed", "computed_field")
        .when(path_status == "unchecked", "unchecked_field")
    )


def count_field_values(db: Snapshot, models: Sequence[ModelSpec]) -> DataFrame:
    """Count records per id and per selection value, returning (model_id, field, literal, records)."""
    values_by_model = {
        model.name: db[model_to_table(model.name)]
        .select(*(F.col(field).cast("string") for field in model.counted_fields))
        .unpivot([], list(model.counted_fields), "field", "literal")
        for model in models
    }
    grouped = union_with_labels("model_id", values_by_model).groupBy(
        "model_id", "field", "literal"
    )
    return grouped.agg(F.count("*").alias("records"))


def with_record_counts(
    conditions_df: DataFrame, db: Snapshot, models: Sequence[ModelSpec]
) -> DataFrame:
    """Count the records matched by each condition on an id or selection field, before and after the repair.

    Adds ``records_before`` and ``records_after``, which are null for hierarchy operators and non-constant values,
    and ``unmatched``, which is true if the repaired condition searches for a value that no record has. Excluding such
    a value is not flagged. The tables are aggregated once to avoid comparing every filter with every record.
    """
    counted_fields = {model.name: model.counted_fields for model in models}
    operator = F.col("operator")
    exact_match_df = conditions_df.filter(operator.isin(*EQUAL, *UNEQUAL, *RELATED))

    def explode_literals(field_col: str, value_col: str) -> DataFrame:
        countable_df = exact_match_df.filter(
            _is_listed(F.col(field_col), counted_fields) & _is_constant(value_col)
        )
        literal = F.explode(_extract_literals(value_col)).alias("literal")
        return countable_df.select(
            "id", "place", "model_id", F.col(field_col).alias("field"), literal
        )

    versions = {
        "before": explode_literals("old_field", "old_value"),
        "after": explode_literals("field", "value"),
    }
    joined_df = lookup(
        union_with_labels("version", versions),
        count_field_values(db, models),
        ["model_id", "field", "literal"],
    )
    counts_by_version = {
        version: F.when(F.col("version") == version, null_to_zero("records"))
        for version in versions
    }
    counts_df = joined_df.groupBy("id", "place").agg(
        *(
            F.sum(count).alias(f"records_{version}")
            for version, count in counts_by_version.items()
        ),
        (F.min(counts_by_version["after"]) == 0).alias("unmatched"),
    )
    total = remap_values(
        F.col("model_id"),
        {model.name: db[model_to_table(model.name)].count() for model in models},
    )
    match_counts = {
        name: F.when(operator.isin(*EQUAL), F.col(name)).when(
            operator.isin(*UNEQUAL), total - F.col(name)
        )
        for name in RECORD_COUNT_COLUMNS
    }
    unmatched = F.col("unmatched") & ~operator.isin(*UNEQUAL)
    return conditions_df.join(counts_df, ["id", "place"], "left").withColumns(
        {**match_counts, "unmatched": unmatched}
    )


def validate_saved_filters(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rewrites: Rewrites = DOMAIN_REWRITES,
    actions: Actions = ACTION_SUCCESSORS,
    models: Sequence[ModelSpec] = MODEL_SPECS,
) -> DataFrame:
    """Dry-run the filter repair and list the filters that would fail or select different records.

    The filter table is not modified. Every finding is written to a report with the condition that caused it. The
    result has one row per filter, with its ``verdict``, its ``problems`` and the most severe finding as ``example``,
    plus that condition's record counts before and after the repair, where available. A filter whose only findings are
    unverifiable conditions gets the verdict ``unchecked``; only valid filters are omitted.
    """
    with editing(spark, source, target) as db:
        filters_df = materialize(
            delete_where(
                repaired_filters(db, rewrites, actions, strict=False), F.col("obsolete")
            )
        )
        conditions_df = materialize(parse_filter_conditions(filters_df))
        paths_df = resolve_field_paths(conditions_df, db, models)
        conditions_df = lookup(
            with_record_counts(conditions_df, db, models),
            paths_df,
            ["model_id", "field"],
        )
        conditions_df = conditions_df.fillna("unchecked", "path")
        problem = classify_condition_problem(rewrites).alias("problem")
        findings_df = conditions_df.select(
            "id", problem, "detail", *RECORD_COUNT_COLUMNS
        )
        findings_df = findings_df.unionByName(
            find_filter_level_problems(filters_df), allowMissingColumns=True
        )
        db.warn(
            FILTER_PROBLEMS,
            findings_df.dropna(subset="problem").distinct(),
            "problems in saved filters",
        )

    severity_rank = remap_values(
        F.col("problem"),
        dict.fromkeys(SELECTION_MISMATCH_PROBLEMS, 1)
        | dict.fromkeys(UNCHECKED_PROBLEMS, 2),
        0,
    )
    example = F.struct(F.col("detail").alias("example"), *RECORD_COUNT_COLUMNS)
    problems_by_filter = db.report(FILTER_PROBLEMS).groupBy("id")
    verdicts_df = problems_by_filter.agg(
        F.lit(list(VERDICTS))[F.min(severity_rank)].alias("verdict"),
        F.array_join(F.sort_array(F.collect_set("problem")), ",").alias("problems"),
        F.min_by(example, F.struct(severity_rank, "problem", example)).alias("gravest"),
    )
    return filters_df.join(verdicts_df, "id").select(
        "id", "model_id", "active", "verdict", "problems", "gravest.*"
    )
