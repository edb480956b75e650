import ast

import pytest
from pyspark.sql import functions as F
from tablemend.filters.access_rules import UNKNOWN_RULES, rewrite_access_rules
from tablemend.filters.validation import is_well_formed, validate_saved_filters
from tablemend.sources.schemas import ACCESS_RULES, FILTERS
from tablemend.sources.snapshot import load_snapshot
from tests.support import (
    collect_by_id,
    records,
    make_model_data_rows,
    collect_sorted_rows,
)


def test_validation_reports_problems_per_filter(spark, database):
    cases = [
        (
            "account.move",
            '[("state", "=", "paid"), ("reference", "ilike", "a, (b]")]',
            None,
        ),
        (
            "project.task",
            '["|", ("user_id", "=", uid), "!", ["stage_id", "in", (1, 2)],]',
            None,
        ),
        ("contract.contract", "[('date_end', '<', 'TODAY')]", None),
        ("res.partner", '[("id", "child_of", [1])]', None),
        ("res.partner", "[]", None),
        ("res.partner", None, "no_domain"),
        ("res.partner", '[("name", "=", "cut', "malformed_domain"),
        ("res.partner", '["|", ("name", "=", "a")]', "malformed_domain"),
        (
            "res.partner",
            '[("Name", "=", "a"), ("name", "==", "a")]',
            "unknown_field,unknown_operator",
        ),
        ("project.task", '[("user_ids", "in", [1])]', "damaged_field"),
        ("crm.lead", "[('date_open', '=', 'TODAY')]", "date_placeholder"),
        ("res.partner", '[("comment", "ilike", "old customer")]', "rewritten_value"),
        ("account.move", '[("state","=","paid")]', "unused_value"),
        ("res.partner", '[("id", "child_of", 2)]', "missing_record"),
        ("account.move", "[('state', 'in', ['open', 'draft'])]", "rewritten_value"),
    ]
    filters = [
        {"id": row_id, "model_id": model, "domain": domain}
        for row_id, (model, domain, _) in enumerate(cases)
    ]
    active_filter = {
        "id": 99,
        "model_id": "res.users",
        "domain": '[("customer", "=", 1)]',
        "active": True,
        "action_id": 210,
    }
    source = database(
        ir_filters=[*filters, active_filter],
        account_move=[
            {"id": 1, "state": "posted", "payment_state": "paid"},
            {"id": 2, "state": "draft"},
        ],
        res_partner=[{"id": 1}],
        ir_model_fields=records(
            "id model name",
            (1, "project.task", "user_ids"),
            (2, "project.task", "stage_id"),
            (3, "contract.contract", "date_end"),
        ),
    )
    report_df = validate_saved_filters(spark, source)
    expected = {
        row_id: problems for row_id, (_, _, problems) in enumerate(cases) if problems
    }
    assert collect_by_id(report_df, "problems") == expected | {
        99: "obsolete_field,outdated_action"
    }
    match_counts = collect_sorted_rows(
        report_df.filter("verdict = 'selects_other_records'"),
        "id",
        "records_before",
        "records_after",
    )
    assert match_counts == [(11, None, None), (12, 0, 0), (13, None, None), (14, 1, 2)]


def collect_verdicts(spark, database, cases, **tables):
    filters = records(
        "id model_id domain", *((row_id, *case) for row_id, case in enumerate(cases))
    )
    report_df = validate_saved_filters(spark, database(ir_filters=filters, **tables))
    return {
        row.id: (row.verdict, row.problems, row.records_before, row.records_after)
        for row in report_df.collect()
    }


def test_validation_marks_unverifiable_fields_unchecked_and_handles_negation(
    spark, database
):
    cases = [
        ("crm.lead", '[("no_such","=",1)]'),
        ("account.move", '[("partner_id.no_such","=",1)]'),
        ("res.partner", '[("lang","!=","it_IT")]'),
        ("account.move", '[("partner_id.parent_id.name","=","a")]'),
        ("account.move", '[("journal_id.code","=","a")]'),
        ("account.move", "[('state', 'not in', ['open', 'draft'])]"),
        ("res.partner", '[("id","=",ids[0])]'),
    ]
    entries = records("id state", (1, "posted"), (2, "posted"), (3, "draft"), (4, None))
    assert collect_verdicts(
        spark,
        database,
        cases,
        account_move=entries,
        res_partner=[{"id": 1, "lang": "fr_FR"}],
    ) == {
        0: ("unchecked", "unchecked_field", None, None),
        1: ("cannot_run", "unknown_field", None, None),
        4: ("unchecked", "unchecked_field", None, None),
        5: ("selects_other_records", "rewritten_value", 3, 1),
    }


def test_field_metadata_enables_validation_of_additional_models(spark, database):
    fields = records(
        "id name type relation selection store",
        (1, "partner_id", "many2one", "res.partner", None, True),
        (2, "stage", "selection", None, ["new", "won"], True),
        (3, "score", "integer", None, [], False),
        (4, "stage", "many2one", "res.partner", None, True),
        model="crm.lead",
    )
    paths = ["no_such", "partner_id.lang", "stage.name", "stage", "score"]
    cases = [("crm.lead", f'[("{path}", "=", "lost")]') for path in paths] + [
        ("crm.lead", '[("stage", "=", "won")]')
    ]
    problems = {
        row_id: result[1]
        for row_id, result in collect_verdicts(
            spark, database, cases, ir_model_fields=fields
        ).items()
    }
    assert problems == {
        0: "unknown_field",
        2: "unknown_field",
        3: "unknown_choice",
        4: "computed_field",
    }


def test_access_rules_are_selected_by_model_or_external_id(spark, database, target):
    old = "('id', 'child_of', 1)"
    new = "('parent_id', '=', 1)"
    unmatched = "('id','child_of', 1)"
    rules = [
        (1, "res.partner", old * 2),
        (2, "res.partner", unmatched),
        (3, "sale.order", old),
        (4, "res.partner", None),
    ]
    model_data = make_model_data_rows(
        ("a.x", "ir.rule", 3), ("b.x", "ir.rule", 3), ("c.x", "ir.ui.view", 1)
    )
    source = database(
        ir_rule=records("id model domain", *rules), ir_model_data=model_data
    )
    assert collect_sorted_rows(rewrite_access_rules(spark, source)) == [
        (1, None, new * 2, 2, False),
        (2, None, unmatched, 0, True),
        (3, "a.x", old, 0, False),
        (4, None, None, 0, False),
    ]
    rewrite_access_rules(spark, source, target, external_ids=["b.x", "c.x"])
    db = load_snapshot(spark, target)
    assert collect_by_id(db[ACCESS_RULES], "domain") == {
        1: old * 2,
        2: unmatched,
        3: new,
        4: None,
    }
    assert collect_sorted_rows(db.report(UNKNOWN_RULES)) == [("c.x",)]


def is_valid_domain(text: str) -> bool:
    """Check domain syntax with Python's parser and an operand stack, as a reference for `is_well_formed`."""
    try:
        terms = ast.parse(text, mode="eval").body.elts
    except SyntaxError:
        return False
    operand_count = 0
    for term in reversed(terms):
        arity = (
            {"!": 1, "|": 2, "&": 2}[term.value]
            if isinstance(term, ast.Constant)
            else 0
        )
        if operand_count < arity:
            return False
        operand_count += 1 - arity
    return True


def test_syntax_check_matches_reference_parser(spark, medium_tables):
    domains_df = load_snapshot(spark, medium_tables)[FILTERS].select("domain").dropna()
    verdicts = dict(
        domains_df.withColumn("verdict", is_well_formed(F.col("domain"))).collect()
    )
    assert set(verdicts.values()) == {True, False}
    assert verdicts == {domain: is_valid_domain(domain) for domain in verdicts}
