"""Test ledger audits, repair previews and searches against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tablemend.ledger import consistency, document_numbers, repair_preview, search
from tablemend.sources.schemas import MOVES
from tablemend.sources.snapshot import load_snapshot
from tests.support import collect_by_id, records, collect_sorted_rows

GROUPED_ITEM_NAME = "rent (OLD GROUPED ITEM)"
COMPANIES = [
    {"id": 1, "currency": {"decimal_places": 2}},
    {"id": 2, "currency": {"decimal_places": 0}},
    {"id": 3},
]
LOCKED, OPEN = date(2025, 8, 31), date(2025, 9, 1)


@pytest.fixture
def legacy_books(database):
    """Create three invoices: the repair balances the first, unbalances the second and leaves the third unbalanced."""
    lines = records(
        "id move_id account_id name display_type price_subtotal balance product_id date_maturity",
        (1, 1, 7, "rent", "product", 100, 0, 1, None),
        (2, 1, 7, GROUPED_ITEM_NAME, "product", 0, -90, 1, OPEN),
        (3, 1, 4, "due", "payment_term", None, 100, 1, None),
        (4, 2, 7, GROUPED_ITEM_NAME, "product", 0, -50, None, None),
        (5, 2, 4, "due", "payment_term", None, 50, None, None),
        (6, 3, None, GROUPED_ITEM_NAME, "tax", None, 3, 1, OPEN),
        (7, 3, None, "note", "line_note", None, None, 1, None),
        old_invoice_line_id=1,
    )
    entries = records(
        "id date",
        (1, LOCKED),
        (2, OPEN),
        (3, LOCKED),
        company_id=1,
        move_type="out_invoice",
        state="posted",
    )
    lines = [line | {"amount_currency": line["balance"]} for line in lines]
    return database(
        account_move_line=lines, account_move=entries, res_company=COMPANIES
    )


def test_trial_balances_before_and_after_the_repair(spark, legacy_books):
    assert collect_sorted_rows(
        repair_preview.compare_trial_balances(spark, legacy_books)
    ) == [
        (1, None, 2, 2, 3, 3, 0),
        (1, 4, 2, 2, 150, 150, 0),
        (1, 7, 3, 1, -140, -100, 40),
    ]


def test_balance_audit_comparison_classifies_entries_by_repair_outcome(
    spark, legacy_books
):
    expected = [(1, "fixed", 10, None), (2, "broken", None, 50), (3, "remains", 3, 3)]
    assert (
        collect_sorted_rows(repair_preview.compare_balance_audits(spark, legacy_books))
        == expected
    )


def test_locked_changes_include_due_dates_and_count_a_deleted_line_once(
    spark, legacy_books
):
    (row,) = repair_preview.audit_locked_changes(spark, legacy_books).collect()
    counts = {"entries": 2, "lines": 4, "rebalanced": 1, "dated": 3, "deleted": 1}
    assert row.asDict() == {
        "company_id": 1,
        "fiscal_year": 2025,
        **counts,
        "difference": -10,
    }


def test_multiple_duplicate_lines_jointly_explain_imbalance(spark, database):
    amounts = {1: [10, 10, 5, 5, Decimal("-15.004")], 2: [4, 4, -8], 3: [4, 4, -5]}
    lines = [
        (10 * move_id + n, move_id, amount)
        for move_id in amounts
        for n, amount in enumerate(amounts[move_id])
    ]
    source = database(
        account_move_line=records("id move_id balance", *lines),
        account_move=[{"id": 1, "company_id": 1}],
        res_company=COMPANIES,
    )
    expected = [
        (1, 10, 2, 10, True),
        (1, 12, 2, 5, True),
        (2, 20, 2, 4, False),
        (3, 30, 2, 4, False),
    ]
    assert (
        collect_sorted_rows(consistency.audit_repeated_lines(spark, source)) == expected
    )


def test_stored_values_are_compared_only_when_both_sides_are_non_null(spark, database):
    lines = [(1, 5, 7, 2, 3, 9), (2, 4, 7, 2, 4, 8), (3, None, 7, 2, None, None)]
    source = database(
        account_move_line=records(
            "id balance debit credit journal_id account_root_id",
            *lines,
            move_id=1,
            account_id=1
        ),
        account_move=[{"id": 1, "journal_id": 3}],
        account_account=[{"id": 1, "root_id": 9}],
    )
    assert collect_sorted_rows(consistency.audit_stored_values(spark, source)) == [
        ("account_root_id", 2, 1, "8", "9"),
        ("balance", 2, 1, "4.000000", "5.000000"),
        ("journal_id", 2, 1, "4", "3"),
    ]


def test_numbering_infers_prefix_period_and_width_from_existing_names(
    spark, database, target
):
    april, may = date(2022, 4, 30), date(2022, 5, 1)
    entries = records(
        "id journal_id move_type date name",
        (1, 1, "entry", april, "PAY1/2022/04/0037"),
        (2, 1, "entry", april, "PAY1/2022/04/0036-bis"),
        (3, 1, "entry", may, "typo 1"),
        (4, 2, "out_invoice", april, "INV/2022/00900"),
        (5, 2, "out_refund", april, "RINV/2022/00009"),
        (6, 3, "entry", april, "X-99"),
        (11, 1, "entry", april, "/"),
        (12, 1, "entry", may, None),
        (13, 2, "out_refund", may, "/"),
        (14, 2, "out_invoice", date(2023, 1, 1), "/"),
        (15, 3, "entry", may, "/"),
        (16, 4, "entry", may, "/"),
        (17, 1, "entry", None, "/"),
        state="posted",
    )
    numbered_df = document_numbers.number_posted_entries(
        spark, database(account_move=entries), target
    )
    expected = {
        11: "PAY1/2022/04/0038",
        12: "PAY1/2022/05/0001",
        13: "RINV/2022/00010",
        14: "INV/2023/00001",
    }
    assert collect_by_id(numbered_df, "name") == expected | {15: "X-100"}
    assert collect_sorted_rows(
        load_snapshot(spark, target).report(document_numbers.UNNUMBERED_ENTRIES), "id"
    ) == [(16,), (17,)]


def test_document_numbers_are_split_at_last_digit_sequence(spark, database):
    names = ["X/2020/01/9999", "A/007-bis", "none", None, "1" * 19]
    source = database(account_move=records("id name", *enumerate(names)))
    assert collect_sorted_rows(
        document_numbers.split_document_numbers(spark, source)
    ) == [
        (0, "X/2020/01/", 9999, "", "X/2020/01/10000"),
        (1, "A/", 7, "-bis", "A/008-bis"),
        *((row_id, None, None, None, None) for row_id in (2, 3, 4)),
    ]


def test_voiding_builds_ref_from_original_name_and_is_idempotent(
    spark, database, target
):
    entries = [
        (1, "cancel", "A/1", "entry"),
        (2, "cancel", "A/2", None),
        (3, "cancel", None, "entry"),
        (4, None, "A/4", ""),
    ]
    source = database(
        account_move=records(
            "id state name move_type", *entries, ref="r", sequence_number=5
        )
    )
    document_numbers.void_cancelled_numbers(spark, source, target)
    assert not any(
        collect_by_id(
            document_numbers.void_cancelled_numbers(spark, target, target), "updated"
        ).values()
    )
    stored_rows = collect_sorted_rows(
        load_snapshot(spark, target)[MOVES], "id", "name", "ref", "sequence_number"
    )
    assert stored_rows == [
        (1, "/", "A/1 (entry)", 0),
        (2, "/", None, 0),
        (3, None, "r", 5),
        (4, "A/4", "r", 5),
    ]


def test_entry_search_matches_nulls_only_with_unset_predicate(spark, database):
    invoices = [
        (1, "not_paid", LOCKED, 1),
        (2, None, LOCKED, 1),
        (3, "not_paid", OPEN, 1),
        (4, "partial", LOCKED, None),
    ]
    drafts = [
        (5, "draft", None, None),
        (6, "draft", "", 3),
        (7, "draft", "", 4),
        (8, None, None, 1),
    ]
    entries = records(
        "id payment_state date partner_id", *invoices, move_type="out_refund"
    )
    entries += records("id state ref journal_id", *drafts, date=OPEN)
    assert collect_sorted_rows(
        search.search_entries(spark, database(account_move=entries)), "id"
    ) == [(1,), (5,), (6,)]


def test_label_patterns_support_only_percent_and_underscore_wildcards(spark, database):
    labels = [
        "Location a\nb - mois 07",
        "x [LOC] 3 mois y",
        "OLD Grouped",
        "5% off",
        "Location a - mois 012",
        "L mois",
        None,
    ]
    source = database(
        account_move_line=records("id name", *enumerate(labels), display_type="product")
    )
    expected = [
        (row_id, *(pattern_index == row_id for pattern_index in range(4)))
        for row_id in range(4)
    ]
    assert collect_sorted_rows(search.search_line_labels(spark, source)) == expected


def test_null_dates_sort_last_and_are_grouped_separately(spark, database):
    month_start = date(2025, 8, 1)
    entries = [
        (1, None, "", 1),
        (2, LOCKED, "a", 1),
        (3, LOCKED, "B", 2),
        (4, LOCKED, "", None),
        (5, LOCKED, None, 1),
    ]
    source = database(
        account_move=records(
            "id date ref journal_id", *entries, (6, month_start, "z", 1)
        )
    )
    assert collect_by_id(search.sort_entries(spark, source), "position") == {
        6: 1,
        4: 2,
        5: 3,
        3: 4,
        2: 5,
        1: 6,
    }
    months = collect_sorted_rows(search.group_entries_by_month(spark, source))
    assert months == [
        (None, None, 1, 1, None, None),
        (month_start, OPEN, 5, 2, month_start, LOCKED),
    ]
