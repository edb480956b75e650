from datetime import date

import pytest
from pyspark.sql import functions as F

from tablemend.ledger import products
from tablemend.ledger.document_numbers import audit_number_gaps, number_posted_entries
from tablemend.sources.schemas import MOVES, MOVE_LINES
from tablemend.sources.snapshot import load_snapshot
from tablemend.sources.working_copy import editing
from tests.support import collect_by_id, connect_duckdb, collect_sorted_rows

GROUPED_ITEM_NAME = "rent (OLD GROUPED ITEM)"
COMPANIES = [
    {"id": 1, "currency": {"decimal_places": 2}},
    {"id": 2, "currency": {"decimal_places": 0}},
]


def make_product_line(row_id, move_id, subtotal, amount, **overrides):
    amounts = {"price_subtotal": subtotal, "amount_currency": amount, "balance": amount}
    return {
        "id": row_id,
        "move_id": move_id,
        "display_type": "product",
        "product_id": 1,
        **amounts,
        **overrides,
    }


def test_new_document_numbers_continue_sequence_without_gaps(spark, database, target):
    names = ["INV/2024/00007", "/", None]
    source = database(
        account_move=[
            {
                "id": row_id,
                "journal_id": 1,
                "state": "posted",
                "date": date(2024, 5, 9 - row_id),
                "name": name,
            }
            | {"move_type": "out_invoice"}
            for row_id, name in enumerate(names)
        ],
    )
    number_posted_entries(spark, source, target)
    entries_df = load_snapshot(spark, target)[MOVES]
    assert collect_by_id(entries_df, "name") == {
        0: names[0],
        1: "INV/2024/00009",
        2: "INV/2024/00008",
    }
    assert audit_number_gaps(spark, target).isEmpty()


def test_suggestions_are_accurate_on_holdout_set_without_label_leakage(
    spark, medium_tables, tmp_path
):
    scored_dir = str(tmp_path / "scored")
    altered_dir = str(tmp_path / "altered")
    suggestions_df = products.suggest_missing_products(spark, medium_tables, scored_dir)
    ground_truth = dict(
        connect_duckdb(medium_tables)
        .sql("SELECT id, product_id FROM account_move_line")
        .fetchall()
    )
    rows = collect_sorted_rows(suggestions_df)
    hits = [
        ground_truth[row_id] == product
        for row_id, role, product, _ in rows
        if role == "test"
    ]
    assert len(hits) > 500 and sum(hits) / len(hits) > 0.8
    assert all(
        (ground_truth[row_id] is None) == (role == "missing") and 0 < confidence <= 1
        for row_id, role, _, confidence in rows
    )
    metrics = load_snapshot(spark, scored_dir).report(products.PRODUCT_ACCURACY).first()
    assert tuple(metrics) == (len(hits), pytest.approx(sum(hits) / len(hits)))

    with editing(spark, medium_tables, altered_dir) as db:
        lines_df = db[MOVE_LINES].join(
            suggestions_df.select("id", "role"), "id", "left"
        )
        db.update(
            MOVE_LINES,
            lines_df.withColumn(
                "product_id", F.expr("if(role = 'test', -1, product_id)")
            ),
        )
    assert (
        collect_sorted_rows(products.suggest_missing_products(spark, altered_dir))
        == rows
    )


def test_suggestions_use_any_available_features(spark, database):
    labeled = [("Rent phone", 10, 1)] * 3 + [("Rent laptop", 30, 2)] * 2
    unlabeled = [
        ("LAPTOP, month 3", None, None),
        (None, -30, None),
        ("never seen", 7, None),
        (None, None, None),
    ]
    source = database(
        account_move=[{"id": 1, "move_type": "out_invoice", "date": date(2024, 1, 1)}],
        account_move_line=[
            make_product_line(row_id, 1, price, 0, name=name, product_id=product)
            for row_id, (name, price, product) in enumerate(labeled + unlabeled)
        ],
    )
    assert collect_by_id(
        products.suggest_missing_products(spark, source), "suggested_product_id"
    ) == {5: 2, 6: 2, 7: 1, 8: 1}


def test_suggestions_are_null_without_training_data(spark, database):
    undated_entry = {"id": 1, "move_type": "out_invoice"}
    source = database(
        account_move=[undated_entry], account_move_line=[make_product_line(1, 1, 1, 1)]
    )
    assert collect_sorted_rows(products.suggest_missing_products(spark, source)) == [
        (1, "test", None, None)
    ]
