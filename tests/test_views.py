from tablemend.operators import numbering
from tablemend.sources.schemas import MODEL_DATA, VIEWS
from tablemend.sources.snapshot import load_snapshot
from tablemend.views.orphans import delete_orphaned_views
from tablemend.views.priorities import reprioritize_views
from tests.support import records, make_model_data_rows, collect_sorted_rows


def test_orphan_deletion_cascades_to_extensions_and_external_ids_but_skips_isolated_cycles(
    spark, database, target
):
    listed_name = "crm_phone.crm_lead.form"
    views = [
        (1, listed_name, None),
        (2, "", 1),
        (3, None, 2),
        (4, listed_name, 3),
        (5, "", 99),
        (6, listed_name.upper(), None),
    ]
    views += [(7, "", 8), (8, "", 7), (9, listed_name, 10), (10, "", 9)]
    external_ids = make_model_data_rows(
        ("a.x", "ir.ui.view", 2),
        ("b.x", "ir.ui.view", 2),
        ("c.x", "ir.rule", 2),
        ("d.x", "ir.ui.view", 6),
    )
    source = database(
        ir_ui_view=records("id name inherit_id", *views), ir_model_data=external_ids
    )
    assert collect_sorted_rows(delete_orphaned_views(spark, source, target)) == [
        (1, "listed", 1, 0, 0),
        (2, "inherits", 1, 1, 2),
        (3, "inherits", 1, 2, 0),
        (4, "listed", 4, 0, 0),
        (5, "no_parent", 5, 0, 0),
        (9, "listed", 9, 0, 0),
        (10, "inherits", 9, 1, 0),
    ]
    db = load_snapshot(spark, target)
    assert (
        collect_sorted_rows(db[VIEWS], "id"),
        collect_sorted_rows(db[MODEL_DATA], "module"),
    ) == ([(6,), (7,), (8,)], [("c",), ("d",)])
    assert delete_orphaned_views(spark, target, target).isEmpty()


def test_extensions_apply_depth_first_by_priority(spark, database, target, monkeypatch):
    monkeypatch.setattr(numbering, "RUN_LENGTH", 2)
    views = [
        (1, None, 16),
        (2, 1, 1),
        (3, 1, None),
        (4, 1, 16),
        (5, 4, 50),
        (6, 1, 16),
        (7, 1, 2),
        (8, 7, 1),
    ]
    views += [(9, 9, 1), (10, 99, 1), (11, None, 5), (12, 2, 1)]
    external_ids = make_model_data_rows(
        ("shop_b2b.x", "ir.ui.view", 2),
        ("self_help.x", "ir.ui.view", 7),
        ("self_help.y", "ir.rule", 1),
    )
    source = database(
        ir_ui_view=records("id inherit_id priority", *views, active=True),
        ir_model_data=external_ids,
    )
    result = collect_sorted_rows(reprioritize_views(spark, source, target))
    assert result == [
        (1, 16, True, 1, 1),
        (2, 99, True, 1, 5),
        (3, None, True, 1, 7),
        (4, 16, True, 1, 2),
        (5, 50, True, 1, 3),
        (6, 16, True, 1, 4),
        (7, 2, False, None, None),
        (8, 1, True, None, None),
        (9, 1, True, None, None),
        (10, 1, True, None, None),
        (11, 5, True, 11, 1),
        (12, 1, True, 1, 6),
    ]
    assert collect_sorted_rows(
        load_snapshot(spark, target)[VIEWS], "id", "priority", "active"
    ) == [row[:3] for row in result]
