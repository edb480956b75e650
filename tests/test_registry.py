import pytest

from tablemend.errors import DataError
from tablemend.registry.external_ids import (
    RenameRule,
    register_partner_ids,
    rename_external_ids,
    resolve_external_ids,
)
from tablemend.sources.schemas import ACCESS_RULES, PARTNERS, MODEL_DATA, TEMPLATES
from tablemend.sources.snapshot import load_latest_version, load_snapshot
from tests.support import make_model_data_rows, collect_sorted_rows


def test_colliding_and_chained_rename_rules_preserve_uniqueness(
    spark, database, target
):
    source = database(
        ir_model_data=make_model_data_rows(
            ("b.x", "m", 1), ("a.x", "m", 2), ("c.y", "m", 3), ("a.y", "m", 4)
        )
    )
    rules = [
        RenameRule("a", new_module="c"),
        RenameRule("b", new_module="c"),
        RenameRule("c", new_module="d"),
    ]
    rename_external_ids(spark, source, target, rules)
    db = load_snapshot(spark, target)
    assert collect_sorted_rows(db[MODEL_DATA], "id", "module", "name") == [
        (1, "b", "x"),
        (2, "c", "x"),
        (3, "d", "y"),
        (4, "a", "y"),
    ]
    assert collect_sorted_rows(db.report("rename_collisions"), "id") == [(1,), (4,)]


def test_rerunning_registration_reports_only_conflicts(spark, database, target):
    source = database(
        res_partner=[{"id": 1}, {"id": 2}],
        ir_model_data=make_model_data_rows(("__export__.res_partner_1", "m", 1)),
    )
    conflict = (1, "res_partner_1", "conflict", None)
    assert collect_sorted_rows(register_partner_ids(spark, source, target)) == [
        conflict,
        (2, "res_partner_2", "added", 2),
    ]
    assert collect_sorted_rows(register_partner_ids(spark, target, target)) == [
        conflict
    ]


def test_unknown_external_id_fails_in_strict_mode(spark, database, target):
    source = database(mail_message=[{"id": 1, "template_xmlid": "no.such"}])
    with pytest.raises(DataError, match="no.such"):
        resolve_external_ids(spark, source, target, strict=True)
    assert load_latest_version(spark, target) is None


@pytest.fixture
def named_records(database):
    external_ids = [
        ("a.rule", "ir.rule", 1),
        ("b.rule", "ir.rule", 1),
        ("a.gone", "ir.ui.view", 1),
        ("a.null", "ir.rule", None),
    ]
    external_ids += [("b.null", "ir.rule", None), ("a.partner", "res.partner", 1)]
    return database(
        ir_model_data=make_model_data_rows(*external_ids),
        ir_rule=[{"id": 1}, {"id": 2}],
        res_partner=[{"id": 1}],
    )
