import json

import pytest

from tablemend.errors import DataError, PlanError
from tablemend.session import session_settings
from tablemend.sources.schemas import ACCOUNTS, FILTERS, TEMPLATES, TRANSLATIONS
from tablemend.sources.snapshot import load_latest_version, load_snapshot
from tablemend.translations.preserve import TranslatedField
from tablemend.translations.record_edits import (
    UNEDITABLE_RECORDS,
    RecordEdit,
    edit_record_names,
    edit_translations,
)
from tests.support import (
    NO_BROADCASTS,
    collect_by_id,
    records,
    make_model_data_rows,
    collect_sorted_rows,
)

TAG = " [after-sale: manual]"


def test_name_edits_update_translations_in_place_and_are_idempotent(
    spark, database, target
):
    source = database(
        account_account=records(
            "id name", (1, "Account"), (2, None), (3, "Account 3"), (4, "untouched")
        ),
        mail_template=records(
            "id name",
            (1, '{"fr_FR": "", "es_ES": "es"}'),
            (2, "not a map"),
            (3, '{"en_US":  "x"}'),
        ),
        ir_translation=records(
            "id res_id lang value state",
            (1, 1, "de_DE", None, "translated"),
            (2, 1, "de_DE", "alt", "to_translate"),
            (3, 1, "de_DE", "later", "translated"),
            (4, 2, "fr_FR", "Compte", "inprogress"),
            (5, 3, "en_US", "never read", "translated"),
            name="account.account,name",
        ),
        ir_model_data=make_model_data_rows(
            *((f"__import__.a{n}", "account.account", n) for n in (1, 3)),
            *((f"account.{name}", "account.account", 2) for name in ("one", "alias")),
            *((f"account.t{n}", "mail.template", n) for n in (1, 2)),
        ),
    )
    with session_settings(spark, NO_BROADCASTS):
        assert collect_sorted_rows(edit_record_names(spark, source, target)) == [
            ("account.account", 1, "de_DE", "alt", "Konto"),
            ("account.account", 2, "en_US", None, f"Compte{TAG}"),
            ("account.account", 3, "de_DE", None, "Konto 3"),
            ("mail.template", 1, "en_US", None, TAG),
        ]
    db = load_snapshot(spark, target)
    assert collect_by_id(db[ACCOUNTS], "name") == {
        1: "Account",
        2: f"Compte{TAG}",
        3: "Account 3",
        4: "untouched",
    }
    template_names = collect_by_id(db[TEMPLATES], "name")
    assert json.loads(template_names.pop(1)) == {
        "fr_FR": "",
        "es_ES": "es",
        "en_US": TAG,
    }
    assert template_names == {2: "not a map", 3: '{"en_US":  "x"}'}
    changed_df = db[TRANSLATIONS].exceptAll(load_snapshot(spark, source)[TRANSLATIONS])
    assert db[TRANSLATIONS].count() == 6
    assert collect_sorted_rows(changed_df.drop("name", "write_date")) == [
        (2, 1, "de_DE", "Konto", "to_translate"),
        (6, 3, "de_DE", "Konto 3", "translated"),
    ]

    assert edit_record_names(spark, target, target).isEmpty()
    rerun_db = load_snapshot(spark, target)
    assert all(rerun_db.dataset(table) == db.dataset(table) for table in db.table_names)


def test_edits_any_field_by_id_or_external_id_and_reports_uneditable_records(
    spark, database, target
):
    source = database(
        ir_filters=records("id domain", (1, "a"), (2, "b"), (3, "c")),
        ir_model_data=make_model_data_rows(
            ("m.two", "ir.filters", 2),
            ("m.gone", "ir.filters", 9),
            ("m.other", "res.partner", 3),
        ),
    )
    edit = RecordEdit(
        "mark",
        "domain",
        ids=(1, 8),
        external_ids=("m.two", "m.gone", "m.other", "m.none"),
        append="!",
    )
    options = {
        "fields": [TranslatedField("ir.filters", "domain", in_rows=True)],
        "edits": [edit],
    }
    with pytest.raises(DataError, match="cannot be edited"):
        edit_translations(spark, source, target, strict=True, **options)
    assert load_latest_version(spark, target) is None

    edit_translations(spark, source, target, **options)
    db = load_snapshot(spark, target)
    assert collect_by_id(db[FILTERS], "domain") == {1: "a!", 2: "b!", 3: "c"}
    assert collect_sorted_rows(
        db.report(UNEDITABLE_RECORDS), "xmlid", "res_id", "problem"
    ) == [
        (None, 8, "missing"),
        ("m.gone", 9, "missing"),
        ("m.none", None, "unknown_name"),
        ("m.other", 3, "other_model"),
    ]


def test_rejects_edit_without_matching_field(spark, database):
    with pytest.raises(PlanError, match="no field is given for the edits lost"):
        edit_record_names(
            spark,
            database(),
            edits=[RecordEdit("lost", "name", models=("res.partner",))],
        )
