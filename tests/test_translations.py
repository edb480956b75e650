import json

import pytest
from pyspark.sql import functions as F

from tablemend.errors import DataError
from tablemend.functions.language_maps import translation_set
from tablemend.sources.schemas import FILTERS, TEMPLATES, TRANSLATIONS
from tablemend.sources.snapshot import load_snapshot
from tablemend.sources.working_copy import editing
from tablemend.translations import audits, edits, preserve
from tablemend.translations.fields import BODY, edit_field, get_stored_texts
from tests.support import (
    collect_by_id,
    records,
    make_model_data_rows,
    collect_sorted_rows,
)

TEXTS = {"en_US": ' "a"\n😀 ', "fr_FR": "", "es_ES": "c"}
TEMPLATE = {
    "id": 1,
    "active": True,
    "model": "crm.lead",
    "body_html": json.dumps(TEXTS),
}


def read_stored_bodies(spark, snapshot_dir):
    return collect_by_id(load_snapshot(spark, snapshot_dir)[TEMPLATES], BODY)


def make_template_rows(*bodies, **common_fields):
    return records(
        "id body_html", *enumerate(map(json.dumps, bodies), start=1), **common_fields
    )


def test_edit_preserves_135_mb_text_and_other_translations(spark):
    size = 135 * 2**20
    body = F.concat(
        F.lit('{"fr_FR": "salut", "en_US": "'),
        F.repeat(F.lit("x"), F.col("id").cast("int")),
        F.lit('"}'),
    )
    template_df = spark.range(size, size + 1, numPartitions=1).withColumn(BODY, body)
    edited_df = edit_field(
        template_df, BODY, lambda texts: translation_set(texts, "de_DE", F.lit("neu"))
    ).select("id", BODY)
    lengths_df = get_stored_texts(edited_df, BODY).select("lang", F.length("text"))
    assert dict(lengths_df.collect()) == {"fr_FR": 5, "en_US": size, "de_DE": 3}


def test_audits_report_translation_coverage_and_mismatched_fields(spark, database):
    bodies = {"en_US": "object.a", "fr_FR": "object.b", "de_DE": "object.a"}, {
        "en_US": ""
    }
    source = database(mail_template=make_template_rows(*bodies, active=True))
    assert collect_sorted_rows(audits.audit_translation_coverage(spark, source)) == [
        (None, "body_html", "de_DE", 0, 1, 1, 0),
        (None, "body_html", "fr_FR", 1, 0, 1, 0),
        (None, "name", "de_DE", 0, 0, 0, 2),
        (None, "name", "fr_FR", 0, 0, 0, 2),
    ]
    assert collect_sorted_rows(audits.audit_template_fields(spark, source)) == [
        (1, "fr_FR", "object.a", "object.b")
    ]


def test_edits_apply_in_order_to_selected_templates_and_are_idempotent(
    spark, database, target
):
    plan = [
        edits.LanguageEdit("copy", ids=(1, 99), copy_from="fr_FR"),
        edits.LanguageEdit(
            "double",
            ids=(1,),
            external_ids=("m.one", "m.two", "m.none"),
            replace=("a", "aa"),
        ),
        edits.LanguageEdit("tag", languages=("de_DE",), modules=("m",), append="!"),
    ]
    source = database(
        mail_template=make_template_rows(
            {"fr_FR": "a"}, {"en_US": "ba", "de_DE": ""}, {"en_US": "a"}
        ),
        ir_model_data=make_model_data_rows(
            ("m.one", "mail.template", 1),
            ("m.two", "mail.template", 2),
            ("m.x", "ir.rule", 3),
        ),
    )
    expected = [
        (1, BODY, "en_US", None, "aa"),
        (2, BODY, "de_DE", "", "!"),
        (2, BODY, "en_US", "ba", "baa"),
    ]
    assert (
        collect_sorted_rows(edits.apply_language_edits(spark, source, target, plan))
        == expected
    )
    db = load_snapshot(spark, target)
    first_run_bodies = read_stored_bodies(spark, target)
    assert json.loads(first_run_bodies[1]) == {"fr_FR": "a", "en_US": "aa"}
    assert collect_sorted_rows(db.report(edits.UNKNOWN_TEMPLATES)) == [(99, "copy")]
    assert collect_sorted_rows(db.report(edits.UNKNOWN_NAMES)) == [("m.none",)]
    assert edits.apply_language_edits(spark, target, target, plan).isEmpty()
    assert read_stored_bodies(spark, target) == first_run_bodies


def test_saves_and_restores_translated_fields_stored_as_maps_or_rows(
    spark, database, target
):
    fields = [
        preserve.TranslatedField("ir.filters", "name"),
        preserve.TranslatedField("res.partner", "name", True),
    ]
    options = {"fields": fields, "languages": ["es_ES", "it_IT"]}
    source = database(
        ir_filters=records(
            "id name", (1, '{"en_US": "one", "es_ES": "uno"}'), (2, "no map")
        ),
        res_partner=records("id name", (1, "Ann"), (2, None)),
        ir_translation=records(
            "id value",
            (1, ""),
            (2, "Ana"),
            (3, "late"),
            name="res.partner,name",
            res_id=1,
            lang="es_ES",
        ),
    )
    preserve.save_translated_fields(spark, source, target, **options)
    with editing(spark, target, target) as db:
        db.update(
            FILTERS,
            db[FILTERS].replace('{"en_US": "one", "es_ES": "uno"}', '{"en_US": "one"}'),
        )
    with pytest.raises(DataError, match="missing"):
        preserve.restore_translated_fields(spark, target, target, fields, ["fr_FR"])
    preserve.restore_translated_fields(spark, target, target, **options)
    db = load_snapshot(spark, target)
    assert collect_by_id(db[FILTERS], "name") == {
        1: '{"en_US":"one","es_ES":"uno","it_IT":"one"}',
        2: "no map",
    }
    restored = collect_sorted_rows(db[TRANSLATIONS], "id", "lang", "value", "state")
    assert restored == [
        (4, "es_ES", "Ana", "translated"),
        (5, "it_IT", "Ann", "translated"),
    ]
