from pathlib import Path

import pytest

from tablemend.errors import DataError
from tablemend.snapshots.configuration import (
    AMBIGUOUS_LOOKUPS,
    Lookup,
    Patch,
    apply_configuration_patches,
    apply_patches,
)
from tablemend.sources.schemas import ACCOUNTS, COMPANIES, FIELDS, PARTNERS
from tablemend.sources.snapshot import load_snapshot
from tests.support import (
    collect_by_id,
    records,
    make_model_data_rows,
    collect_sorted_rows,
)


def test_upgrade_patches_modify_only_targeted_records(spark, database, target):
    shop, other, provider = records(
        "model name value active",
        ("website", "shop", "old", False),
        ("website", "Shop", "old", True),
        ("ir.config_parameter", "payment.provider_id", "old", False),
    )
    source = database(
        res_partner=records(
            "id active is_company", (1, False, True), (2, True, True), (3, True, True)
        ),
        res_company=[
            {"id": 1, "settings": [shop, None, provider, other, provider, shop]}
        ],
        ir_model_data=make_model_data_rows(
            ("gateway.payment_acquirer", "payment.provider", 77)
        ),
        ir_model_fields=records(
            "id model name", (1, "website", "name"), (2, "website", "id")
        ),
    )
    assert collect_sorted_rows(
        apply_configuration_patches(spark, source, target, strict=True)
    ) == [
        (FIELDS, 1, "translate", "true"),
        (COMPANIES, 1, "payment.provider_id", "77"),
        (COMPANIES, 1, "payment.redirect_form_view_id", None),
        (COMPANIES, 1, "shop", "https://shop.test.invalid"),
        (COMPANIES, 1, "shop", "https://shop.test.invalid"),
        (COMPANIES, 1, "support.subscribed_roles", "role.support"),
        (PARTNERS, 4, "parent_id", "2"),
    ]
    db = load_snapshot(spark, target)
    settings = [setting and setting[2:] for setting in db[COMPANIES].first().settings]
    new_shop = ("https://shop.test.invalid", False)
    assert settings == [
        new_shop,
        None,
        ("old", True),
        new_shop,
        ("role.support", True),
        ("77", True),
        (None, True),
    ]
    assert collect_by_id(db[FIELDS], "translate") == {1: True, 2: None}
    assert collect_by_id(db[PARTNERS], "parent_id") == {1: None, 2: None, 3: None, 4: 2}


def test_cross_table_lookup_resolves_values_and_reports_ambiguous_matches(
    spark, database, target
):
    source = database(
        account_account=[{"id": 1}, {"id": 2}],
        res_partner=records("id name", (8, "b"), (7, "a")),
    )
    patches = [
        Patch(
            ACCOUNTS,
            "name",
            lookup=Lookup(PARTNERS, "upper(name)", "name IS NOT NULL"),
            where="id = 2",
        ),
        Patch(ACCOUNTS, "root_id", "5", where="name = 'A'"),
    ]
    with pytest.raises(DataError, match="several rows"):
        apply_patches(spark, source, target, patches=patches, strict=True)
    assert not Path(target).exists()
    apply_patches(spark, source, target, patches=patches)
    db = load_snapshot(spark, target)
    assert collect_sorted_rows(db[ACCOUNTS]) == [
        (1, None, None, None),
        (2, None, "A", 5),
    ]
    assert db.report(AMBIGUOUS_LOOKUPS).count() == 1
