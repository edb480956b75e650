from tablemend.partners import hierarchy, search
from tests.support import records, collect_sorted_rows


def test_hierarchy_roots_and_access_rule_impact_handle_chains_and_cycles(
    spark, database
):
    partners = [
        (1, None, True),
        (2, 1, False),
        (3, 2, True),
        (4, 99, None),
        (5, 5, True),
        (6, 5, False),
    ]
    source = database(res_partner=records("id parent_id is_company", *partners))
    assert collect_sorted_rows(hierarchy.partner_hierarchy_roots(spark, source)) == [
        *((row_id, 1, row_id - 1, "ok") for row_id in (1, 2, 3)),
        (4, 4, 0, "orphan"),
        *((row_id, None, None, "cycle") for row_id in (5, 6)),
    ]
    assert collect_sorted_rows(hierarchy.access_rule_impact(spark, source)) == [
        (1, 3, 1, 2),
        (3, 1, 0, 1),
        (5, 2, 2, 0),
    ]


def test_search_returns_each_partner_once_per_selection(spark, database):
    source = database(
        res_partner=records(
            "id name active users",
            (1, "a", None, None),
            (2, "b", True, [None]),
            (3, "c", True, [{}]),
        ),
        account_move=records("id partner_id", (1, 1), (2, 99)),
        account_move_line=records(
            "id move_id",
            (1, 1),
            (2, 1),
            (3, 2),
            name="(OLD GROUPED ITEM)",
            partner_id=3,
        ),
    )
    expected = [
        ("archived", 1, "a"),
        ("live_without_user", 2, "b"),
        ("with_grouped_line", 1, "a"),
    ]
    assert collect_sorted_rows(search.search_partners(spark, source)) == expected
