from decimal import Decimal

from pyspark.sql import functions as F

from tablemend.functions import language_maps as maps
from tablemend.functions.money import split_debit_credit, round_to_scale, signed_amount
from tablemend.functions.predicates import (
    contains_any_ignore_case,
    is_archived,
    matches_pattern,
)
from tablemend.functions.text import (
    build_label,
    escape_html,
    parse_id,
    rewrite_by_rules,
    split_once,
    decode_utf8,
)

VALUE = "value"


def check(spark, schema, expression, cases):
    """Assert the expression's result for each case, given as input column values followed by the expected value."""
    rows = (
        spark.createDataFrame([case[:-1] for case in cases], schema)
        .select(expression)
        .collect()
    )
    assert [row[0] for row in rows] == [case[-1] for case in cases]


def test_rounds_half_away_from_zero_with_per_row_scale(spark):
    cases = [
        ("0.004", 2, "0"),
        ("-0.005", 2, "-0.01"),
        ("0.4", 0, "0"),
        ("2.5", 0, "3"),
        ("0.000001", 6, "0.000001"),
    ]
    cases = [
        (Decimal(amount), scale, Decimal(rounded)) for amount, scale, rounded in cases
    ]
    cases += [(Decimal(1), 7, None), (Decimal(1), None, None), (None, 2, None)]
    check(
        spark,
        "amount decimal(20,6), places int",
        round_to_scale(F.col("amount"), F.col("places")),
        cases,
    )


def test_sales_are_credits_and_refunds_debits(spark):
    debit_credit = F.array(
        *split_debit_credit(signed_amount(F.col("subtotal"), F.col("kind")))
    )
    cases = [
        (Decimal(100), "out_invoice", [0, 100]),
        (Decimal(100), "out_refund", [100, 0]),
        (None, "entry", [0, 0]),
    ]
    check(spark, "subtotal decimal(20,6), kind string", debit_credit, cases)


def test_false_or_null_active_flag_counts_as_archived(spark):
    check(
        spark,
        "active boolean",
        is_archived(),
        [(True, False), (False, True), (None, True)],
    )


def test_patterns_support_only_percent_and_underscore_wildcards(spark):
    cases = [
        ("[a]\\ x\ny😀", True),
        ("a\\ xy", False),
        ("[a]\\ ", False),
        (" [a]\\ x", False),
        (None, False),
    ]
    check(spark, "value string", matches_pattern(F.col(VALUE), "[a]\\ %_"), cases)


def test_case_is_ignored_for_ascii_letters_only(spark):
    cases = [
        ("Overhead", True),
        ("Sales", False),
        ("\N{KELVIN SIGN}.", False),
        ("K.", True),
        ("kx", False),
    ]
    check(
        spark,
        "value string",
        contains_any_ignore_case(F.col(VALUE), ["RH", "k."]),
        cases,
    )


def test_label_is_null_if_any_part_is_null(spark):
    check(
        spark,
        "value int",
        build_label("(", F.col(VALUE), ")"),
        [(1, "(1)"), (None, None)],
    )


def test_rewrites_are_ordered_scoped_and_not_idempotent(spark):
    rules = {"task": [("user_id", "user_ids")], "chain": [("a", "b"), ("b", "c")]}
    cases = [
        ("task", "user_ids", "user_idss"),
        ("chain", "ab", "cc"),
        (None, "ab", "ab"),
        ("task", None, None),
    ]
    check(
        spark,
        "scope string, value string",
        rewrite_by_rules(F.col(VALUE), F.col("scope"), rules),
        cases,
    )


def test_text_is_split_at_the_first_separator(spark):
    cases = [("a.b.c", ["a", "b.c"]), (".", ["", ""]), ("abc", [None, None])]
    check(spark, "value string", F.array(*split_once(F.col(VALUE), ".")), cases)


def test_html_is_escaped_once(spark):
    check(
        spark,
        "value string",
        escape_html(F.col(VALUE)),
        [("<a & 'b'>\"", "&lt;a &amp; &#x27;b&#x27;&gt;&quot;")],
    )


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    cases = [
        ("é".encode(), "é"),
        (b"", ""),
        (b"\xe9", None),
        (b"\xed\xa0\x80", None),
        (b"\xc0\x80", None),
    ]
    check(spark, "value binary", decode_utf8(F.col(VALUE)), cases)


def test_parse_id_accepts_only_ascii_digits(spark):
    cases = [
        ("007", 7),
        ("9" * 18, 10**18 - 1),
        ("9" * 19, None),
        ("+1", None),
        ("1\n", None),
        ("٣", None),
        ("", None),
    ]
    check(spark, "value string", parse_id(F.col(VALUE)), cases)


def test_parse_language_map_extracts_string_values_from_single_json_object(spark):
    # Synthetic inputs that are not valid JSON objects.
    invalid_inputs = [
        None,
        "",
        "null",
        "<p>",
        '{"a": "x',
        '{"a": "x"} y',
        '{"a": "x"}]',
        "{'a': 'x'}",
        '[{"a": "x"}]',
    ]
    cases = [
        (
            '{"a": "x", "b": null, "c": 1, "d": {"e": "f"}, "g": "", "h": "1"}',
            {"a": "x", "g": "", "h": "1"},
        ),
        (r' {"a": "😀\n\"", "b": "x", "b": "y"} ', {"a": '😀\n"', "b": "y"}),
        *((text, {}) for text in invalid_inputs),
    ]
    check(spark, "value string", maps.parse_language_map(F.col(VALUE)), cases)


def test_parse_language_map_does_not_truncate_long_strings(spark):
    json_col = build_label(
        '{"a": "', F.repeat(F.lit("x"), F.col("id").cast("int")), '"}'
    )
    assert (
        spark.range(21_000_000, 21_000_001)
        .select(F.length(maps.parse_language_map(json_col)["a"]))
        .first()[0]
        == 21e6
    )


def test_translation_edits_preserve_other_languages(spark):
    translations = F.col(VALUE)
    edits = F.array(
        maps.translation_set(translations, "de", F.lit("new")),
        maps.translation_set(translations, "en", F.lit(None)),
        maps.translation_copy(translations, "fr", "en"),
        maps.translation_replace(translations, ("en", "de"), "a", "b"),
    )
    cases = [
        (
            {"en": "a", "fr": ""},
            [
                {"en": "a", "fr": "", "de": "new"},
                {"fr": ""},
                {"en": "", "fr": ""},
                {"en": "b", "fr": ""},
            ],
        ),
        ({}, [{"de": "new"}, {}, {}, {}]),
    ]
    check(spark, "value map<string,string>", edits, cases)


def test_translation_get_uses_fallback_only_when_specified(spark):
    lookups = F.array(
        maps.translation_get(F.col(VALUE), "de"),
        maps.translation_get(F.col(VALUE), "de", fallback="en"),
    )
    check(
        spark,
        "value map<string,string>",
        lookups,
        [({"en": "a"}, [None, "a"]), ({"en": "a", "de": ""}, ["", ""])],
    )
