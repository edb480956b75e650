"""All personal data and keys in this file are synthetic."""

import hmac
import ipaddress
import math
import random
import re
from datetime import date, datetime, timedelta

import pytest

from tablemend.llm.pseudonyms import Feistel, pseudonymize, restore_originals
from tablemend.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymized_documents
from tablemend.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_column,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)

SECRET_KEY = b"made up for the test"
VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "192.0.2.17": "ipv4",
    "+1 (316) 555-0121": "phone",
    "316.555.0121": "phone",
    "+44 20 7946 0123": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "Jo.Doe+7@example.com": "email",
    "jo.doe+7@EXAMPLE.com": "email",
    "josé.garcia@example.com": "email",
    "Müller@example.com": "email",
    "anna@münchen.example": "email",
    "иван.o'neil@example.com": "email",
    "3/7/1984": "date",
    "03.07.1984": "date",
    "1.2.1984": "date",
    "12/25/1984": "date",
    "06 12 34 56 78": "phone",
    "+33 6 12 34 56 78": "phone",
    "0033 6.12.34.56.78": "phone",
    "+44 (0)20 7946 0123": "phone",
    "+49 30 123456": "phone",
    "(030) 123456": "phone",
    "de89 3704 0044 0532 0130 00": "iban",
    "gb82west12345698765432": "iban",
    "2001:db8::ff00:42:8329": "ipv6",
    "2001:0DB8:0000:0000:0000:FF00:0042:8329": "ipv6",
}


def collect_pseudonymized(spark, texts, key=SECRET_KEY, **options):
    return collect_column(
        pseudonymize(make_documents(spark, list(texts)), key, **options),
        "pseudonymized",
    )


def shape(value):
    return [
        (char.isdigit(), char.isupper(), char.isascii()) if char.isalnum() else char
        for char in value
    ]


def passes_luhn(number):
    digits = list(map(int, re.sub(r"\D", "", number)))[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = collect_pseudonymized(spark, (f"🙂 ({value})." for value in VALUES))
    assert [list(map(tuple, row.spans)) for row in rows] == [
        [(kind, 3, 3 + len(v))] for v, kind in VALUES.items()
    ]
    return {value: row.text[3:-2] for value, row in zip(VALUES, rows)}


@pytest.mark.parametrize("size", [1, 2, 10, 17, 1000])
def test_feistel_is_invertible_permutation_for_any_domain_size(size):
    permuted = [
        Feistel(SECRET_KEY).permute("test", number, size) for number in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        Feistel(SECRET_KEY, inverse=True).permute("test", value, size)
        for value in permuted
    ] == list(range(size))
    assert SECRET_KEY.decode() not in repr(Feistel(SECRET_KEY))


def reference_feistel(label: str, number: int, size: int) -> int:
    """Apply a ten-round Feistel network in base ``ceil(sqrt(size))``, cycle-walking until the result is below ``size``."""
    base = math.ceil(math.sqrt(size))
    halves = [number // base, number % base]
    for round_ in range(10):
        mask = hmac.new(
            SECRET_KEY, f"{label}|{size}|{round_}|{halves[-1]}".encode(), "sha256"
        ).hexdigest()
        halves.append((halves[-2] + int(mask, 16)) % base)
    permuted = halves[-2] * base + halves[-1]
    return permuted if permuted < size else reference_feistel(label, permuted, size)


def test_pseudonyms_match_reference_feistel(pseudonyms):
    assert (
        pseudonyms["4111111111111111"][1:-1]
        == f"{reference_feistel('card 4', 11111111111111, 10**14):014}"
    )
    assert (
        pseudonyms["+49 30 123456"].replace(" ", "")
        == f"+49{10**7 + reference_feistel('phone', 20123456, 9 * 10**7)}"
    )
    dates = [
        (day, month, year)
        for year in range(1900, 2100)
        for month in range(1, 10)
        for day in range(1, 10)
    ]
    assert (
        pseudonyms["3/7/1984"]
        == "%d/%d/%d"
        % dates[reference_feistel("date", dates.index((3, 7, 1984)), len(dates))]
    )


def test_accented_email_local_part_is_fully_replaced(pseudonyms):
    assert not pseudonyms["josé.garcia@example.com"].startswith("jos")
    assert not pseudonyms["Müller@example.com"].startswith("Mü")
    assert not pseudonyms["anna@münchen.example"].startswith("anna")


@pytest.mark.parametrize(
    "after", [" 2024", " 7", " 12:30", " 99.50", " (2024)", " 10115 Berlin"]
)
def test_phone_pseudonym_is_unaffected_by_trailing_number(spark, pseudonyms, after):
    phones = [value for value, kind in VALUES.items() if kind == "phone"]
    rows = collect_pseudonymized(spark, (phone + after for phone in phones))
    assert [row.text for row in rows] == [pseudonyms[phone] + after for phone in phones]


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if VALUES[value] == "card":
            assert passes_luhn(pseudonym)
        if VALUES[value] == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    ipaddress.IPv4Address(pseudonyms["192.0.2.17"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (316) 555-0121"]) == "1" + pseudonyms[
        "316.555.0121"
    ].replace(".", "")
    assert datetime.strptime(
        pseudonyms["29.02.1984"], "%d.%m.%Y"
    ) == datetime.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        pseudonyms["Jo.Doe+7@example.com"].lower()
        == pseudonyms["jo.doe+7@EXAMPLE.com"].lower()
    )
    assert (
        pseudonyms["gb82west12345698765432"].upper()
        == pseudonyms["GB82WEST12345698765432"]
    )
    assert (
        "0{}.0{}.{}".format(*pseudonyms["3/7/1984"].split("/"))
        == pseudonyms["03.07.1984"]
    )
    assert (
        pseudonyms["+33 6 12 34 56 78"].replace("+33 ", "0")
        == pseudonyms["06 12 34 56 78"]
    )
    assert (
        pseudonyms["+44 (0)20 7946 0123"].replace("(0)", "")
        == pseudonyms["+44 20 7946 0123"]
    )
    assert (
        len(
            {
                ipaddress.IPv6Address(pseudonym)
                for value, pseudonym in pseudonyms.items()
                if VALUES[value] == "ipv6"
            }
        )
        == 1
    )


def test_replaces_adjacent_values_and_value_at_end_of_long_text(spark, pseudonyms):
    long_text = generate_text(random.Random(1), 200_000)
    pairs = [(left, right) for left in VALUES for right in VALUES]
    rows = collect_pseudonymized(
        spark, [f"{long_text} 192.0.2.17", "1984-02-29T10:00", *map(" ".join, pairs)]
    )
    expected = [
        f"{long_text} {pseudonyms['192.0.2.17']}",
        f"{pseudonyms['1984-02-29']}T10:00",
    ]
    assert [row.text for row in rows[:2]] == expected
    assert [row.text for row in rows[2:]] == [
        f"{pseudonyms[left]} {pseudonyms[right]}" for left, right in pairs
    ]


def test_pseudonyms_are_collision_free_and_key_dependent(spark):
    dates = " ".join(str(date(1999, 1, 1) + timedelta(n)) for n in range(2000))
    (row,), (other_key_row,) = collect_pseudonymized(
        spark, [dates]
    ), collect_pseudonymized(spark, [dates], b"another made-up key")
    assert len(set(map(date.fromisoformat, row.text.split()))) == 2000
    assert sum(a == b for a, b in zip(row.text.split(), other_key_row.text.split())) < 5


def test_invalid_values_are_unchanged(spark):
    invalid = [
        "4111111111111112",
        "2023-02-30",
        "1850-01-01",
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4.5",
        "666-12-3456",
    ]
    invalid += [
        "+33 6 12 34 56",
        "0.123456789",
        "01 02 03",
        "x[10::20] face::add",
        "12:30:45",
        "1:2:3:4:5:6:7:8::9",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *invalid,
        "DE00370400440532013000",
        "f4111111111111111",
        "version 4.0, 12 @ 3",
    ]
    assert [(row.text, row.spans) for row in collect_pseudonymized(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_kinds_and_month_first_options(spark, pseudonyms):
    (row,) = collect_pseudonymized(
        spark, ["02/29/1984 192.0.2.17"], kinds=["date"], month_first=True
    )
    assert (
        row.text
        == f"{date.fromisoformat(pseudonyms['1984-02-29']):%m/%d/%Y} 192.0.2.17"
    )


def test_restore_originals_round_trips_with_same_key(spark):
    texts = [*EDGE_CASE_TEXTS, "é " + ", ".join(VALUES), *VALUES]
    pseudonymized_df = pseudonymize(
        with_colliding_columns(make_documents(spark, texts)), SECRET_KEY
    ).drop("text")
    rows = restore_originals(pseudonymized_df, SECRET_KEY).orderBy("doc_id").collect()
    assert [row.original for row in rows] == texts
    assert_colliding_columns_preserved(rows)


def test_empty_table_and_empty_key(spark):
    assert collect_pseudonymized(spark, []) == []
    with pytest.raises(ValueError):
        collect_pseudonymized(spark, [], b"")


def test_query_replaces_all_pii_and_preserves_other_text(spark, medium_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\b\d{16}\b|\b\d+(?:\.\d+){3}|\+1 \(\d{3}\) \d{3}-\d{4}"
    )
    with session_settings(spark, {PSEUDONYM_KEY_SETTING: SECRET_KEY.decode()}):
        results_by_id = {
            row.doc_id: row
            for row in pseudonymized_documents(spark, medium_tables).collect()
        }
    for row in read_parquet_rows(medium_tables, "documents"):
        values = [
            value
            for value in pii_pattern.findall(row["text"])
            if not value.isdigit() or passes_luhn(value)
        ]
        result = results_by_id[row["doc_id"]]
        assert result.n_pii == len(values) and not any(
            value in result.text for value in values
        )
        assert pii_pattern.sub("", result.text) == pii_pattern.sub("", row["text"])
    assert any(row.n_pii for row in results_by_id.values()) and not any(
        row.rehearsal_key for row in results_by_id.values()
    )


def test_query_flags_rows_pseudonymized_with_default_key(spark, small_tables):
    assert pseudonymized_documents(spark, small_tables).select(
        "rehearsal_key"
    ).distinct().collect() == [(True,)]
