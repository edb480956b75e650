"""Keyed, format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation is mapped to its index among all valid values of the same format. A keyed Feistel
network permutes the index, and the result is formatted with the original punctuation and recomputed check digits. A
pseudonym is therefore a valid card number, address or date of the same length. The mapping is deterministic across
documents, collision-free, and reversible with the key. It needs no lookup table, so it runs in a single pass with no
shuffle.
"""

import hmac
import ipaddress
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.llm.batches import map_texts, with_output
from tablemend.llm.phone_numbers import (
    PHONE_PATTERN,
    is_north_american,
    split_number,
    extract_phone_number,
)

FEISTEL_ROUNDS = 10
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

# Code point ranges for accented Latin, extended Latin, Greek and Cyrillic. Letters are replaced within their script.
SCRIPT_RANGES = (
    range(0xE0, 0x100),
    range(0x100, 0x250),
    range(0x370, 0x400),
    range(0x400, 0x530),
    range(0x1E00, 0x1F00),
)

# The lengths of European IBANs by country.
IBAN_LENGTHS = dict(
    AD=24,
    AT=20,
    BE=16,
    BG=22,
    CH=21,
    CY=28,
    CZ=24,
    DE=22,
    DK=18,
    EE=20,
    ES=24,
    FI=18,
    FR=27,
    GB=22,
    GI=23,
    GR=27,
    HR=21,
    HU=28,
    IE=22,
    IS=26,
    IT=27,
    LI=21,
    LT=20,
    LU=20,
    LV=21,
    MC=27,
    MT=31,
    NL=18,
    NO=15,
    PL=28,
    PT=25,
    RO=24,
    SE=24,
    SI=19,
    SK=24,
    SM=27,
    TR=26,
    UA=29,
    VA=22,
)

_RESULT_SCHEMA = "struct<text: string, spans: array<struct<kind: string, start: bigint, end: bigint>>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class Feistel:
    """A Feistel cipher that defines a keyed permutation for each tweak and domain size."""

    key: bytes
    inverse: bool = False

    def __repr__(self) -> str:
        return f"Feistel(inverse={self.inverse})"

    def permute(self, tweak: str, number: int, size: int) -> int:
        """Permute a number in ``range(size)`` by cycle walking over a domain rounded up to a perfect square."""
        modulus = math.isqrt(size - 1) + 1

        def round_function(round_: int, half: int) -> int:
            return int.from_bytes(
                hmac.digest(
                    self.key, f"{tweak}|{size}|{round_}|{half}".encode(), "sha256"
                ),
                "big",
            )

        while True:
            left, right = divmod(number, modulus)
            for round_ in range(FEISTEL_ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(FEISTEL_ROUNDS - 1 - round_, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_, right)) % modulus,
                    )
            number = left * modulus + right
            if number < size:
                return number

    def permute_fields(
        self, tweak: str, values: Sequence, domains: Sequence[Sequence]
    ) -> list:
        """Permute several fields as one mixed-radix number. Raises ``ValueError`` if a value is outside its domain."""
        number = 0
        for value, domain in zip(values, domains):
            number = number * len(domain) + domain.index(value)
        number = self.permute(tweak, number, math.prod(map(len, domains)))
        fields = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            fields.append(domain[index])
        return fields[::-1]

    def permute_characters(
        self, tweak: str, value: str, domains: Sequence[str] | None = None
    ) -> str:
        """Permute a string. By default, only digits and letters change, keeping their class, script and case."""
        domains = domains or [_build_alphabets().get(char, char) for char in value]
        case_folded = [
            char if char in domain else char.lower()
            for char, domain in zip(value, domains)
        ]
        permuted = self.permute_fields(tweak, case_folded, domains)
        return "".join(
            new if old == folded else new.upper()
            for old, folded, new in zip(value, case_folded, permuted)
        )


@cache
def _build_alphabets() -> dict[str, str]:
    """Map each digit, and each letter with a one-to-one case mapping, to its replacement alphabet."""
    script_alphabets = (
        "".join(c for c in map(chr, script) if c.upper() != c == c.upper().lower())
        for script in SCRIPT_RANGES
    )
    return {
        char: alphabet
        for alphabet in (digits, ascii_lowercase, *script_alphabets)
        for char in alphabet + alphabet.upper()
    }


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, unformatted: str) -> str:
    chars = iter(unformatted)
    return "".join(next(chars) if char.isalnum() else char for char in value)


def _luhn_digit(number: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(number))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _permute_card(cipher: Feistel, value: str) -> str:
    number = _strip_separators(value)
    if _luhn_digit(number[:-1]) != number[-1]:
        raise ValueError("wrong check digit")
    permuted = number[0] + cipher.permute_characters(f"card {number[0]}", number[1:-1])
    return _restore_separators(value, permuted + _luhn_digit(permuted))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02}"


def _permute_iban(cipher: Feistel, value: str) -> str:
    country = value[:2].upper()
    account = _strip_separators(value)[4:]
    # Require a known country code for lowercase IBANs, since hashes and identifiers can look similar.
    if len(account) + 4 != IBAN_LENGTHS.get(
        country, len(account) + 4 if value.isupper() else None
    ):
        raise ValueError("wrong length")
    if _iban_check_digits(country, account) != value[2:4]:
        raise ValueError("wrong check digits")
    permuted = cipher.permute_characters(f"iban {country}", account)
    return _restore_separators(
        value, value[:2] + _iban_check_digits(country, permuted) + permuted
    )


def _permute_ssn(cipher: Feistel, value: str) -> str:
    domains = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10000)]
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_fields("ssn", list(map(int, value.split("-"))), domains)
    )


def _permute_ipv4(cipher: Feistel, value: str) -> str:
    octets = value.split(".")
    ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    domains = [ranges_by_width[len(octet)] for octet in octets]
    return ".".join(
        map(str, cipher.permute_fields("ipv4", list(map(int, octets)), domains))
    )


def _permute_ipv6(cipher: Feistel, value: str) -> str:
    """Permute only the significant digits, so all notations of an address map to the same replacement address."""
    groups = [
        group.lstrip("0") for group in ipaddress.IPv6Address(value).exploded.split(":")
    ]
    if sum(map(bool, groups)) < 2 or not any(
        len(group) == 4 and not group.isalpha() for group in groups
    ):
        raise ValueError("more like a slice or a scope in program code")
    positions = [
        (match.start(), pos)
        for match in re.finditer("[^0:][^:]*", value)
        for pos in range(*match.span())
    ]
    domains = [
        "abcdef" if value[pos].isalpha() else digits[pos == start :]
        for start, pos in positions
    ]
    permuted = cipher.permute_characters(
        "ipv6", "".join(value[pos] for _, pos in positions), domains
    )
    return _overwrite_spans(
        value, [(pos, char) for (_, pos), char in zip(positions, permuted)]
    )


def _permute_phone(cipher: Feistel, value: str) -> str:
    """Permute a phone number independently of its calling code, so its national and international forms still match."""
    prefix, number = split_number(value)
    domains = [digits[1:], *[digits] * (len(number) - 1)]
    if is_north_american(prefix):
        # North American area codes and exchanges start with 2-9. Any other leading digit is left unchanged.
        domains[0], domains[3] = (
            digit if digit < "2" else digits[2:] for digit in (number[0], number[3])
        )
    return _restore_separators(
        value, prefix + cipher.permute_characters("phone", number, domains)
    )


def _date_class(day: date) -> tuple[bool, bool, bool]:
    return day.month < 10, day.day < 10, day.day <= 12


@cache
def _days_in_class(date_class: tuple[bool, bool, bool]) -> list[int]:
    return [
        day
        for day in range(FIRST_DAY, LAST_DAY + 1)
        if _date_class(date.fromordinal(day)) == date_class
    ]


def _permute_date(cipher: Feistel, value: str, month_first: bool) -> str:
    """Permute a date, preserving field widths and day/month ambiguity so the result fits every date format."""
    parts = re.split(r"\D", value)
    is_month_first = (
        "/" in value and int(parts[0]) <= 12 and (month_first or int(parts[1]) > 12)
    )
    order = "ymd" if len(parts[0]) == 4 else "mdy" if is_month_first else "dmy"
    parsed_date = date(*(int(parts[order.index(field)]) for field in "ymd"))
    if not FIRST_DAY <= parsed_date.toordinal() <= LAST_DAY:
        raise ValueError("outside the range of days")
    days = _days_in_class(_date_class(parsed_date))
    permuted = date.fromordinal(
        days[
            cipher.permute(
                "date", bisect_left(days, parsed_date.toordinal()), len(days)
            )
        ]
    )
    fields = {"y": permuted.year, "m": permuted.month, "d": permuted.day}
    return _restore_separators(
        value,
        "".join(f"{fields[field]:0{len(part)}}" for field, part in zip(order, parts)),
    )


def _permute_email(cipher: Feistel, value: str) -> str:
    local_part, domain = value.split("@")
    return (
        f"{cipher.permute_characters(f'email {domain.lower()}', local_part)}@{domain}"
    )


_LETTERS = r"A-Za-zÀ-ÖØ-öø-\u024f\u0300-\u052f\u1e00-\u1eff"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"

# Regex for each kind of PII, in the order they are tried at each position.
PII_PATTERNS = {
    "email": rf"[{_LETTERS}\d][{_LETTERS}\w.%+'-]{{0,63}}@(?:[{_LETTERS}\d-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}",
    "iban": f"{_IBAN}|{_IBAN.replace('A-Z', 'a-z')}",
    "ipv6": r"G(?:(?::G){7}|(?::G){0,6}::(?:G(?::G){0,6})?)(?![:.]\w)".replace(
        "G", _HEX_GROUP
    ),
    "ssn": r"\d{3}-\d\d-\d{4}",
    "date": r"\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}|(?<!\d\.)\d\d?\.\d\d?\.\d{4}|\d\d?-\d\d?-\d{4}",
    "phone": PHONE_PATTERN,
    "ipv4": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "card": r"(?<!\d\.)[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})",
}

# A match must not be adjacent to an ASCII letter or digit, except that a time may follow a date.
_BEFORE = r"(?<![A-Za-z\d])"
_AFTER = r"(?:(?![A-Za-z\d])|(?=T\d\d:))"
_COMPILED_PATTERNS = {
    kind: re.compile(f"{_BEFORE}(?:{pattern}){_AFTER}", re.ASCII)
    for kind, pattern in PII_PATTERNS.items()
}
_ANY_PII_PATTERN = re.compile(
    f"{_BEFORE}(?:{'|'.join(PII_PATTERNS.values())}){_AFTER}", re.ASCII
)
_PII_PREFILTER_PATTERN = r"@|::|\d[ .-]?\d"


class _Rewriter:
    def __init__(
        self,
        cipher: Feistel,
        month_first: bool,
        kinds: Sequence[str] = tuple(PII_PATTERNS),
    ):
        if not cipher.key:
            raise ValueError("pseudonyms need a secret key")
        handlers = {
            "email": _permute_email,
            "iban": _permute_iban,
            "ipv6": _permute_ipv6,
            "phone": _permute_phone,
            "ssn": _permute_ssn,
        }
        handlers |= {
            "date": partial(_permute_date, month_first=month_first),
            "ipv4": _permute_ipv4,
            "card": _permute_card,
        }
        enabled = {kind: partial(handlers[kind], cipher) for kind in kinds}
        self._formats: dict[str, Callable[[str], str]] = {
            kind: enabled[kind] for kind in PII_PATTERNS if kind in enabled
        }

    def _valid_at(self, text: str, start: int) -> tuple[str, str] | None:
        """Return the kind and pseudonym of the first match at ``start`` that passes validation, or ``None``."""
        for kind, handler in self._formats.items():
            end = len(text)
            while match := _COMPILED_PATTERNS[kind].match(text, start, end):
                try:
                    return kind, handler(
                        extract_phone_number(match[0]) if kind == "phone" else match[0]
                    )
                except ValueError:
                    # Retry without the last group, which may be the next word rather than part of the value.
                    end = start + match[0].rfind(" ")
        return None

    def _find(self, text: str) -> Iterator[tuple[str, int, str]]:
        pos = 0
        while match := _ANY_PII_PATTERN.search(text, pos):
            pos = match.start() + 1
            if valid_match := self._valid_at(text, match.start()):
                yield valid_match[0], match.start(), valid_match[1]
                pos = match.start() + len(valid_match[1])

    def replace_all(self, texts: pa.Array) -> pa.Array:
        """Return the pseudonymized text and PII spans for each input. The text is null if no PII was found."""
        results = [(None, [])] * len(texts)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)
        ).to_pylist():
            if matches := list(self._find(text := texts[row_index].as_py())):
                spans = [
                    (kind, start, start + len(pseudonym))
                    for kind, start, pseudonym in matches
                ]
                results[row_index] = (
                    _overwrite_spans(
                        text, [(start, pseudonym) for _, start, pseudonym in matches]
                    ),
                    spans,
                )
        return pa.array(results, _RESULT_TYPE)

    def replace_spans(self, results: pa.Array) -> pa.Array:
        def rewrite(text: str | None, spans: list[dict]) -> str | None:
            replacements = [
                (
                    span["start"],
                    self._formats[span["kind"]](text[span["start"] : span["end"]]),
                )
                for span in spans
            ]
            return _overwrite_spans(text, replacements) if replacements else text

        return pa.array(
            [result and rewrite(**result) for result in results.to_pylist()],
            pa.string(),
        )


def _overwrite_spans(text: str, replacements: list[tuple[int, str]]) -> str:
    parts, prev_end = [], 0
    for start, value in replacements:
        parts += text[prev_end:start], value
        prev_end = start + len(value)
    return "".join([*parts, text[prev_end:]])


def pseudonymize(
    documents: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(PII_PATTERNS),
    month_first: bool = False,
    text: str = "text",
    output: str = "pseudonymized",
) -> DataFrame:
    """Add a struct column with the full pseudonymized ``text`` and its ``spans`` (kind, start, end) in code points.

    Card numbers (Luhn) keep their first digit, IBANs (mod 97) their country code, phone numbers their calling code and
    email addresses their domain. Social security numbers and IP addresses stay within their valid ranges. Dates from
    1900 to 2099 are permuted within that range, consistently across formats. Ambiguous slash-separated dates are parsed
    day-first unless ``month_first`` is set. Values that fail validation are left unchanged. As with any random
    permutation, one value in each format's domain is expected to map to itself.

    Dates with a two-digit year or a month name, and phone numbers with neither a calling code nor separators, are too
    ambiguous to replace. A version number that is also a valid date is treated as a date. See ``phone_numbers`` for how
    the end of a phone number is detected when other numbers follow it.

    Overlapping matches are resolved by leftmost position, then by order in ``PII_PATTERNS``. Null and empty texts are
    returned unchanged with no spans. Duplicate rows get identical results, and empty input produces empty output. An
    existing column with the same name as ``output`` is preserved as ``input_<output>``.
    """
    result = map_texts(
        documents.sparkSession,
        text,
        _Rewriter(Feistel(key), month_first, kinds).replace_all,
        _RESULT_SCHEMA,
    )
    return with_output(
        documents,
        output,
        result.withField("text", F.coalesce(result["text"], F.col(text))),
    )


def restore_originals(
    documents: DataFrame,
    key: bytes,
    month_first: bool = False,
    result: str = "pseudonymized",
    output: str = "original",
) -> DataFrame:
    """Add the original text by reversing ``pseudonymize`` on the ``result`` struct with the same key. Preserves nulls."""
    rewriter = _Rewriter(Feistel(key, inverse=True), month_first)

    def restore(results: pa.Array) -> pa.Array:
        return rewriter.replace_spans(results)

    return with_output(documents, output, F.arrow_udf(restore, "string")(result))
