"""Phone number validation, and boundary detection for phone numbers followed by other digits."""

import re

_MORE_DIGITS = r"(?:(?:[ ./-]|\)[ -]?| ?\()?\d)"

# Matches international numbers, national numbers with trunk prefix 0, and North American numbers. The first two
# greedily consume any trailing numbers, which ``extract_phone_number`` trims.
PHONE_PATTERN = (
    rf"(?:\+[1-9]|(?<!\d[.,])(?:\((?=\d{{2,6}}\)))?00?[1-9](?=\d{{0,4}}[ ./)-])){_MORE_DIGITS}{{6,24}}"
    r"|(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)

# Minimum and maximum digit counts after the calling code and any trunk prefix, for codes with a narrower range.
NUMBER_LENGTHS = {
    "1": (10, 10),
    "7": (10, 10),
    "30": (10, 10),
    "31": (9, 9),
    "32": (8, 9),
    "33": (9, 9),
    "34": (9, 9),
    "41": (9, 9),
    "44": (9, 10),
    "45": (8, 8),
    "47": (8, 8),
    "48": (9, 9),
    "52": (10, 10),
    "55": (10, 11),
    "61": (9, 9),
    "81": (9, 10),
    "86": (10, 11),
    "90": (10, 10),
    "91": (10, 10),
    "351": (9, 9),
}
INTERNATIONAL_LENGTHS = (6, 12)
NATIONAL_LENGTHS = (8, 11)
PAIRED_LENGTHS = (9, 9)

# A number with at least this many digits is considered complete unless the next group looks like a continuation.
TYPICAL_NUMBER_LENGTH = 8
# A group with at least this many digits is treated as a complete subscriber number.
SUBSCRIBER_DIGITS = 5

# Calling codes are prefix-free: 1 and 7 have one digit, the other listed codes have two, and the rest have three.
_CALLING_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{0,3}"
)
_DIGIT_PAIRS = re.compile(r"0\d(?:\D\d\d){3}(?!\d)")
_YEAR = re.compile(r"(?:19|20)\d\d")


def is_north_american(prefix: str) -> bool:
    return prefix in ("", "1", "001")


def _prefix_and_lengths(value: str) -> tuple[str, tuple[int, int]]:
    digits = re.sub(r"\D", "", value)
    if value.startswith("+") or digits.startswith("00"):
        code_match = _CALLING_CODE.match(digits, 0 if value.startswith("+") else 2)
        has_trunk_prefix = code_match[0] != "1" and digits.startswith(
            "0", code_match.end()
        )
        return digits[: code_match.end() + has_trunk_prefix], NUMBER_LENGTHS.get(
            code_match[0], INTERNATIONAL_LENGTHS
        )
    if digits.startswith("0"):
        return "0", PAIRED_LENGTHS if _DIGIT_PAIRS.match(value) else NATIONAL_LENGTHS
    return digits[:-10], NUMBER_LENGTHS["1"]


def split_number(value: str) -> tuple[str, str]:
    """Split a phone number into dialing prefix and national number. Raises ``ValueError`` if its length is invalid."""
    prefix, (min_digits, max_digits) = _prefix_and_lengths(value)
    number = re.sub(r"\D", "", value)[len(prefix) :]
    if not min_digits <= len(number) <= max_digits:
        raise ValueError("not the length of a phone number")
    return prefix, number


def extract_phone_number(candidate: str) -> str:
    """Extract the leading phone number from a sequence of digit groups.

    Once the number has a valid length, it ends before a group that would exceed the maximum length, or at a space after
    a subscriber number. After ``TYPICAL_NUMBER_LENGTH`` digits, it also ends at a space before a year, a shorter group,
    or a group followed by punctuation. For countries with variable-length numbers, any other group is included.
    """
    prefix, (min_digits, max_digits) = _prefix_and_lengths(candidate)
    groups = list(re.finditer(r"\d+", candidate))
    length = -len(prefix)
    for group, next_group in zip(groups, groups[1:]):
        length += len(group[0])
        format_differs = (
            len(next_group[0]) < len(group[0])
            or candidate[next_group.end() : next_group.end() + 1].strip()
        )
        next_is_unrelated = length >= TYPICAL_NUMBER_LENGTH and (
            format_differs or _YEAR.fullmatch(next_group[0])
        )
        is_boundary = candidate[group.end()] == " " and (
            len(group[0]) >= SUBSCRIBER_DIGITS or next_is_unrelated
        )
        if length >= min_digits and (
            is_boundary or length + len(next_group[0]) > max_digits
        ):
            return candidate[: group.end()]
    return candidate
