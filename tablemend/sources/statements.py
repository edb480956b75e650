"""Parse CSV bank statements. Headers, footers and column names vary by bank, and column order varies by file.

Spark's CSV reader needs one layout for all files and cannot skip a footer, so the files are parsed with
column expressions instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.money import AMOUNT_TYPE, null_to_zero
from tablemend.functions.predicates import any_of
from tablemend.functions.text import remap_values, replace_literal, decode_utf8

STATEMENT_COLUMNS = (
    "path",
    "record_no",
    "bank",
    "date",
    "amount",
    "description",
    "notes",
    "reference",
)
QUARANTINE_COLUMNS = ("path", "record_no", "bank", "raw_text", "reason")

# Matches the content of a double-quoted value, where quotes are escaped by doubling.
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'

FIELDS = ("date", "debit", "credit", "description", "notes", "reference")


@dataclass(frozen=True)
class BankMapping:
    """The layout of the files under ``statements/<bank>/``. The last header line contains the column names.

    The amount is credit minus debit, negated if ``inverse_sign`` is set. Columns set to None are not read.
    """

    bank: str
    header_lines: int = 1
    footer_lines: int = 0
    delimiter: str = ";"
    inverse_sign: bool = False
    date: str = "Date"
    debit: str | None = "Débit"
    credit: str | None = "Crédit"
    description: str | None = None
    notes: str | None = None
    reference: str | None = None

    @property
    def headings(self) -> Column:
        return F.lit([getattr(self, field) for field in FIELDS])

    @property
    def field_pattern(self) -> str:
        """Regex matching a delimiter and the following field, which may start with a quoted section."""
        escaped_delimiter = rf"\x{{{ord(self.delimiter):x}}}"
        return f'{escaped_delimiter}((?:"{QUOTED_CONTENT_PATTERN}"?)?[^{escaped_delimiter}]*+)'


BANKS = (
    BankMapping(
        "bank_a",
        header_lines=5,
        footer_lines=1,
        description="Libellé",
        reference="Référence",
    ),
    BankMapping("bank_b", description="Libellé de la dépense", notes="Type de dépense"),
)


def select_statement_files(
    files_df: DataFrame, banks: Sequence[BankMapping] = BANKS
) -> DataFrame:
    """Return (path, bank, content) for the files that belong to one of the given banks."""
    is_statement = any_of(
        F.col("path").startswith(f"statements/{mapping.bank}/") for mapping in banks
    )
    return files_df.filter(is_statement).select(
        "path", F.split_part("path", F.lit("/"), F.lit(2)).alias("bank"), "content"
    )


def unquoted(field: Column) -> Column:
    """Remove CSV quoting from a field."""
    content, suffix = (
        F.regexp_extract(field, f'(?s)\\A"({QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'), F.concat(replace_literal(content, '""', '"'), suffix)
    ).otherwise(field)


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in strict dd/mm/yyyy format, returning null if it is invalid."""
    iso_date = F.array_join(F.reverse(F.split(text, "/")), "-")
    return F.when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"), iso_date.try_cast("date")
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse an amount with up to 12 digits before the decimal comma and 2 after it, returning null if it is invalid."""
    is_valid = text.rlike(r"\A-?[0-9]{1,12}(,[0-9]{1,2})?\z")
    return F.when(is_valid, replace_literal(text, ",", ".").try_cast(AMOUNT_TYPE))


def _get_bank_setting(banks: Sequence[BankMapping], name: str) -> Column:
    """Look up a ``BankMapping`` attribute for each row's bank."""
    return remap_values(
        F.col("bank"), {mapping.bank: getattr(mapping, name) for mapping in banks}
    )


def _split_fields(line: Column, banks: Sequence[BankMapping]) -> Column:
    return F.regexp_extract_all(
        F.concat(_get_bank_setting(banks, "delimiter"), line),
        _get_bank_setting(banks, "field_pattern"),
    )


def _split_records(statements_df: DataFrame, banks: Sequence[BankMapping]) -> DataFrame:
    """Explode files into one row per record, with field positions in ``places``. A non-UTF-8 file yields one row."""
    text = F.regexp_replace(decode_utf8(F.col("content")), "\\A\ufeff", "")
    lines = F.col("lines")
    header_lines = _get_bank_setting(banks, "header_lines")
    positions = F.transform(
        _get_bank_setting(banks, "headings"),
        lambda name: F.array_position("headings", name) - 1,
    )
    record_count = F.greatest(
        F.size(lines) - header_lines - _get_bank_setting(banks, "footer_lines"),
        F.lit(0),
    )
    body = F.coalesce(
        F.slice(lines, header_lines + 1, record_count), F.array(F.lit(None))
    )
    return (
        statements_df.withColumn("lines", F.array_remove(F.split(text, r"\r?\n"), ""))
        .withColumn(
            "headings",
            F.transform(_split_fields(F.get(lines, header_lines - 1), banks), unquoted),
        )
        .withColumn("places", positions.cast("array<int>"))
        .select("*", F.posexplode(body).alias("index", "raw_text"))
        .drop("content", "lines", "headings")
    )


def parse_statements(
    statements_df: DataFrame,
    banks: Sequence[BankMapping] = BANKS,
    file_key: str = "path",
) -> DataFrame:
    """Parse the output of ``select_statement_files`` into one row per record or unreadable file.

    Invalid rows have a ``reason``. Records are repartitioned before parsing so that a very long statement does not
    cause task skew. The partition key includes ``file_key``, which must be stable for each file across task retries.
    """

    def is_invalid_amount(side: str) -> Column:
        return F.col(side).isNotNull() & F.col(f"{side}_amount").isNull()

    raw_text = F.col("raw_text")
    selected_fields = F.array(
        *(F.get("fields", F.col("places")[i]) for i in range(len(FIELDS)))
    )
    parsed_amounts = {
        f"{side}_amount": parse_decimal_comma(F.col(side))
        for side in ("debit", "credit")
    }
    amount = null_to_zero("credit_amount") - null_to_zero("debit_amount")
    result_columns = {
        "record_no": F.when(raw_text.isNotNull(), F.col("index") + 1),
        "amount": F.when(_get_bank_setting(banks, "inverse_sign"), -amount)
        .otherwise(amount)
        .cast(AMOUNT_TYPE),
        "reason": F.when(raw_text.isNull(), "not_utf8")
        .when(F.col("date").isNull(), "bad_date")
        .when(is_invalid_amount("debit") | is_invalid_amount("credit"), "bad_number")
        .when(F.coalesce("debit", "credit").isNull(), "no_amount"),
    }
    return (
        _split_records(statements_df, banks)
        .repartition(file_key, "index")
        .withColumn("fields", _split_fields(raw_text, banks))
        .withColumn(
            "values",
            F.transform(selected_fields, lambda field: F.trim(unquoted(field))),
        )
        .withColumns(
            {
                field: F.nullif(F.col("values")[i], F.lit(""))
                for i, field in enumerate(FIELDS)
            }
        )
        .withColumns({"date": parse_day_first_date(F.col("date")), **parsed_amounts})
        .withColumns(result_columns)
        .select(
            *STATEMENT_COLUMNS,
            F.when(F.col("reason").isNotNull(), raw_text).alias("raw_text"),
            "reason",
        )
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed statement lines with typed columns."""
    return parsed_df.filter(F.col("reason").isNull()).select(*STATEMENT_COLUMNS)


def get_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records and files to quarantine, with their raw text and rejection reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
