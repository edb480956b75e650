"""Shared ledger constants and predicates for customer entries, product lines and grouped lines."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# An earlier upgrade migrated invoice lines into the ledger and kept the superseded lines, tagged with this marker.
GROUPED_MARKER = "(OLD GROUPED ITEM)"

# Placeholder name for an entry that has no document number.
UNNUMBERED = "/"

# The last day of the last closed fiscal year. Entries on or before this date are locked.
LOCK_DATE = date(2025, 8, 31)


def is_customer_entry() -> Column:
    """Match customer invoices and refunds."""
    return F.col("move_type").isin("out_invoice", "out_refund")


def is_product_line() -> Column:
    """Match lines for products sold or purchased, as opposed to tax, payment term or note lines."""
    return F.col("display_type") == "product"


def is_grouped_line(marker: str = GROUPED_MARKER) -> Column:
    """Match lines whose label contains ``marker`` (case-sensitive)."""
    return F.col("name").isNotNull() & F.col("name").contains(marker)
