"""Exact arithmetic on amounts. Money is always decimal, never floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemend.functions.text import remap_values

AMOUNT_TYPE = "decimal(20,6)"
TOTAL_TYPE = "decimal(30,6)"
MAX_SCALE = 6


def null_to_zero(amount: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(amount, F.lit(0))


def round_to_scale(amount: Column, scale_col: Column) -> Column:
    """Round half away from zero to a per-row scale. Returns null if the scale is outside 0 to 6.

    Spark only rounds to a constant scale and each scale yields a different type, so all branches are cast to one type.
    """
    return remap_values(
        scale_col,
        {
            scale: F.round(amount, scale).cast(TOTAL_TYPE)
            for scale in range(MAX_SCALE + 1)
        },
    )


def signed_amount(subtotal: Column, move_type: Column) -> Column:
    """Return a sales line's signed balance: a debit for a customer refund, otherwise a credit."""
    return F.when(move_type == "out_refund", null_to_zero(subtotal)).otherwise(
        -null_to_zero(subtotal)
    )


def split_debit_credit(balance: Column) -> tuple[Column, Column]:
    """Split a signed amount into (debit, credit), at least one of which is 0."""
    return F.greatest(balance, F.lit(0)), F.greatest(-balance, F.lit(0))
