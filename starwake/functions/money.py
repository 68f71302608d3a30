"""Exact decimal arithmetic for monetary amounts, at scale 10.

Spark reduces the scale whenever a result's precision would exceed 38 digits, so the operand types
here are chosen to keep every intermediate result within that limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwake.schemas import AMOUNT

# Prices are rounded to this many decimal places before being compared for equality.
PRICE_PLACES = 6

_OPERAND_TYPE = "decimal(37,10)"


def normalize_for_comparison(column: str) -> str:
    """Return the SQL expression used to compare a column: prices are rounded, other columns are unchanged."""
    return (
        f"round({column}, {PRICE_PLACES})" if column.endswith("unity_price") else column
    )


def total(amount: Column) -> Column:
    """Sum `amount`, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(AMOUNT))


def subtract_decimals(left: Column, right: Column) -> Column:
    return left.cast(_OPERAND_TYPE) - right.cast(_OPERAND_TYPE)


def multiply_by_price(quantity: Column, price: Column) -> Column:
    """Multiply a 64-bit quantity by a price, handling the price's integer and fractional parts separately."""
    integer_product = quantity * price.cast("bigint").cast("decimal(17,0)")
    fractional_product = quantity * (price % 1).cast("decimal(10,10)")
    return integer_product.cast(_OPERAND_TYPE) + fractional_product.cast(_OPERAND_TYPE)
