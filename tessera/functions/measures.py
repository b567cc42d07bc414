"""Repair of order-line measures from the raw amount, quantity and price.

Both repairs read only the raw values: the price repair does not see the
repaired amount.  A comparison with a NULL operand is unknown, so it never
triggers a repair.  Arithmetic runs in 64 bits and is range-checked, so the
result does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1


def checked_int(v: Column, what: str) -> Column:
    """Cast a 64-bit value to int, raising when it does not fit."""
    return F.when(v.isNull() | v.between(_INT_MIN, _INT_MAX), v.cast("int")) \
        .otherwise(F.raise_error(F.lit(f"{what} out of integer range")).cast("int"))


def expected_amount(quantity: Column, price: Column) -> Column:
    """quantity * |price| as bigint."""
    return quantity.cast("long") * F.abs(price.cast("long"))


def repaired_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Amount, replaced by quantity * |price| when NULL, <= 0 or inconsistent."""
    expected = expected_amount(quantity, price)
    bad = amount.isNull() | (amount <= 0) | (amount.cast("long") != expected)
    return checked_int(F.when(bad, expected).otherwise(amount.cast("long")), "sales amount")


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", a.cast("long"), F.nullif(b.cast("long"), F.lit(0)))


def repaired_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Price, replaced by raw amount / quantity (truncated toward zero) when NULL or <= 0."""
    bad = price.isNull() | (price <= 0)
    return checked_int(F.when(bad, int_div(amount, quantity)).otherwise(price.cast("long")),
                       "unit price")
