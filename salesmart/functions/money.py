"""Repair rules for sales amounts and unit prices.

Both rules read the raw amount, quantity and price, so apply them in one
``select``: chaining them would let the price see the repaired amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """An amount that is NULL, not positive, or differs from quantity * |price|
    becomes quantity * |price| (NULL when either is NULL)."""
    amount, qty, price = _col(amount), _col(qty), _col(price)
    expected = F.try_multiply(qty, F.when(price < 0, F.try_subtract(F.lit(0), price)).otherwise(price))
    bad = amount.isNull() | (amount <= 0) | (expected.isNotNull() & (amount != expected))
    return F.when(bad, expected).otherwise(amount)


def rounded_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, exactly in integers; NULL for a zero
    divisor or a result beyond 64 bits."""
    # Negative magnitudes exist for every 64-bit value, positive ones do not.
    n, d = F.when(num > 0, -num).otherwise(num), F.when(den > 0, -den).otherwise(den)
    rest = n % d
    whole = F.call_function("div", n, d) + F.when(rest <= d - rest, 1).otherwise(0)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("long")) \
        .when(d == -1, F.try_multiply(num, den)) \
        .when((num < 0) != (den < 0), -whole).otherwise(whole)


def imputed_price(price: str | Column, amount: str | Column, qty: str | Column) -> Column:
    """A price that is NULL or not positive becomes amount / quantity, rounded
    half away from zero; NULL when quantity is 0 or NULL or amount is NULL."""
    price, amount, qty = _col(price), _col(amount), _col(qty)
    return F.when(price.isNull() | (price <= 0), rounded_quotient(amount, qty)).otherwise(price)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when either side is NULL or the divisor is 0."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))
