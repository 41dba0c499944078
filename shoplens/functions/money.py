"""Exact money arithmetic.

Prices arrive as doubles. Summing doubles depends on the order of the rows,
which changes with partitioning, so money is carried as whole cents in a
64-bit integer instead: the price is rounded half up to cents once per line,
multiplied by the quantity, and only the final sum is turned into a
``decimal(38,2)``. Long sums stay in generated code and need no BigDecimal
per row, yet give exactly the decimal result. A sum that overflows 64 bits
raises under ANSI mode instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions._cols import as_col

MONEY = "decimal(38,2)"


def price_cents(price: Column | str) -> Column:
    """A double price rounded half up to cents, as a bigint number of cents."""
    return (as_col(price).cast("decimal(16,2)") * 100).cast("bigint")


def line_cents(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times the cent-rounded price, in cents; NULL when the price is NULL."""
    return as_col(quantity).cast("bigint") * price_cents(price)


def cents_to_money(cents: Column | str) -> Column:
    """Whole cents as an exact ``decimal(38,2)`` amount."""
    return (as_col(cents).cast("decimal(38,0)") / 100).cast(MONEY)


def money_sum(quantity: Column | str, price: Column | str) -> Column:
    """Exact sum of quantity x price over a group, as ``decimal(38,2)``.

    Lines without a price add nothing; the result is NULL if no line has one.
    """
    return cents_to_money(F.sum(line_cents(quantity, price)))
