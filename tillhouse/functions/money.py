"""Exact arithmetic for monetary amounts and percentages.

Amounts are decimals, so a total does not depend on how the rows were partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    substr,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(38,8)"


def line_revenue(
    quantity_col: str = "quantity", unit_price_col: str = "unit_price"
) -> Column:
    """Return a sale's unrounded revenue: quantity times unit price."""
    return (col(quantity_col) * col(unit_price_col)).cast(MONEY_TYPE)


def negate_amount(amount: Column) -> Column:
    """Negate an amount without precision loss. Spark's unary minus would round it to 34 digits."""
    text = amount.cast("string")
    negated = when(amount < 0, substr(text, lit(2))).otherwise(concat(lit("-"), text))
    return negated.cast(MONEY_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount or count, returning zero instead of null for empty input."""
    return coalesce(F.sum(amount), lit(0))


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places, with ties away from zero (HALF_UP)."""
    return F.round(amount, 2)


def mean_to_cents(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded to two decimal places, or null if the count is zero.

    Spark's decimal division rounds to eight places, so a quotient just below half a cent could be
    double-rounded upward. Subtracting the remainder first makes the division exact to three places.
    """
    divisor = nullif(count, lit(0))
    return round_to_cents(
        (amount - amount % (divisor * lit(Decimal("0.001")))) / divisor
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the latter is zero."""
    return try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def exceeds_percentage(count: Column, total: Column, threshold_pct: float) -> Column:
    """Return whether ``count`` exceeds ``threshold_pct`` percent of ``total``, without dividing."""
    return count.cast("decimal(20,0)") * 100 > total * lit(Decimal(str(threshold_pct)))
