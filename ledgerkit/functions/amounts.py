"""Money expressions: amount classes and exact two-decimal sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount class limits: above 1000 is high, 500 to 1000 inclusive is medium, below 500 is low.
HIGH_ABOVE = 1000
MEDIUM_FROM = 500
AMOUNT_CLASSES = ("high", "medium", "low")


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_class(amount, high_above: float = HIGH_ABOVE, medium_from: float = MEDIUM_FROM) -> Column:
    """``high``, ``medium`` or ``low``; the text ``None`` when the amount is null.

    Apply to cleaned amounts: NaN compares above every number and would be ``high``.
    """
    a = _as_column(amount)
    return (
        F.when(a > F.lit(high_above), F.lit("high"))
        .when(a >= F.lit(medium_from), F.lit("medium"))
        .when(a < F.lit(medium_from), F.lit("low"))
        .otherwise(F.lit("None"))
    )


def cents(c) -> Column:
    """A two-decimal money value as a whole number of cents (bigint)."""
    return F.round(_as_column(c) * 100).cast("long")


def from_cents(c) -> Column:
    """Cents back to a double; the nearest double to the exact decimal value."""
    return (_as_column(c) / F.lit(100)).cast("double")


def money_sum(c) -> Column:
    """Exact sum of two-decimal money as double, independent of row order.

    Summed as integer cents, so partial sums from any partitioning agree bit for bit.
    """
    return from_cents(F.sum(cents(c)))
