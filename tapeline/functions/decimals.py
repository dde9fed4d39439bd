"""Exact arithmetic on prices and quantities, which have eight decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,8)"
WIDE_AMOUNT_TYPE = "decimal(38,8)"


def exact_sum(amount: str) -> Column:
    """Sum an amount column at maximum decimal precision to avoid overflow."""
    return F.sum(F.col(amount).cast(WIDE_AMOUNT_TYPE))


def exact_mean(total: str, count: str) -> Column:
    """Divide the ``total`` column by the ``count`` column, rounding once, half away from zero.

    Double rounding can change the last digit. Spark rounds a quotient to the scale of its result
    type, which for ``WIDE_AMOUNT_TYPE`` divided by a count is already the final scale of 8.
    The result is null if the count is 0.
    """
    return F.try_divide(F.col(total).cast(WIDE_AMOUNT_TYPE), F.col(count)).cast(
        AMOUNT_TYPE
    )


def downcast_or_fail(total: Column, error_message: Column) -> Column:
    """Downcast a sum to ``AMOUNT_TYPE``, failing the job on overflow regardless of ANSI mode."""
    return F.coalesce(total.try_cast(AMOUNT_TYPE), F.raise_error(error_message))


def notional() -> Column:
    """Compute a trade's notional value (price times quantity)."""
    return F.expr("CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE)")
