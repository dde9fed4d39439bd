"""Array column expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using the associative function ``combine``.

    Appending to an array copies it, so a sequential scan would take quadratic time. This uses a
    Hillis-Steele scan instead, doubling the stride at each step.
    """

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            array,
            combine_at_stride,
        )

    def combine_at_stride(array: Column, stride: Column) -> Column:
        return F.transform(
            array,
            lambda x, index: F.when(index < stride, x).otherwise(
                combine(F.get(array, index - stride), x)
            ),
        )

    return let(values.cast("array<bigint>"), scan)


def cumulative_sum(values: Column) -> Column:
    """Return the running totals of an array."""
    return prefix_scan(values, lambda acc, x: acc + x)
