"""Time series helpers: time grids, missing-label filling and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.ordering import OrderedScan, total
from tapeline.session import get_parallelism

_STEPS_PER_BLOCK = 1440


def time_grid(
    ranges: DataFrame, start_col: str, end_col: str, step_seconds: int, output_col: str
) -> DataFrame:
    """Explode each time range into one row per step from ``start_col`` to ``end_col``, inclusive.

    Ranges are split into blocks first, so a long range never becomes one large array in a row.
    """
    block_seconds = step_seconds * _STEPS_PER_BLOCK
    end = F.unix_seconds(end_col)
    blocks = ranges.withColumn(
        "_block",
        F.explode(F.sequence(F.unix_seconds(start_col), end, F.lit(block_seconds))),
    )
    steps = F.sequence(
        "_block",
        F.least(F.col("_block") + (block_seconds - step_seconds), end),
        F.lit(step_seconds),
    )
    return (
        blocks.repartition(get_parallelism(ranges.sparkSession))
        .withColumn("_step", F.explode(steps))
        .withColumn(output_col, F.timestamp_seconds("_step"))
        .drop("_block", "_step")
    )


def fill_missing_labels(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each of ``labels`` that is missing from a summary."""
    all_labels = df.sparkSession.tvf.explode(F.array(*map(F.lit, labels))).toDF(
        label_col
    )
    return all_labels.join(df, label_col, "left")


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``sample_count``, ``least``, ``mean``, ``greatest`` and named percentiles per group.

    Percentiles are linearly interpolated between adjacent ranks; nulls are ignored.
    Spark's built-in exact ``percentile`` holds a group's values in one task's memory. This counts
    each distinct value first, then ranks them with an ordered scan, so groups can be any size.
    ``df`` is read more than once and should be cheap to scan.
    """
    values = df.select(*group_by, F.col(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    value_counts = values.groupBy(*group_by, "_value").agg(
        F.count("*").alias("_copies")
    )
    ranked = OrderedScan.of(values, ["_value"], by=group_by).annotate(
        value_counts,
        before={"_below": total("_copies")},
        overall={"_count": total("_copies")},
    )
    return ranked.groupBy(*group_by).agg(
        F.sum("_copies").alias("sample_count"),
        F.min("_value").alias("least"),
        F.expr("sum(_value * _copies) / sum(_copies) AS mean"),
        F.max("_value").alias("greatest"),
        *(
            _interpolate_percentile(quantile).alias(name)
            for name, quantile in percentiles.items()
        ),
    )


def _interpolate_percentile(quantile: float) -> Column:
    rank = f"({quantile}D * (_count - 1))"
    lower = f"max(IF(_below <= floor({rank}), _value, NULL))"
    upper = f"max(IF(_below <= ceil({rank}), _value, NULL))"
    interpolated = f"{lower} + ({upper} - {lower}) * max({rank} % 1)"
    return F.expr(f"IF({lower} = {upper}, {lower}, {interpolated})")
