"""Running totals, row numbers and previous-value lookups over groups of any size.

A window function shuffles a whole group to one task, or the whole table if it has no partition key.
``OrderedScan`` range-partitions the rows into chunks instead. Each chunk runs its own window, then
merges in the other chunks' partial aggregates from a table with one row per chunk of a split group.
Chunk boundaries are literals in the plan, so a recomputed task assigns each row to the same chunk.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ROWS_PER_CHUNK = 4_000_000
MAX_SINGLE_TASK_ROWS = 100_000
CHUNKS_PER_CORE = 4
MAX_CHUNKS = 32_768
SAMPLES_PER_CHUNK = 32

_BOUNDARY_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged into the result over all rows."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def alone(self, result: Column) -> Column:
        """Finalize a single partial result by merging it with the empty (null) result."""
        return self.merge(result, F.lit(None))


def total(value: Column | str) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def count_aggregate(condition: Column | None = None) -> MergeableAggregate:
    """Build an aggregate that counts all rows, or only those matching ``condition``."""
    return total(F.lit(1) if condition is None else condition.cast("int"))


def greatest(value: Column | str) -> MergeableAggregate:
    """Build a max aggregate that ignores nulls.

    Pass a struct that starts with the sort key to get the latest value.
    """
    return MergeableAggregate(value, F.max, F.greatest)


def least(value: Column | str) -> MergeableAggregate:
    """Build a min aggregate that ignores nulls."""
    return MergeableAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedScan:
    """Group keys, sort order and chunk assignment for a window. Group keys must be non-null."""

    by: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    chunk: Column | None = None
    is_split: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        by: Sequence[str] = (),
        descending: bool = False,
        row_count: int | None = None,
    ) -> OrderedScan:
        """Choose chunk boundaries from a bounded sample, splitting only large groups.

        This scans the key columns of ``rows`` twice, so they should be cheap to read. Passing a
        ``row_count`` of at most ``MAX_SINGLE_TASK_ROWS`` skips both scans.
        """
        if row_count is not None and row_count <= MAX_SINGLE_TASK_ROWS:
            return cls(by, order_by, descending)
        keys_df = rows.select(*by, *order_by)
        group_hash = F.xxhash64(*by) if by else F.lit(0)
        boundaries = _filter_large_group_boundaries(
            _sample_boundaries(keys_df.withColumn("_group", group_hash))
        )
        if not boundaries:
            return cls(by, order_by, descending)
        sorted_boundaries = F.sort_array(
            F.from_json(
                F.lit(json.dumps(boundaries)),
                ArrayType(keys_df.schema),
                _BOUNDARY_FORMAT,
            )
        )
        is_split = group_hash.isin(
            sorted({boundary["_group"] for boundary in boundaries})
        )
        chunk_id = search_sorted(
            sorted_boundaries, len(boundaries), F.struct(*by, *order_by)
        )
        return cls(
            by, order_by, descending, F.when(is_split, chunk_id).otherwise(0), is_split
        )

    @classmethod
    def by_day(cls, time: str) -> OrderedScan:
        """Chunk a time series by day. Assumes one row per time window, so chunks stay small."""
        day = F.floor(F.unix_seconds(time) / 86_400)
        return cls((), (time,), chunk=day, is_split=F.lit(True))

    def annotate(
        self,
        rows: DataFrame,
        before: Mapping[str, MergeableAggregate],
        overall: Mapping[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add per-group aggregates over strictly preceding (``before``) or all (``overall``) rows."""
        aggs = {**before, **(overall or {})}
        values = {name: agg.value for name, agg in aggs.items()}

        def build_window_exprs(
            inputs: Mapping, by: Sequence[str], order_by: Sequence[str]
        ) -> dict[str, Column]:
            direction = F.desc if self.descending else F.asc
            window = Window.partitionBy(*by).orderBy(*map(direction, order_by))
            preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
            full_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {
                name: agg.aggregate(inputs[name]).over(
                    preceding_frame if name in before else full_frame
                )
                for name, agg in aggs.items()
            }

        if self.chunk is None:
            window_exprs = build_window_exprs(values, self.by, self.order)
            return rows.withColumns(
                {name: aggs[name].alone(window_exprs[name]) for name in aggs}
            )

        chunk_keys = [*self.by, "_chunk"]
        chunked = rows.withColumn("_chunk", self.chunk)
        cross_chunk_exprs = build_window_exprs(
            {name: name for name in aggs}, self.by, ["_chunk"]
        )
        # Safe to broadcast: at most two rows per chunk boundary, regardless of table size.
        cross_chunk_df = (
            chunked.filter(self.is_split)
            .groupBy(*chunk_keys)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .select(
                *chunk_keys,
                *(
                    expr.alias(f"_carried_{name}")
                    for name, expr in cross_chunk_exprs.items()
                ),
            )
        )

        def merge_partials(name: str) -> Column:
            within_chunk = F.col(name)
            cross_chunk = F.col(f"_carried_{name}")
            if name in before:
                return aggs[name].merge(within_chunk, cross_chunk).alias(name)
            return aggs[name].alone(F.coalesce(cross_chunk, within_chunk)).alias(name)

        return (
            chunked.withColumns(build_window_exprs(values, chunk_keys, self.order))
            .join(F.broadcast(cross_chunk_df), chunk_keys, "left")
            .select(*rows.columns, *map(merge_partials, aggs))
        )

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.annotate(rows, {output_col: count_aggregate()}).withColumn(
            output_col, F.col(output_col) + 1
        )


def _sample_boundaries(keys_df: DataFrame) -> list[dict]:
    """Return evenly spaced keys from a sample of at most ``MAX_CHUNKS * SAMPLES_PER_CHUNK`` rows."""
    row_count = keys_df.count()
    if row_count == 0:
        return []
    num_cores = keys_df.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(num_cores * CHUNKS_PER_CORE, math.ceil(row_count / ROWS_PER_CHUNK))
    num_chunks = min(num_chunks, MAX_CHUNKS)
    sample_size = min(row_count, num_chunks * SAMPLES_PER_CHUNK)
    stride = math.ceil(sample_size / num_chunks)
    sorted_keys = F.sort_array(F.collect_list(F.struct(*keys_df.columns)))
    boundaries = F.filter(sorted_keys, lambda _, index: (index + 1) % stride == 0)
    sample = keys_df.sample(sample_size / row_count, seed=0)
    return json.loads(sample.agg(F.to_json(boundaries, _BOUNDARY_FORMAT)).first()[0])


def _filter_large_group_boundaries(boundaries: list[dict]) -> list[dict]:
    """Drop a group's boundary if it has only one, as the group is then smaller than two chunks."""
    counts_by_group = Counter(boundary["_group"] for boundary in boundaries)
    return [
        boundary for boundary in boundaries if counts_by_group[boundary["_group"]] > 1
    ]


def search_sorted(boundaries: Column, size: int, key: Column) -> Column:
    """Count the sorted boundaries less than or equal to ``key`` using binary search."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(size.bit_length()))))

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundaries, count + step) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _pick_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key."""
    return _pick_per_key(rows, keys, order_by, F.max_by)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int, rank: str
) -> DataFrame:
    """Return the first ``count`` rows per key, with their rank.

    Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)
