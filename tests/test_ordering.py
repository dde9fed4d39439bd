"""Compare ordered scans, joins and percentiles on skewed data with Python reference results."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeline.operators import joins, ordering, repeats, series
from tapeline.operators.ordering import OrderedScan, greatest, count_aggregate, total
from tests.builders import at, make_df, collect_sorted_rows

SCHEMA = "row_no BIGINT, key STRING, moment BIGINT, amount BIGINT"


def _generate_rows(count: int, seed: int) -> list[dict]:
    rng = Random(seed)
    keys = ["hot"] * 20 + ["", 'a"b', "😀", *(f"k{i}" for i in range(37))]
    return [
        {
            "row_no": row_no,
            "key": rng.choice(keys),
            "moment": rng.randrange(-50, 50),
            "amount": rng.choice((None, 0, 0, *range(-3, 30))),
        }
        for row_no in range(count)
    ]


ROWS = _generate_rows(3000, seed=0)


@pytest.mark.side_by_side
@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by", [(), ("key",)])
def test_running_aggregates_match_python_reference(spark, by, descending):
    df = make_df(spark, SCHEMA, ROWS)
    annotated_df = OrderedScan.of(df, ["moment", "row_no"], by, descending).annotate(
        df,
        before={
            "earlier": count_aggregate(),
            "so_far": total("amount"),
            "peak": greatest("amount"),
        },
        overall={"in_group": count_aggregate()},
    )
    groups, expected = defaultdict(list), []
    for row in sorted(
        ROWS, key=lambda row: (row["moment"], row["row_no"]), reverse=descending
    ):
        groups[row["key"] if by else None].append(row)
    for group_rows in groups.values():
        prior_amounts = []
        for index, row in enumerate(group_rows):
            running_max = max(prior_amounts, default=None)
            expected.append(
                (row["row_no"], index, sum(prior_amounts), running_max, len(group_rows))
            )
            prior_amounts += [] if row["amount"] is None else [row["amount"]]
    assert collect_sorted_rows(
        annotated_df, "row_no", "earlier", "so_far", "peak", "in_group"
    ) == sorted(expected)


def test_hot_key_is_split_across_window_partitions(spark):
    df = make_df(spark, SCHEMA, ROWS)
    scan = OrderedScan.of(df, ["moment", "row_no"], by=["key"])
    chunk_sizes = collect_sorted_rows(
        df.filter("key = 'hot'").groupBy(scan.chunk).count(), "count"
    )
    assert max(chunk_sizes)[0] < sum(size for (size,) in chunk_sizes) / 4


def test_row_numbers_are_correct_at_max_chunk_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_CHUNK", 1)
    df = spark.range(3 * ordering.MAX_CHUNKS).selectExpr(
        "id", "timestamp_micros(id DIV 7) AS at"
    )
    numbered_df = OrderedScan.of(df, ["at", "id"]).number(df, "place")
    assert numbered_df.filter("place = id + 1").count() == df.count()


@pytest.mark.side_by_side
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, forward):
    key_time_pairs = {
        (row["key"], row["moment"]) for row in _generate_rows(150, seed=1)
    }
    candidates = [{"key": key, "offered": ts} for key, ts in key_time_pairs]
    left_df = make_df(spark, SCHEMA, ROWS)
    right_df = make_df(spark, "key STRING, offered LONG", candidates)
    joined_df = joins.asof_join(left_df, right_df, "key", "moment", "offered", forward)

    def find_nearest(row: dict) -> int | None:
        timestamps = [ts for key, ts in key_time_pairs if key == row["key"]]
        if forward:
            return min((ts for ts in timestamps if ts >= row["moment"]), default=None)
        return max((ts for ts in timestamps if ts <= row["moment"]), default=None)

    assert collect_sorted_rows(joined_df, "row_no", "offered") == [
        (row["row_no"], find_nearest(row)) for row in ROWS
    ]


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_anti_and_semi_joins_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    batch_df = spark.range(6)
    existing_df = spark.range(3, 100)
    assert collect_sorted_rows(
        joins.anti_join_stored(batch_df, existing_df, ["id"])
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(joins.semi_join(existing_df, batch_df)) == [
        (3,),
        (4,),
        (5,),
    ]


def test_broadcast_limit_accounts_for_string_length(spark):
    assert joins.fits_broadcast(spark.range(40).selectExpr("string(id) AS text"))
    assert not joins.fits_broadcast(
        spark.range(40).selectExpr("repeat(id, 1000000) AS text")
    )


def test_exact_percentiles_match_numpy(spark):
    quantiles = {"p0": 0.0, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    df = make_df(spark, SCHEMA, ROWS).withColumn(
        "amount", F.col("amount").cast("double")
    )
    actual = collect_sorted_rows(
        series.exact_percentiles(df, ["key"], "amount", quantiles), "key", *quantiles
    )
    assert len(actual) == len({row["key"] for row in ROWS})
    for key, *percentiles in actual:
        amounts = [
            row["amount"]
            for row in ROWS
            if row["key"] == key and row["amount"] is not None
        ]
        assert percentiles == pytest.approx(
            np.quantile(amounts, list(quantiles.values()))
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("most_gathered", [500, repeats.MAX_COLLECTED_DUPLICATES])
def test_ttl_deduplication_is_independent_of_collect_limit(spark, most_gathered):
    ttl_seconds = 10
    last_emitted = {"hot": -52, "k1": -60, "k2": -45, "absent": -51}
    state_rows = [
        {"event_id": key, "passed_at": at(seconds)}
        for key, seconds in last_emitted.items()
    ]
    records_df = make_df(spark, SCHEMA, ROWS).select(
        F.col("key").alias("event_id"),
        F.timestamp_seconds(F.col("moment") + int(at(0).timestamp())).alias(
            "arrived_at"
        ),
        F.lit(0).alias("partition_id"),
        F.col("row_no").alias("record_offset"),
    )
    state_df = make_df(spark, repeats.DEDUP_STATE_SCHEMA, state_rows)
    deduplicated_df = repeats.deduplicate_within_ttl(
        records_df, state_df, ttl_seconds, most_gathered
    )

    expected = []
    for row in sorted(ROWS, key=lambda row: (row["moment"], row["row_no"])):
        if row["moment"] > last_emitted.get(row["key"], -1000) + ttl_seconds:
            last_emitted[row["key"]] = row["moment"]
            expected.append((row["row_no"],))
    assert collect_sorted_rows(deduplicated_df, "record_offset") == sorted(expected)
