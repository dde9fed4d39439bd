"""Compare timestamp, decimal and array functions with their Python equivalents."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest

from tapeline.functions import arrays, clock, decimals
from tests.builders import make_df, collect_sorted_rows

TIMESTAMPS = [
    datetime(1, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    datetime(2026, 3, 8, 23, 59, 59, 999_999, UTC),
    datetime(2026, 3, 9, 0, 0, 0, 1, UTC),
    datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_time_functions_use_utc_regardless_of_session_timezone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps_df = make_df(spark, "at TIMESTAMP", [{"at": ts} for ts in TIMESTAMPS])
    result_df = timestamps_df.select(
        clock.floor_time("at", clock.MINUTE).alias("minute"),
        clock.week_start(clock.utc_date("at")).alias("monday"),
        clock.format_iso_timestamp("at", "+00:00").alias("text"),
    )

    def get_week_start(ts: datetime) -> date:
        return ts.date() - timedelta(days=ts.weekday())

    assert collect_sorted_rows(result_df) == [
        (ts.replace(second=0, microsecond=0), get_week_start(ts), ts.isoformat())
        for ts in TIMESTAMPS
    ]


def test_naive_timestamp_is_treated_as_utc():
    assert clock.to_micros("1970-01-01T00:00:01") == 1_000_000
    assert clock.to_micros("1970-01-01T01:00:01+01:00") == 1_000_000


def _rounded_mean(unscaled_total: int, count: int) -> Decimal | None:
    if count == 0:
        return None
    mean = Fraction(unscaled_total, count)
    return Decimal(int(mean + Fraction(1 if mean > 0 else -1, 2))).scaleb(-8)


def test_exact_mean_rounds_once_half_away_from_zero(spark):
    rng = Random(0)
    large_n = 2 * 10**17 + 1
    cases = [
        (1, 2),
        (-1, 2),
        (3, 2),
        (1, 3),
        (5, 0),
        (large_n // 2, large_n),
        (large_n // 2 + 1, large_n),
    ]
    for count in (rng.randrange(1, 10**digits) for digits in range(1, 19)):
        cases.append((rng.randrange(10**18 - 1) * count + count // 2, count))
    rows = [
        {"case_no": case_no, "total": Decimal(f"{unscaled_total}e-8"), "n": count}
        for case_no, (unscaled_total, count) in enumerate(cases)
    ]
    totals_df = make_df(spark, "case_no INT, total DECIMAL(38,8), n BIGINT", rows)
    means_df = totals_df.select(
        "case_no", decimals.exact_mean("total", "n").alias("mean")
    )
    assert [mean for _, mean in collect_sorted_rows(means_df)] == [
        _rounded_mean(*case) for case in cases
    ]


def test_cumulative_sum_matches_accumulate_for_short_arrays(spark):
    inputs = [
        [Random(n).randrange(-9, 9) for n in range(length)] for length in range(19)
    ]
    df = make_df(
        spark, "numbers ARRAY<INT>", [{"numbers": numbers} for numbers in inputs]
    )
    totals = df.select(arrays.cumulative_sum(df.numbers)).collect()
    assert [row[0] for row in totals] == [
        list(accumulate(numbers)) for numbers in inputs
    ]
