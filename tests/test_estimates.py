"""Compare approximate queries with exact values computed in plain Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from random import Random

import pytest

from tapeline.operators.logs import SERVICES
from tapeline.plans import monitoring, rollups
from tests import builders as make
from tests.builders import collect_sorted_rows

QUANTILES = (0.5, 0.95, 0.99)
SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def tables(odd_rows) -> dict[str, list[dict]]:
    """Return the edge-case rows plus enough regular rows to force sketch compression."""
    rng = Random(0)
    log_entries, trades = [], []
    for i in range(1000, 41_000):
        seconds = rng.uniform(0, 2 * SECONDS_PER_DAY)
        latency = rng.lognormvariate(3, 2)
        labels = {"event_id": f"bulk-{i // 2}", "symbol": f"S{rng.randrange(3000)}"}
        log_entries.append(
            make.worker_log_entry(i, seconds, processing_time_ms=latency, **labels)
        )
        trades.append(make.trade(f"bulk-{i}", 4 * seconds, lag=latency - 5))
    return {
        "service_logs": odd_rows["service_logs"] + log_entries,
        "market_events": odd_rows["market_events"] + trades,
    }


@pytest.fixture(scope="module")
def data_dir(data_folder, tables) -> str:
    return data_folder(**tables)


def _iter_service_lines(entries: list[dict]) -> Iterator[tuple[str, str, dict]]:
    """Yield (source, period, fields) per service log line, once for its day and once for "all"."""
    sources = {
        (s.resource_type, s.name, s.name, s.operation): s.source for s in SERVICES
    }
    for entry in {entry["log_id"]: entry for entry in entries}.values():
        try:
            fields = dict(json.loads(entry.get("line_text") or ""))
        except ValueError:
            continue
        resource = entry["resource_type"], entry["resource_name"]
        if source := sources.get(
            (*resource, fields.get("service"), fields.get("operation"))
        ):
            yield source, entry["logged_at"].date().isoformat(), fields
            yield source, "all", fields


def _get_percentile_bounds(values: list[float], quantile: float) -> tuple[float, float]:
    """Return the lower and upper bounds of a quantile, allowing 0.5% rank error."""
    count = len(values)
    ranks = (
        math.floor((quantile - 0.005) * count),
        math.ceil((quantile + 0.005) * count) + 1,
    )
    return tuple(sorted(values)[min(max(rank, 1), count) - 1] for rank in ranks)


def test_latency_percentiles_are_within_rank_tolerance(spark, tables, data_dir):
    latencies = defaultdict(list)
    for source, period, fields in _iter_service_lines(tables["service_logs"]):
        if type(fields["processing_time_ms"]) in (int, float):
            latencies[source, period].append(fields["processing_time_ms"])
    actual = collect_sorted_rows(monitoring.approx_latency_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(latencies[key]) for key in latencies
    }
    for source, period, _, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES, estimates):
            low, high = _get_percentile_bounds(latencies[source, period], quantile)
            assert low <= estimate <= high


def test_lag_percentiles_are_within_value_tolerance(spark, tables, data_dir):
    lags = defaultdict(list)
    for trade in tables["market_events"]:
        ingested_at = trade["ingested_at"]
        week_start = ingested_at.date() - timedelta(days=ingested_at.weekday())
        lags[trade["symbol"], week_start].append(
            (ingested_at - trade["event_timestamp"]).total_seconds()
        )
    actual = collect_sorted_rows(rollups.approx_lag_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {key: len(lags[key]) for key in lags}
    for symbol, week_start, _, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES, estimates):
            low, high = _get_percentile_bounds(lags[symbol, week_start], quantile)
            assert low - 0.01 * abs(low) <= estimate <= high + 0.01 * abs(high)


def test_distinct_counts_are_within_two_percent(spark, tables, data_dir):
    distinct_values = defaultdict(lambda: (set(), set(), set()))
    for source, period, fields in _iter_service_lines(tables["service_logs"]):
        if (source, fields["status"]) == ("worker", "ok"):
            string_fields = {
                name: value for name, value in fields.items() if isinstance(value, str)
            }
            symbols, series, event_ids = distinct_values[period]
            symbols.add(string_fields.get("symbol"))
            series.add(
                (string_fields.get("symbol", ""), string_fields.get("source_topic", ""))
            )
            event_ids.add(string_fields.get("event_id"))
    actual = collect_sorted_rows(monitoring.approx_label_cardinality(spark, data_dir))
    assert [period for period, *_ in actual] == sorted(distinct_values)
    for period, *estimates in actual:
        assert estimates == pytest.approx(
            [len(seen - {None}) for seen in distinct_values[period]], rel=0.02
        )
