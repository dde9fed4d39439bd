"""Tests for page size limits, offset and cursor pagination, and query plan efficiency."""

from __future__ import annotations

import pytest

from tapeline.operators import serving
from tapeline.plans.catalog import named_queries
from tapeline.sources.tables import read_table
from tests.builders import collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    return read_table(spark, odd_dir, "market_events")


@pytest.fixture(scope="module")
def serving_order(odd_rows) -> list[tuple]:
    keys = [
        (trade["ingested_at"], trade["event_id"]) for trade in odd_rows["market_events"]
    ]
    return sorted(keys, key=lambda key: (key[0], key[1].encode()), reverse=True)


def _get_page_keys(page) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(page, "position", "ingested_at", "event_id")
    ]


@pytest.mark.parametrize(
    ("limit", "sizes"),
    [
        (None, (20, 50, 20)),
        (-5, (1, 1, 1)),
        (0, (1, 1, 1)),
        (7, (7, 7, 7)),
        (999, (100, 200, 200)),
    ],
)
def test_limits_are_clamped(limit, sizes):
    page_limits = serving.EVENT_PAGE, serving.METRIC_PAGE, serving.AGGREGATE_PAGE
    assert tuple(page_limit.clamp(limit) for page_limit in page_limits) == sizes


def test_negative_offset_is_rejected(events):
    with pytest.raises(ValueError, match="offset"):
        serving.events_page(events, offset=-1)


def test_offset_pagination_returns_each_row_once_at_any_depth(
    events, serving_order, monkeypatch
):
    monkeypatch.setattr(serving, "DEEPEST_TOP_K_OFFSET", 60)
    pages = [
        _get_page_keys(serving.events_page(events, 60, offset))
        for offset in (0, 60, 120, 180)
    ]
    assert [key for page in pages for key in page] == serving_order


def test_cursor_pagination_returns_each_row_once(events, serving_order):
    fetched_keys = _get_page_keys(serving.events_page(events, 40))
    while page := _get_page_keys(
        serving.events_after_cursor(events, *fetched_keys[-1], limit=40)
    ):
        fetched_keys += page
    assert fetched_keys == serving_order


@pytest.mark.parametrize(
    ("name", "present", "absent"),
    [
        ("events_page", "TakeOrderedAndProject", "raw_payload"),
        ("events_cursor_page", "LessThanOrEqual(ingested_at", "Exchange"),
        ("recent_metrics", "TakeOrderedAndProject", "Exchange"),
        ("minute_rollup", "partial_count", "raw_payload"),
        ("validate_messages", "parseJson", "Python"),
        ("counter_range_totals", "GreaterThanOrEqual(logged_at", "http_request"),
    ],
)
def test_query_plans_avoid_unnecessary_reads_and_shuffles(
    spark, odd_dir, capsys, name, present, absent
):
    named_queries()[name](spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert present in plan and absent not in plan
