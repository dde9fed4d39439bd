"""Compare text search results with the trades matching each query's symbols, dates and prices."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import suppress
from datetime import date
from decimal import Decimal

from tapeline.plans import vectors
from tapeline.sources.tables import read_table
from tests.builders import collect_sorted_rows

TRADE_COLUMNS = ("event_id", "symbol", "price", "event_timestamp")


def find_matching_trades(text: str | None, trades: list[tuple]) -> set[str]:
    tokens = set((text or "").encode().lower().split())
    prices = {
        Decimal(token.decode())
        for token in tokens
        if re.fullmatch(rb"\d+(\.\d+)?", token)
    }
    symbols = tokens & {symbol.encode().lower().strip() for _, symbol, _, _ in trades}
    dates = set()
    for token in filter(re.compile(rb"\d{4}-\d\d-\d\d").fullmatch, tokens):
        with suppress(ValueError):
            dates.add(date.fromisoformat(token.decode()))
    return {
        event_id
        for event_id, symbol, price, traded_at in trades
        if (prices or symbols or dates)
        and (not symbols or symbol.encode().lower().strip() in symbols)
        and (not dates or traded_at.date() in dates)
        and (
            not prices
            or any(
                50 * abs(price - query_price) <= query_price for query_price in prices
            )
        )
    }


def test_text_search_recall_is_at_least_90_percent(spark, sample_dir):
    trades = collect_sorted_rows(
        read_table(spark, sample_dir, "market_events"), *TRADE_COLUMNS
    )
    probes = collect_sorted_rows(read_table(spark, sample_dir, "text_probes"))
    relevant_ids = {
        probe_id: find_matching_trades(text, trades) for probe_id, text in probes
    }
    matches = collect_sorted_rows(
        vectors.search_trades_by_text(spark, sample_dir), "probe_id", *TRADE_COLUMNS
    )
    assert {match[1:] for match in matches} <= set(trades)
    hits = sum(event_id in relevant_ids[probe_id] for probe_id, event_id, *_ in matches)
    assert hits >= 0.9 * sum(min(len(ids), 10) for ids in relevant_ids.values()) > 0


def test_non_blank_queries_return_deterministic_top_ten(spark, odd_dir):
    matches = collect_sorted_rows(vectors.search_trades_by_text(spark, odd_dir))
    assert Counter(match[0] for match in matches) == dict.fromkeys((3, 4, 5, 6), 10)
    assert [match[1:] for match in matches[:10]] == [
        match[1:] for match in matches[10:20]
    ]
    assert matches == sorted(
        matches, key=lambda match: (match[0], match[3], match[2].encode())
    )
