"""Paginated, deterministically ordered API reads of the latest trades, metrics and aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.clock import TimestampLike, timestamp_literal
from tapeline.operators.ordering import OrderedScan


@dataclass(frozen=True)
class PageSize:
    """Default and maximum number of rows per page."""

    default: int
    most: int

    def clamp(self, limit: int | None) -> int:
        """Clamp ``limit`` between 1 and ``most``, or return the default if it is None."""
        return self.default if limit is None else max(1, min(limit, self.most))


EVENT_PAGE = PageSize(default=20, most=100)
METRIC_PAGE = PageSize(default=50, most=200)
AGGREGATE_PAGE = PageSize(default=20, most=200)

# Top-k sends every task's skipped rows to one partition, so larger offsets filter by row number.
DEEPEST_TOP_K_OFFSET = 10_000

_SERVING_KEY = ("ingested_at", "event_id")


def _select_public_columns(events: DataFrame) -> DataFrame:
    """Select the public trade columns; the raw payload is never exposed."""
    return events.selectExpr(
        "event_id",
        "symbol",
        "event_type",
        "double(price) AS price",
        "double(quantity) AS quantity",
        "event_timestamp",
        "ingested_at",
        "source_topic",
    )


def _paginate(
    rows: DataFrame, order_by: Sequence[Column], limit: int, offset: int = 0
) -> DataFrame:
    # The unpartitioned window runs after the top-k, so it only numbers one page of rows.
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint") + offset
    return (
        rows.orderBy(*order_by)
        .offset(offset)
        .limit(limit)
        .select(position.alias("position"), "*")
    )


def _numbered_events(events: DataFrame) -> DataFrame:
    public_events = _select_public_columns(events)
    scan = OrderedScan.of(public_events, _SERVING_KEY, descending=True)
    return scan.number(public_events, "position").select(
        "position", *public_events.columns
    )


def events_page(
    events: DataFrame, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """Return the latest trades after skipping ``offset``; ``position`` is the global row number."""
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}")
    limit = EVENT_PAGE.clamp(limit)
    if offset > DEEPEST_TOP_K_OFFSET:
        is_on_page = F.col("position").between(offset + 1, offset + limit)
        return (
            _numbered_events(events).filter(is_on_page).orderBy("position").limit(limit)
        )
    return _paginate(
        _select_public_columns(events),
        [F.desc(name) for name in _SERVING_KEY],
        limit,
        offset,
    )


def events_after_cursor(
    events: DataFrame,
    ingested_at: TimestampLike,
    event_id: str,
    limit: int | None = None,
) -> DataFrame:
    """Return the page after a keyset cursor. The time filter is pushed down at any page depth."""
    ingest_time = F.col("ingested_at")
    cursor_time = timestamp_literal(ingested_at)
    is_after_cursor = (ingest_time < cursor_time) | (F.col("event_id") < event_id)
    return events_page(
        events.filter((ingest_time <= cursor_time) & is_after_cursor), limit
    )


def all_event_pages(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Return every trade with its page number and its position within that page."""
    page_size = EVENT_PAGE.clamp(limit)
    return _numbered_events(events).selectExpr(
        f"(position - 1) DIV {page_size} + 1 AS page_no",
        f"(position - 1) % {page_size} + 1 AS position",
        "* EXCEPT (position)",
    )


def recent_metrics(metrics: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the latest metric samples, breaking timestamp ties by most recent insert."""
    order_by = [F.desc("measured_at"), F.desc("metric_id")]
    return _paginate(metrics, order_by, METRIC_PAGE.clamp(limit)).drop("metric_id")


def recent_aggregates(aggregates: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the latest minute aggregates, ordered by symbol within each minute."""
    page = _paginate(
        aggregates,
        [F.desc("window_start"), F.asc("symbol")],
        AGGREGATE_PAGE.clamp(limit),
    )
    decimal_columns = ("avg_price", "total_quantity")
    return page.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
