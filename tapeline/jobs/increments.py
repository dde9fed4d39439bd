"""High-watermark tracking for jobs that process the event table incrementally."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.clock import (
    TimestampLike,
    from_micros,
    timestamp_literal,
    to_utc,
)
from tapeline.journal import Journal
from tapeline.sinks.events import EventTable

log = logging.getLogger(__name__)

# Pass as ``until`` to include every stored trade without scanning for the latest ingest time.
MAX_TIMESTAMP = "9999-12-31T23:59:59.999999+00:00"


class HighWatermark(NamedTuple):
    """A watermark covering trades ingested before ``until`` in loads through ``last_load``.

    Ingest time alone is not enough: a backlog may be loaded after trades that arrived later.
    """

    until: str
    last_load: int

    def misses(self) -> Column:
        """Return a predicate for trades past this watermark; both filters push down to Parquet."""
        loaded_later = F.isnotnull("load_no") & (F.col("load_no") > self.last_load)
        return (F.col("ingested_at") >= timestamp_literal(self.until)) | loaded_later


class Increment(NamedTuple):
    """The trades covered by the ``end`` watermark but not by the previous one, ``start``."""

    number: int
    start: HighWatermark | None
    end: HighWatermark

    def holds(self) -> Column:
        """Return a predicate for trades in this increment."""
        return (
            ~self.end.misses() & self.start.misses()
            if self.start
            else ~self.end.misses()
        )


def iter_increments(
    journal: Journal, events: EventTable, until: TimestampLike | None = None
) -> Iterator[Increment]:
    """Yield a job's pending increments up to ``until`` (default: just after the latest trade).

    An increment's bounds are checkpointed before it is yielded, and it is marked done when the
    caller advances the iterator. An interrupted increment is replayed with the same bounds.
    """
    increment_no, watermark = 0, None
    if checkpoint := journal.latest():
        increment_no, start, end = checkpoint["increment"]
        watermark = HighWatermark(*end)
        if not checkpoint["done"]:
            yield from _track_increment(
                journal,
                Increment(increment_no, start and HighWatermark(*start), watermark),
            )
    end = _next_watermark(events, watermark, until)
    if end != watermark:
        increment = Increment(increment_no + 1, watermark, end)
        journal.append({"increment": increment, "done": False})
        yield from _track_increment(journal, increment)


def _track_increment(journal: Journal, increment: Increment) -> Iterator[Increment]:
    yield increment
    journal.append({"increment": increment, "done": True})
    log.info(
        "increment %d is done, up to %s and load %d", increment.number, *increment.end
    )


def _next_watermark(
    events: EventTable, watermark: HighWatermark | None, until: TimestampLike | None
) -> HighWatermark | None:
    last_load = events.loads.last_number()
    if until is None:
        pending = events.read_with_loads().filter(
            watermark.misses() if watermark else "true"
        )
        max_ingest_micros = pending.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        if max_ingest_micros is None:
            return watermark
        until = from_micros(max_ingest_micros + 1)
    if watermark:
        until = max(to_utc(until), to_utc(watermark.until))
    return HighWatermark(to_utc(until).isoformat(), last_load)
