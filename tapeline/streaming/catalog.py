"""Registry of streaming jobs that require only a lake and their input tables, keyed by name."""

from __future__ import annotations

from tapeline.streaming.aggregates import (
    LiveMinuteAggregates,
    SlidingVolume,
    SymbolBoard,
)
from tapeline.streaming.runner import StreamJob
from tapeline.streaming.tracking import DeliveryTracker, ErrorAlerts, PublishMatcher
from tapeline.streaming.trades import (
    LateSplit,
    IngestPathMerger,
    RepeatFilter,
    TradeEnrichment,
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        LiveMinuteAggregates,
        SlidingVolume,
        SymbolBoard,
        LateSplit,
        TradeEnrichment,
        IngestPathMerger,
        RepeatFilter,
        DeliveryTracker,
        ErrorAlerts,
        PublishMatcher,
    )
}
