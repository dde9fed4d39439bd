"""Refresh the minute aggregates and the daily and weekly summaries derived from them."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import TimestampLike, timestamp_literal
from tapeline.jobs.increments import iter_increments
from tapeline.operators import lag, rollup, summaries
from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.logs import REFRESH
from tapeline.sinks.lake import Lake
from tapeline.sinks.tables import StagedWrite, partition_by_date
from tapeline.sources import schemas
from tapeline.sources.tables import empty_table
from tapeline.workspace import scratch_scope

log = logging.getLogger(__name__)

_INCREMENT_SCHEMA = f"{schemas.MINUTE_AGGREGATES}, new_events BIGINT, action STRING"
_URL_CREDENTIALS_PATTERN = re.compile(r"(?<=://)\S*@")
_SECRET_PARAM_PATTERN = re.compile(
    r"(?i)((?:password|secret|token|key|signature|sig)=)[^\s&;]+"
)


def _upsert(
    lake: Lake, aggregates: DataFrame, run_time: TimestampLike | None
) -> StagedWrite:
    updates = aggregates.withColumn(
        "updated_at", timestamp_literal(run_time or datetime.now(UTC))
    )
    staged = lake.minute_aggregates.stage(updates)
    lake.minute_aggregates.upsert(staged)
    log.info("refreshed %d minute aggregates", staged.count)
    return staged


def refresh_all(lake: Lake, run_time: TimestampLike | None = None) -> int:
    """Recompute every window that has trades and return the number of rows upserted.

    Existing windows without trades are left unchanged.
    """
    with scratch_scope():
        return _upsert(lake, rollup.minute_rollup(lake.events.read()), run_time).count


def refresh_incrementally(
    lake: Lake,
    until: TimestampLike | None = None,
    run_time: TimestampLike | None = None,
) -> DataFrame:
    """Refresh the windows affected by unprocessed trades ingested before ``until``.

    Returns the upserted rows, each with its ``new_events`` count and its ``action``.
    """
    upserted = empty_table(lake.spark, _INCREMENT_SCHEMA)
    for _, staged in iter_refresh_increments(lake, until, run_time):
        upserted = upserted.unionByName(staged.rows)
    return upserted.drop("updated_at")


def iter_refresh_increments(
    lake: Lake,
    until: TimestampLike | None = None,
    run_time: TimestampLike | None = None,
) -> Iterator[tuple[int, StagedWrite]]:
    """Run the incremental refresh, yielding each increment's number and upserted rows.

    A lake's first increment covers all its trades; later ones read only the affected date
    partitions. An increment is marked done when the caller advances the iterator.
    """
    for increment in iter_increments(
        lake.journal("incremental_refresh"), lake.events, until
    ):
        days = windows = None
        if increment.start:
            new_trades = lake.events.read_with_loads().filter(increment.holds())
            affected = lake.minute_aggregates.stage(rollup.distinct_windows(new_trades))
            days = affected.partitions
            windows = broadcast_if_small(affected.rows, affected.key_bytes)
        trades = lake.events.read_with_loads(days).filter(~increment.end.misses())
        aggregates = rollup.minute_rollup(
            trades, windows, new_events=F.count_if(increment.holds())
        )
        action = F.expr("IF(new_events < event_count, 'updated', 'inserted')")
        yield increment.number, _upsert(
            lake, aggregates.withColumn("action", action), run_time
        )


@contextmanager
def refresh_log(emit: Callable[[dict], None]) -> Iterator[dict]:
    """Time the enclosed refresh and emit the single record that the log counters expect.

    Exceptions are recorded, with credentials and secrets redacted from the message, and re-raised.
    """
    start_time = time.monotonic()
    record = {
        "service": REFRESH.name,
        "component": REFRESH.component,
        "operation": REFRESH.operation,
        "status": "error",
    }
    try:
        yield record
        record["status"] = "ok"
    except Exception as error:
        record["error_type"] = type(error).__name__
        record["error_message"] = _SECRET_PARAM_PATTERN.sub(
            r"\1***", _URL_CREDENTIALS_PATTERN.sub("***@", str(error))
        )
        raise
    finally:
        record["processing_time_ms"] = round(1000 * (time.monotonic() - start_time), 3)
        record["timestamp_utc"] = datetime.now(UTC).isoformat()
        emit(record)


def _replace_periods(
    lake: Lake, table_name: str, df: DataFrame, period_column: str
) -> DataFrame:
    table = lake.table(
        table_name,
        df.schema,
        ["symbol", period_column],
        partition_by_date(period_column),
    )
    table.replace_partitions(df)
    return table.read()


def write_daily_summary(lake: Lake, aggregates: DataFrame) -> DataFrame:
    """Overwrite the daily partitions covered by ``aggregates`` and return the daily table."""
    daily = summaries.daily_summary(aggregates)
    return _replace_periods(lake, "daily_summary", daily, "trade_date")


def write_weekly_summary(lake: Lake, aggregates: DataFrame) -> DataFrame:
    """Overwrite the weekly partitions covered by ``aggregates`` and return the weekly table."""
    weekly = summaries.weekly_summary(aggregates)
    return _replace_periods(lake, "weekly_summary", weekly, "week_start")


def write_lag_histograms(lake: Lake, events: DataFrame) -> DataFrame:
    """Overwrite the ingest-date partitions covered by ``events`` and return all lag histograms."""
    return _replace_periods(
        lake, "lag_histograms", lag.daily_lag_histograms(events), "ingest_date"
    )
