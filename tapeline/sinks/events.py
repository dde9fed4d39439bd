"""The event table, which stores one row per trade."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import DAY, timestamp_literal, add_seconds
from tapeline.journal import Journal
from tapeline.sinks.tables import ShallowCloneTable, by_day
from tapeline.sources import schemas
from tapeline.sources.tables import read_folders


class EventTable(ShallowCloneTable):
    """An append-only table of trades with one row per event ID, partitioned by trade date.

    Every append is a *load*. Its rows are tagged with the load number, and the ``loads`` journal
    records it on completion, so incremental jobs can detect new rows regardless of timestamps.

    Shallow-cloned trades are referenced in place as load 0. They are included in every read and
    key check, and are never copied or modified.
    """

    def __init__(self, path: str, load_journal: Journal):
        schema = f"{schemas.MARKET_EVENTS}, load_no BIGINT"
        by_trade_date = by_day("event_timestamp", "event_date")
        super().__init__(load_journal.spark, path, schema, ["event_id"], by_trade_date)
        self.loads = load_journal

    def append(self, df: DataFrame) -> None:
        """Append trades as the next load. The caller must ensure their IDs are new."""
        load_no = self.loads.last_number() + 1
        super().append(_with_load_number(df, load_no))
        self.loads.put(load_no, {"completed_at": datetime.now(UTC).isoformat()})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all trades, or only those for the given trade dates."""
        return self.read_with_loads(partitions).drop("load_no")

    def read_with_loads(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read trades like ``read``, but include the ``load_no`` column."""
        appended_df = super().read(partitions)
        cloned_paths = self.manifest().adopted
        if not cloned_paths or (partitions is not None and not partitions):
            return appended_df
        cloned_df = _with_load_number(
            read_folders(self.spark, cloned_paths, schemas.MARKET_EVENTS), 0
        )
        if partitions is not None:
            # Filter on the raw timestamp range so Parquet statistics can skip cloned files.
            event_time = F.col("event_timestamp")
            cloned_df = cloned_df.filter(
                (event_time >= timestamp_literal(min(partitions)))
                & (event_time < add_seconds(timestamp_literal(max(partitions)), DAY))
                & self.partitioning.value.isin(list(partitions))
            )
        return appended_df.unionByName(cloned_df)


def _with_load_number(trades: DataFrame, load_no: int) -> DataFrame:
    return trades.withColumn("load_no", F.lit(load_no).cast("bigint"))
