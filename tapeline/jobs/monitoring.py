"""Write monitoring outputs: typed logs, counter time series and the metrics exposition file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapeline.operators import counters, logs, metric_history
from tapeline.sinks.lake import Lake
from tapeline.sinks.tables import by_day
from tapeline.workspace import materialize


def write_typed_logs(lake: Lake, entries: DataFrame) -> DataFrame:
    """Insert new log lines into the typed log table and return the table."""
    lines = logs.typed_lines(entries)
    table = lake.table("typed_logs", lines.schema, ["log_id"], by_day("logged_at"))
    table.insert_absent(lines, same_partition=True)
    return table.read()


def write_counters(lake: Lake, entries: DataFrame) -> DataFrame:
    """Update the counters with new log entries and return all data points.

    Entries are deduplicated by log id and stored, and each affected day is recomputed from the
    stored entries. Entries may therefore be batched arbitrarily, arrive late or be replayed.
    """
    deduplicated = counters.deduplicated_entries(entries, counters.ALL_COUNTERS)
    entries_table = lake.table(
        "counted_entries", deduplicated.schema, ["log_id"], by_day("logged_at")
    )
    affected_days = entries_table.insert_absent(deduplicated, same_partition=True)
    points = counters.aggregate_points(entries_table.read(affected_days))
    keys = ["metric", "bucket_start"]
    points_table = lake.table(
        "counter_points", points.schema, keys, by_day("bucket_start")
    )
    points_table.replace_partitions(points)
    return points_table.read()


def write_exposition(
    lake: Lake, metrics: DataFrame, family: str = metric_history.DEFAULT_FAMILY
) -> DataFrame:
    """Write the metrics exposition document as a single text file and return its gauges."""
    gauges = materialize(metric_history.gauges(metrics, family))
    document = metric_history.exposition_document(gauges, family)
    lake.snapshots("metrics_exposition").write_lines(document)
    return gauges
