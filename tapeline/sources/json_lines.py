"""JSON Lines readers for order-sensitive event files and log store exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.ordering import OrderedScan
from tapeline.sources.schemas import SERVICE_LOGS
from tapeline.workspace import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory tree as ``file_path``, 1-based ``line_no`` and ``line_text``.

    Large files are read in parallel splits. The scan preserves line order within each split, so
    sorting by split offset and a monotonically increasing ID restores the original order.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("scan_no"),
            F.col("value").alias("line_text"),
        )
    )
    scan = OrderedScan.of(lines, ["file_block_start", "scan_no"], by=["file_path"])
    return scan.number(lines, "line_no").select("file_path", "line_no", "line_text")


def read_log_export(
    spark: SparkSession, export_dir: str, streaming: bool = False
) -> DataFrame:
    """Read a JSON Lines log export with the ``service_logs`` schema.

    Lines without a parseable log ID, both timestamps and a resource type are dropped as invalid.
    """
    reader = spark.readStream if streaming else spark.read
    entries = reader.schema(SERVICE_LOGS).option("timeZone", "UTC").json(export_dir)
    return entries.dropna(
        subset=["log_id", "logged_at", "received_at", "resource_type"]
    )
