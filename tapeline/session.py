"""SparkSession setup and configuration for the CLI."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Performance tuning only. Results are the same in any session, with any time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # These two settings let each micro-batch reuse the code compiled by the previous one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    # On a local filesystem, the default manager spawns a process for every file it inspects.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tapeline").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=SINGLE_MACHINE_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    is_local = spark.sparkContext.master.startswith("local")
    if is_local and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, get_parallelism(spark))
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage: the larger of cores and shuffle partitions.

    Adaptive query execution sizes stages by data volume and would give such work too few tasks.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 0)
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _settings_lock:
        missing_settings = {
            key: settings[key] for key in settings if spark.conf.get(key, None) is None
        }
        with changed_settings(spark, missing_settings):
            yield
