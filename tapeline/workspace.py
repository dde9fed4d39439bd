"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tapeline.files import TempDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, defaulting to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapeline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TempDirectory:
    """Create a shared directory that is deleted at process exit or when its ``with`` block ends."""
    return TempDirectory(spark, get_checkpoint_dir(spark), label)


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete the block's ``materialize`` output when the block ends, instead of at process exit.

    Yields the stack of pending cleanups, which the caller can defer with ``pop_all``.
    """
    with ExitStack() as cleanups:
        token = _scope.set(cleanups)
        try:
            yield cleanups
        finally:
            _scope.reset(token)


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Run ``cleanup`` when the current ``scratch_scope`` exits. No-op if no scope is active."""
    scope = _scope.get()
    if scope is not None:
        scope.callback(cleanup)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    The table is read with ``spark`` if given, otherwise with the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    scratch_dir = create_scratch_folder(spark, "stage")
    scope = _scope.get()
    if scope is not None:
        scope.enter_context(scratch_dir)
    path = f"{scratch_dir.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and observe named aggregate metrics without an extra Spark job."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block; lost partitions are recomputed."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that a small one does not leave the cluster idle.

    Returns their results in order. An exception is raised only after every step has finished, so
    no write is still in flight when the job is retried.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
