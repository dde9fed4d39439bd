"""Checkpoint the intermediate state of iterative jobs to the cluster's shared storage."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tapeline.session import default_settings
from tapeline.workspace import register_cleanup, materialize, scratch_scope

# A step's shuffle files are no longer needed once its table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


class RollingCheckpoint:
    """Stages successive DataFrames, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._latest = ExitStack()
        register_cleanup(lambda: self._latest.close())

    def advance(self, df: DataFrame) -> DataFrame:
        """Stage ``df``, which may read the previous checkpoint, then delete that checkpoint."""
        previous = self._latest
        with scratch_scope() as scope:
            staged = stage(df)
            self._latest = scope.pop_all()
        previous.close()
        return staged
