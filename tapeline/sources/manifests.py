"""Manifests for tables that include external data or use only some files in their directory."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tapeline import files
from tapeline.journal import Journal


@dataclass(frozen=True)
class Manifest:
    """The data paths that make up a table.

    ``adopted`` lists read-only external tables included in this one. If ``partitions`` is set, it
    maps each partition to a subdirectory, and the table's own data is limited to those
    subdirectories. A new manifest atomically replaces the previous one.
    """

    adopted: Sequence[str] = ()
    partitions: Mapping[str, str] | None = None

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the current manifest of the table at ``path``, or an empty one if it has none."""
        if files.get_file_size(spark, path) is not None:
            return cls()
        return cls(**_get_manifest_journal(spark, path).latest() or {})

    def publish(self, spark: SparkSession, path: str) -> None:
        """Commit this as the current manifest of the table at ``path``."""
        _get_manifest_journal(spark, path).append(asdict(self))

    def own_folders(
        self, path: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's own data directories, pruned to ``partitions`` where possible."""
        if self.partitions is None:
            return [path]
        selected = self.partitions if partitions is None else partitions
        return [
            f"{path}/{self.partitions[key]}"
            for key in selected
            if key in self.partitions
        ]


def _get_manifest_journal(spark: SparkSession, path: str) -> Journal:
    return Journal(spark, f"{path}/_manifests")


def get_current_data_paths(spark: SparkSession, path: str) -> list[str]:
    """Return all current data paths of the table at ``path``, including external ones."""
    manifest = Manifest.of(spark, path)
    return [*manifest.own_folders(path), *manifest.adopted]
