"""Plain Parquet tables with writes that are safe to retry after a failure."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tapeline import files
from tapeline.functions.clock import utc_date
from tapeline.operators.joins import (
    broadcast_size,
    broadcast_if_small,
    anti_join_stored,
)
from tapeline.sources.manifests import Manifest, get_current_data_paths
from tapeline.sources.tables import (
    Schema,
    to_struct_type,
    empty_table,
    read_folders,
    read_parquet,
)
from tapeline.workspace import materialize_with_metrics, scratch_scope


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the expression that derives it."""

    name: str
    data_type: str
    value: Column


def by_day(timestamp_col: str, name: str = "day") -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning(name, "date", utc_date(timestamp_col))


def partition_by_date(date_col: str) -> Partitioning:
    """Partition by an existing date column."""
    return Partitioning(date_col, "date", F.col(date_col))


def partition_by_hash(key_col: str, num_buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets, for keys with no time component."""
    return Partitioning("bucket", "int", F.pmod(F.hash(key_col), F.lit(num_buckets)))


def configure_append_writer(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append to a directory and commit only its own files.

    By default, all writes to a directory share a staging location, so a write would also commit
    the completed tasks of an earlier killed job and duplicate their rows.
    """
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def read_folder(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, path):
        return read_parquet(spark, path, schema)
    return empty_table(spark, schema)


class StagedWrite(NamedTuple):
    """Rows materialized in a scratch table, with the statistics needed to write them."""

    rows: DataFrame
    count: int
    key_bytes: int
    partitions: list[str] | None = None


class Table:
    """A keyed, single-writer table that reads as empty until its first write.

    Spark commits a write only after all its tasks succeed, so a failed job leaves the table
    unchanged. If a job is killed during the commit, rerunning it completes the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
        **write_options: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.keys = list(keys)
        self.partitioning = partitioning
        self.write_options = write_options

    def create_if_absent(self) -> None:
        """Create the table directory so that other readers see an empty table."""
        files.make_directory(self.spark, self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing files in the others."""
        if self.partitioning is None:
            return read_folder(self.spark, self.path, self.schema)
        partitioning = self.partitioning
        schema = self.schema
        if partitioning.name not in schema.names:
            schema = to_struct_type(
                f"{schema.toNullable().toDDL()}, {partitioning.name} {partitioning.data_type}"
            )
        if partitions is None:
            return read_folder(self.spark, self.path, schema).select(*self.schema.names)
        partition_dirs = self._partitions_in(self.path)
        paths = [
            f"{self.path}/{partition_dirs[value]}"
            for value in partitions
            if value in partition_dirs
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def stage(self, df: DataFrame) -> StagedWrite:
        """Materialize rows with the table's keys, collecting statistics and partition values."""
        metric_exprs = {
            "count": F.count("*"),
            "key_bytes": broadcast_size(df.select(*self.keys)),
        }
        if self.partitioning:
            metric_exprs["partitions"] = F.collect_set(
                self.partitioning.value.cast("string")
            )
        staged_df, metrics = materialize_with_metrics(df, **metric_exprs)
        return StagedWrite(staged_df, **metrics)

    def is_blank(self) -> bool:
        """Return whether the table was never written, so an initial load can skip the key check."""
        return not files.list_directory(self.spark, self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure their keys are new."""
        configure_append_writer(self._writer(df)).parquet(self.path)

    def insert_absent(
        self, source: DataFrame | StagedWrite, same_partition: bool = False
    ) -> list[str] | None:
        """Insert the rows whose keys are not yet in the table. ``source`` must have unique keys.

        Set ``same_partition`` only if a key always maps to the same partition; the key check then
        skips all other partitions. Returns the source's partition values, or None to indicate the
        whole table.
        """
        if self.is_blank():
            self.append(source.rows if isinstance(source, StagedWrite) else source)
            return None
        with scratch_scope():
            staged = self._staged(source)
            existing_df = self.read(staged.partitions if same_partition else None)
            self.append(
                anti_join_stored(staged.rows, existing_df, self.keys, staged.key_bytes)
            )
        return staged.partitions

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        if self.partitioning is None:
            raise ValueError(f"{self.path} has no partitions to replace")
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)

    def _staged(self, source: DataFrame | StagedWrite) -> StagedWrite:
        return source if isinstance(source, StagedWrite) else self.stage(source)

    def _partitions_in(self, path: str) -> dict[str, str]:
        """Map partition values to their directory names directly under ``path``."""
        prefix = f"{self.partitioning.name}="
        dir_names = files.list_directory(self.spark, path)
        return {
            name.removeprefix(prefix): name
            for name in dir_names
            if name.startswith(prefix)
        }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if self.partitioning is None:
            return df.write.options(**self.write_options)
        partition_col = self.partitioning.name
        # Rebalancing coalesces a small partition into one file and splits skewed ones across tasks.
        rebalanced_df = df.withColumn(partition_col, self.partitioning.value).hint(
            "rebalance", partition_col
        )
        return rebalanced_df.write.options(**self.write_options).partitionBy(
            partition_col
        )


class ShallowCloneTable(Table):
    """A table that can be initialized from another table without copying its data.

    The manifest records the source directories so that later jobs and readers also find them.
    """

    def manifest(self) -> Manifest:
        """Return the table's current manifest."""
        return Manifest.of(self.spark, self.path)

    def adopt(self, path: str) -> None:
        """Shallow-clone the table at ``path``, or insert missing rows if this table has data."""
        source_paths = get_current_data_paths(self.spark, path)
        qualified_paths = [
            files.qualify_path(self.spark, source_path) for source_path in source_paths
        ]
        is_same_table = files.qualify_path(self.spark, path) == files.qualify_path(
            self.spark, self.path
        )
        if is_same_table or qualified_paths == self.manifest().adopted:
            return
        source_df = read_folders(self.spark, qualified_paths, self.schema)
        if self.is_blank():
            Manifest(qualified_paths, self.manifest().partitions).publish(
                self.spark, self.path
            )
        else:
            self.insert_absent(source_df)


class VersionedTable(ShallowCloneTable):
    """A partitioned, copy-on-write table with atomic commits.

    Each write goes to a new directory and is committed by publishing a single manifest. Existing
    data is never overwritten or deleted, so an interrupted write leaves the table unchanged.
    """

    def manifest(self) -> Manifest:
        stored_manifest = super().manifest()
        if stored_manifest.partitions is not None:
            return stored_manifest
        return Manifest(partitions=self._partitions_in(self.path))

    def create_if_absent(self) -> None:
        if super().manifest().partitions is None:
            self.manifest().publish(self.spark, self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        manifest = self.manifest()
        paths = [*manifest.own_folders(self.path, partitions), *manifest.adopted]
        df = read_folders(self.spark, paths, self.schema)
        if manifest.adopted and partitions is not None:
            return df.filter(
                self.partitioning.value.cast("string").isin(list(partitions))
            )
        return df

    def is_blank(self) -> bool:
        manifest = self.manifest()
        return not manifest.adopted and not manifest.partitions

    def append(self, df: DataFrame) -> None:
        self.upsert(df)

    def replace_partitions(self, df: DataFrame) -> None:
        raise NotImplementedError("a versioned table never drops a row; use upsert")

    def upsert(self, source: DataFrame | StagedWrite) -> int:
        """Upsert ``source``, which must have unique keys, and return its row count.

        The key must determine the partition. Only partitions with changed rows are rewritten,
        except that the first write also copies all shallow-cloned rows.
        """
        with scratch_scope():
            staged = self._staged(source)
            if staged.count:
                self.create_if_absent()
                base_manifest = self.manifest()
                existing_df = self.read(
                    None if base_manifest.adopted else staged.partitions
                )
                changed_keys = broadcast_if_small(
                    staged.rows.select(*self.keys), staged.key_bytes
                )
                unchanged_df = existing_df.join(changed_keys, self.keys, "left_anti")
                self._commit(
                    unchanged_df.unionByName(staged.rows.select(*self.schema.names)),
                    base_manifest,
                )
        return staged.count

    def superseded(self) -> list[str]:
        """List unreferenced partition directories, which can be deleted once no reader uses them."""
        active_paths = set(self.manifest().own_folders(self.path))
        dir_names = files.list_directory(self.spark, self.path)
        write_paths = [
            f"{self.path}/{name}" for name in dir_names if name.startswith("write-")
        ]
        partition_paths = (
            f"{parent}/{name}"
            for parent in (self.path, *write_paths)
            for name in self._partitions_in(parent).values()
        )
        return sorted(set(partition_paths) - active_paths)

    def _commit(self, df: DataFrame, base_manifest: Manifest) -> None:
        write_dir = f"write-{uuid4().hex}"
        self._writer(df).parquet(f"{self.path}/{write_dir}")
        partition_dirs = self._partitions_in(f"{self.path}/{write_dir}")
        updated_partitions = {
            value: f"{write_dir}/{name}" for value, name in partition_dirs.items()
        }
        Manifest(partitions={**base_manifest.partitions, **updated_partitions}).publish(
            self.spark, self.path
        )
