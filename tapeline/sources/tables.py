"""Batch and streaming readers for the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline import files
from tapeline.sources.manifests import get_current_data_paths
from tapeline.sources.schemas import TABLES

Schema = StructType | str

# Parsing this much compressed JSON outweighs the overhead of starting a task.
_BYTES_PER_PARSING_TASK = 192 * 1024
_BYTES_PER_ROW_GROUP = 128 * 1024 * 1024


@cache
def _parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def to_struct_type(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return _parse_schema(schema) if isinstance(schema, str) else schema


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet`` if it exists, otherwise to the ``<name>`` directory."""
    path = f"{data_dir.rstrip('/')}/{name}"
    return f"{path}.parquet" if files.exists(spark, f"{path}.parquet") else path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with exactly its declared columns, using the manifest for lake tables."""
    data_paths = get_current_data_paths(
        spark, resolve_table_path(spark, data_dir, name)
    )
    return read_folders(spark, data_paths, TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but repartition a small file to parallelize expensive per-row work."""
    return repartition_small_file(
        read_table(spark, data_dir, name), resolve_table_path(spark, data_dir, name)
    )


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition data read from a single file too small to have one row group per core.

    Each row group is read by one task. Directories and larger files keep their input partitioning.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = files.get_file_size(df.sparkSession, path) or 0
    num_tasks = min(num_cores, size // _BYTES_PER_PARSING_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < num_cores * _BYTES_PER_ROW_GROUP
        else df
    )


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet files with an explicit schema, dropping undeclared partition columns."""
    struct_type = to_struct_type(schema)
    df = spark.read.schema(struct_type).parquet(path)
    return df if df.columns == struct_type.names else df.select(*struct_type.names)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read the Parquet files under zero or more paths into a single DataFrame."""
    if len(paths) < 2:
        return (
            read_parquet(spark, paths[0], schema)
            if paths
            else empty_table(spark, schema)
        )
    return spark.read.schema(to_struct_type(schema)).parquet(
        *paths, recursiveFileLookup=True
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table's existing files, then new files as they are added."""
    struct_type = to_struct_type(TABLES[name])
    reader = spark.readStream.schema(struct_type).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def read_stream(path: str) -> DataFrame:
        # The file source accepts only directories and globs, so use a glob to support single files.
        parent_dir, _, basename = path.rpartition("/")
        return repartition_small_file(
            reader.parquet(f"{parent_dir}/{{{basename}}}"), path
        )

    data_paths = get_current_data_paths(
        spark, resolve_table_path(spark, data_dir, name)
    )
    return reduce(DataFrame.union, map(read_stream, data_paths))


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    null_struct = F.lit(None).cast(to_struct_type(schema).toNullable()).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)
