"""Corpus table schemas and the input conventions shared by all operators.

* Operators read only the columns they need, so extra columns cannot cause name collisions.
* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* A null id is treated like any other id.
* Rows are keyed by id and text hash. Rows with the same id but different text are therefore
  evaluated independently, and duplicate rows get the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.sources.tables import (
    repartition_small_file,
    read_parquet,
    resolve_table_path,
)

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}

ROW_KEY = ("doc_id", "text_digest")


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema, repartitioning small files for parallelism."""
    path = resolve_table_path(spark, data_dir, table_name)
    return repartition_small_file(read_parquet(spark, path, SCHEMAS[table_name]), path)


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def text_digest() -> Column:
    """Return the text hash used in ``ROW_KEY`` to distinguish rows with the same id."""
    return F.xxhash64(sanitize_text()).alias("text_digest")


def assign_fold(column: str, num_folds: int) -> Column:
    """Hash the id to a deterministic fold from 0 to ``num_folds - 1``. Null ids get fold 0."""
    return (
        F.zeroifnull(F.crc32(F.col(column).cast("string").cast("binary"))) % num_folds
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def wrap_rows_in_struct(documents: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest each row in a struct to avoid collisions with added columns."""
    return documents.select(
        F.col("doc_id").cast("long"), text_digest(), F.struct("*").alias("row")
    )


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary ``label`` for each non-null ``doc_id`` whose 0/1 labels all agree."""
    label = F.col(column).cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )
