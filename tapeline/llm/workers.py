"""Helpers for running NumPy and Arrow code on size-limited batch slices in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import lru_cache
from pathlib import Path
from threading import Lock
from typing import TypeVar
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tapeline import files
from tapeline.sources.tables import to_struct_type
from tapeline.workspace import create_scratch_folder

SLICE_BYTES = 2 * 1024 * 1024
MAX_CACHE_BYTES = 32 * 1024 * 1024

# Spark keeps several off-heap copies of each batch, and by default lets a batch grow to 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3584 * 1024

Columns = Mapping[str, object]
Helper = TypeVar("Helper")

_package_recipients: WeakSet = WeakSet()
_package_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size limit unless already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    with _package_lock:
        if spark.sparkContext in _package_recipients:
            return
        package = Path(__file__).parents[1]
        buffer = io.BytesIO()
        if package.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for path in package.rglob("*.py"):
                    archive.writestr(
                        path.relative_to(package.parent).as_posix(), path.read_bytes()
                    )
            zip_path = f"{create_scratch_folder(spark, 'code').path}/{package.name}-{uuid4().hex}.zip"
            files.create_file(spark, zip_path, buffer.getvalue())
            spark.sparkContext.addPyFile(zip_path)
        _package_recipients.add(spark.sparkContext)


def iter_slices(
    batch: pa.RecordBatch | pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive non-empty slices of up to ``max_bytes``; an oversized row gets its own."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from iter_slices(batch.slice(0, len(batch) // 2), max_bytes)
        yield from iter_slices(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch matching ``schema`` from named Arrow arrays, NumPy arrays or lists."""
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns output columns keyed by name, to each slice of ``df``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, max_bytes):
                yield to_record_batch(func(batch_slice), arrow_schema)
        _release_memory()

    return df.mapInArrow(apply, to_struct_type(schema))


def make_column_udf(
    spark: SparkSession, func: Callable[[pa.Array], object], data_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one value per row of a slice, as a single-column Arrow UDF."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield _to_arrow_array(func(batch_slice), arrow_type)
        _release_memory()

    return F.arrow_udf(apply, data_type)


def _release_memory() -> None:
    """Return unused memory to the OS, since workers outlive tasks and may idle for a long time."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@lru_cache(maxsize=1)
def resident(build: Callable[[Hashable], Helper], key: Hashable) -> Helper:
    """Return ``build(key)``, caching only the most recent result across a worker's tasks."""
    return build(key)


class WordCache:
    """Memoizes an expensive per-word function in Arrow arrays of at most ``max_bytes``.

    Frequent words tend to appear early, so a full cache stops adding entries instead of evicting.
    Results never depend on the cache contents.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for every word, computing each distinct word at most once."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        slots = np.full(len(distinct_words), -1)
        slots[match_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + values.nbytes <= self._max_bytes:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(slots).take(encoded.indices)
