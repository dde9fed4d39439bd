"""Test shared operator utilities: checkpointing, span merging, batch slicing and text decoding."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from tapeline.llm import spans
from tapeline.llm.corpus import select_texts
from tapeline.llm.staging import RollingCheckpoint
from tapeline.llm.workers import SLICE_BYTES, make_column_udf, iter_slices
from tapeline.workspace import scratch_scope


def test_rolling_checkpoint_keeps_only_latest_data_in_checkpoint_dir(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    with scratch_scope():
        checkpoint = RollingCheckpoint()
        first_df = checkpoint.advance(spark.range(3))
        first_dir = get_data_dir(first_df)
        second_df = checkpoint.advance(first_df.filter("id > 0"))
        assert second_df.count() == 2 and not first_dir.exists()
        assert get_data_dir(second_df).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not get_data_dir(second_df).exists()


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    rows = [([(20, 21), (0, 10), (2, 3), (9, 12), (12, 13), (14, 15), (0, 10)],), ([],)]
    spans_df = spark.createDataFrame(rows, f"found {spans.SPANS_TYPE}")
    merged = [
        [*map(tuple, row[0])]
        for row in spans_df.select(spans.merge(F.col("found"))).collect()
    ]
    assert merged == [[(0, 13), (14, 15), (20, 21)], []]


def test_slices_respect_size_limit_without_splitting_texts():
    texts = ["a" * 40] * 6 + ["b" * 500] + ["c"] * 3
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts), 100)]
    assert sum(batches, []) == texts
    assert all(len("".join(batch)) <= 100 or len(batch) == 1 for batch in batches)


def test_udf_preserves_row_alignment_across_slices(spark):
    text_col = F.expr(f"repeat('x', {SLICE_BYTES // 3} + int(id))")
    length_udf = make_column_udf(
        spark, lambda texts: [*map(len, texts.to_pylist())], "BIGINT"
    )
    rows = (
        spark.range(0, 12, 1, 1)
        .select("id", length_udf(text_col) - SLICE_BYTES // 3)
        .collect()
    )
    assert [*map(tuple, rows)] == [(n, n) for n in range(12)]


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(malformed_df).first().text == "a\N{REPLACEMENT CHARACTER}b"
