"""Utilities for arrays of half-open ``[start, end)`` spans within a text."""

from __future__ import annotations

import codecs
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.arrays import let, prefix_scan
from tapeline.llm import ragged

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def to_arrow(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow array of span lists from flat starts and ends and per-text offsets."""
    return ragged.to_lists(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
    )


def from_arrow(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Invert ``to_arrow``, treating null lists as empty."""
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    return (
        starts,
        ends,
        ragged.bounds_of(span_lists.value_lengths().fill_null(0).to_numpy()),
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def merge(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], F.greatest),
            partial(_merge_sorted_spans, ordered),
        )

    normalized = F.transform(
        spans, lambda span: F.struct(span["start"], span["end"])
    ).cast(SPANS_TYPE)
    return let(F.sort_array(normalized), merge_sorted)


def _merge_sorted_spans(ordered: Column, reach: Column) -> Column:
    """Merge sorted spans, given the running maximum of their ends in ``reach``."""

    def follows_gap(index: Column) -> Column:
        return F.coalesce(
            F.get(ordered, index)["start"] > F.get(reach, index - 1), F.lit(True)
        )

    starts = F.filter(ordered["start"], lambda _, index: follows_gap(index))
    ends = F.filter(reach, lambda _, index: follows_gap(index + 1))
    return F.arrays_zip(starts, ends).cast(SPANS_TYPE)


def replace(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with ``replacement``. Spans must be sorted, disjoint code point ranges."""

    def replace_spans(encoded: Column, ranges: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = encoded.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        starts = F.array_prepend(ranges["end"], F.lit(0).cast("long"))
        ends = F.array_append(ranges["start"], (F.length(encoded) / 4).cast("long"))
        return F.array_join(F.zip_with(starts, ends, decode_slice), replacement)

    # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
    return let(
        spans,
        lambda ranges: F.when(
            F.size(ranges) > 0,
            let(
                F.encode(text, "UTF-32"), lambda encoded: replace_spans(encoded, ranges)
            ),
        ).otherwise(text),
    )
