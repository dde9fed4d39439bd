"""Extract the main text of web pages using line-block text density (Chen, 2010).

After the markup is stripped, line lengths are summed over a sliding window. An article appears as
a dense region that begins where the sum reaches a threshold (a *surge*) and ends where it drops to
zero (a *dive*). A page may have several dense regions. Pages are never shuffled or truncated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.arrays import let, prefix_scan
from tapeline.llm.corpus import sanitize_text
from tapeline.llm.markup import strip_markup
from tapeline.llm.workers import make_column_udf

_LINES_TYPE = "ARRAY<STRUCT<text: STRING, length: BIGINT>>"
_DIVE, _SURGE = 0, 1


@dataclass(frozen=True)
class LineBlockConfig:
    """A block of ``window`` lines is dense if its length reaches ``surge_share`` of the maximum.

    The threshold is relative to each page, so even a single-sentence article is detected.
    """

    window: int = 3
    surge_share: float = 0.4


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with one text block per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Pages that are null, empty or contain only boilerplate and links yield an empty string.
    Malformed markup is parsed on a best-effort basis. Equally dense regions are all kept. Each
    input row produces one output row, regardless of its id, URL or length. Other columns are
    ignored, and empty input produces empty output.
    """

    def extract_lines(html_batch: pa.Array) -> list:
        return [strip_markup(html, blocks.window) for html in html_batch.to_pylist()]

    lines = make_column_udf(pages.sparkSession, extract_lines, _LINES_TYPE)(
        sanitize_text("html")
    )
    text = let(lines, lambda stripped: _join_content_lines(stripped, blocks))
    return pages.select("page_id", "url", text.alias("text"))


def _join_content_lines(lines: Column, blocks: LineBlockConfig) -> Column:
    sums = let(lines["length"], lambda lengths: _block_sums(lengths, blocks.window))
    markers = let(sums, lambda block_sums: _density_markers(block_sums, blocks))
    mask = let(markers, _in_dense_region)
    content = F.zip_with(
        lines["text"], mask, lambda text, keep: F.when(keep & (text != ""), text)
    )
    return F.array_join(content, "\n")


def _block_sums(lengths: Column, window: int) -> Column:
    """Return the total length of the ``window``-line block starting at each line."""
    return F.transform(
        lengths,
        lambda _, i: reduce(
            add, (F.zeroifnull(F.get(lengths, i + offset)) for offset in range(window))
        ),
    )


def _density_markers(sums: Column, blocks: LineBlockConfig) -> Column:
    """Mark each line ``_DIVE`` in an empty block, ``_SURGE`` at a dense block's start, or null."""

    def classify(length: Column, i: Column, threshold: Column) -> Column:
        in_empty_block = reduce(
            or_, (F.get(sums, i - offset) == 0 for offset in range(blocks.window))
        )
        return F.when(in_empty_block, _DIVE).when(length >= threshold, _SURGE)

    return let(
        F.array_max(sums) * blocks.surge_share,
        lambda threshold: F.transform(
            sums, lambda length, i: classify(length, i, threshold)
        ),
    )


def _in_dense_region(points: Column) -> Column:
    """Return whether each line is connected to a ``_SURGE`` marker with no ``_DIVE`` in between.

    The backward scan includes each region's sparse leading lines, such as a title and a short
    first line.
    """
    backward = F.reverse(_follows_dense_block(F.reverse(points)))
    return F.zip_with(
        _follows_dense_block(points), backward, lambda fwd, bwd: fwd | bwd
    )


def _follows_dense_block(points: Column) -> Column:
    """Return whether the last non-null marker at or before each line is ``_SURGE``."""
    forward_filled = prefix_scan(
        points, lambda previous, current: F.coalesce(current, previous)
    )
    return F.transform(forward_filled, lambda marker: marker.eqNullSafe(_SURGE))
