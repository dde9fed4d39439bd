"""Substring deduplication: find repeated passages by prefix doubling and remove them.

A window of words can only repeat if both its halves do (Karp, Miller and Rosenberg, 1972). Each
level counts the hashes of its candidate windows, drops the unique ones, and combines the rest into
hashes of windows twice as long, until no candidates remain. For 35 words the levels are 9, 18, 35,
70 and so on; at 35 the halves overlap by one word.

The first level avoids counting every window. Each passage of the minimum length selects its window
with the smallest hash (its minimizer) as its *anchor*. Identical passages select identical anchors,
so no repeat is missed, and only about one window in fourteen is shuffled. The text regions around
repeated anchors are candidates (the ``suspect`` column). Identical candidates, such as copies of a
document, are deduplicated and processed once in the remaining levels.

Counts are partially aggregated before each shuffle, and only *unique* windows (the ``lone`` column)
are joined back to their documents. A window is never a join key, however many documents share it.

Window hashes (the ``names`` column) are 64-bit. A collision can cause a false positive only if both
halves of the window are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm import ragged, spans
from tapeline.llm.corpus import ROW_KEY, null_safe_join, text_digest, select_texts
from tapeline.llm.staging import RollingCheckpoint, stage
from tapeline.llm.words import Words
from tapeline.llm.workers import Columns, map_slices
from tapeline.operators.joins import broadcast_if_small, salt_column, salted_join

_MAX_ANCHOR_WORDS = 12
_KEY_SCHEMA = "doc_id BIGINT, text_digest BIGINT"
_CANDIDATE_SCHEMA = f"{_KEY_SCHEMA}, offset BIGINT, names ARRAY<BIGINT>"
# A run covers words ``start`` to ``end`` of a candidate, where every window of ``repeated`` words
# is duplicated. ``names`` holds the hashes of the next level's windows in the run, if any fit.
_RUN_SCHEMA = """
    suspect ARRAY<BIGINT>, copies BIGINT,
    start BIGINT, end BIGINT, repeated BIGINT, names ARRAY<BIGINT>
"""
_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING, "
    f"word_spans {spans.SPANS_TYPE}, longest_window BIGINT"
)
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def remove_repeated_passages(documents: DataFrame, min_words: int) -> DataFrame:
    """Remove every passage of at least ``min_words`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first, and repeats within one document count. Returns ``doc_id``, ``n_words``, ``n_removed``,
    the remaining ``text`` with its original formatting, the removed ``word_spans``, and
    ``longest_window``: the window length of the last level with a repeat in the document, or 0.

    Null text is treated as empty, and texts shorter than ``min_words`` are unchanged. Every row
    gets a result regardless of id or length, and duplicate rows count as repeats of each other.
    Other columns are ignored. Empty input produces empty output.
    """
    texts = select_texts(documents, text_digest())
    repeats = stage(
        find_repeated_runs(texts, min_words)
        .groupBy(*ROW_KEY)
        .agg(
            spans.merge(F.collect_set(F.struct("start", "end"))).alias("word_spans"),
            F.max("repeated").alias("longest_window"),
        )
    )
    return map_slices(
        null_safe_join(texts, broadcast_if_small(repeats), ROW_KEY, "left"),
        _remove_word_spans,
        _RESULT_SCHEMA,
    )


def iter_window_lengths(min_words: int) -> Iterator[int]:
    """Yield window lengths indefinitely: halvings of ``min_words``, itself, then its doublings."""
    if min_words < 1:
        raise ValueError("a window needs at least one word")
    lengths = [min_words]
    while len(lengths) < 2 or lengths[0] > _MAX_ANCHOR_WORDS:
        lengths.insert(0, -(-lengths[0] // 2))
    yield from lengths
    while True:
        min_words *= 2
        yield min_words


def find_repeated_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Find repeated runs at all levels from ``min_words`` up, given ``ROW_KEY`` and ``text``."""
    lengths = iter_window_lengths(min_words)
    anchor_words = next(lengths)
    length = next(lengths)
    anchor_filter = _AnchorFilter(anchor_words, min_words)
    anchors = map_slices(
        texts, anchor_filter.names, f"{_KEY_SCHEMA}, names ARRAY<BIGINT>"
    )

    checkpoint = RollingCheckpoint()
    unique_anchors = checkpoint.advance(
        _find_unique_windows(anchors.withColumn("copies", F.lit(1)), ROW_KEY)
    )
    annotated = null_safe_join(texts, unique_anchors, ROW_KEY, "left")
    candidates = map_slices(
        annotated, partial(anchor_filter.suspects, length=length), _CANDIDATE_SCHEMA
    )
    candidates = checkpoint.advance(
        candidates.selectExpr("*", "array(xxhash64(names), names[0]) AS suspect")
    )
    occurrences = stage(candidates.drop("names"))
    runs = (
        candidates.groupBy("suspect")
        .agg(F.count("*").alias("copies"), F.first("names").alias("names"))
        .selectExpr(
            "*", "0L AS start", f"size(names) + {length - 1}L AS end", "0L AS repeated"
        )
    )
    while True:
        runs = checkpoint.advance(
            runs.withColumn("run", F.monotonically_increasing_id())
        )
        confirmed_runs = runs.filter(F.col("repeated") >= min_words).drop(
            "names", "run"
        )
        active_runs = runs.filter(F.col("end") - F.col("start") >= length)
        if active_runs.isEmpty():
            break
        annotated = _with_unique_windows(active_runs)
        next_length = next(lengths)
        extended = map_slices(
            annotated,
            partial(_extend_runs, length=length, longer=next_length),
            _RUN_SCHEMA,
        )
        runs = extended.unionByName(confirmed_runs, allowMissingColumns=True)
        length = next_length

    grouped_runs = confirmed_runs.groupBy("suspect").agg(
        F.expr("collect_list((start, end, repeated)) AS runs")
    )
    return (
        salted_join(occurrences, grouped_runs, "suspect", salt_column("doc_id"))
        .select(*ROW_KEY, "offset", F.inline("runs"))
        .selectExpr(
            *ROW_KEY, "offset + start AS start", "offset + end AS end", "repeated"
        )
    )


def _with_unique_windows(runs: DataFrame) -> DataFrame:
    """Add unique window positions as ``lone``. Duplicated runs have none, so they skip the join."""
    singletons = runs.filter("copies = 1")
    duplicated = runs.filter("copies > 1")
    if singletons.isEmpty():
        return duplicated.withColumn("lone", F.lit(None).cast("array<int>"))
    annotated = singletons.join(_find_unique_windows(runs, ["run"]), "run", "left")
    return annotated.unionByName(duplicated, allowMissingColumns=True)


def _find_unique_windows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per key, the positions of globally unique hashes in ``names``, as ``lone``.

    Each row represents ``copies`` occurrences. If it has more than one, only its hashes are shuffled.
    """
    location_cols = [*keys, "place"]
    masked_cols = {
        name: F.when(F.col("copies") == 1, F.col(name)) for name in location_cols
    }
    return (
        df.select(*keys, "copies", F.posexplode("names").alias("place", "name"))
        .withColumns(masked_cols)
        .groupBy("name")
        .agg(
            F.count("*").alias("seen"),
            *(F.min(name).alias(name) for name in location_cols),
        )
        .filter("seen = 1 AND place IS NOT NULL")
        .select(*location_cols)
        # Grouping by hash scatters a key's windows, so map-side aggregation would not help here.
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list("place").alias("lone"))
    )


def _repeated_window_mask(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    unique_positions, unique_bounds = ragged.from_lists(batch["lone"])
    is_repeated = np.ones(bounds[-1], bool)
    is_repeated[unique_positions + np.repeat(bounds[:-1], np.diff(unique_bounds))] = (
        False
    )
    return is_repeated


def _extend_window_hashes(hashes: np.ndarray, length: int, longer: int) -> np.ndarray:
    """Combine hashes of ``length``-word windows into hashes of ``longer``-word windows.

    Hashes of windows that extend past the end of their text are meaningless and never read.
    """
    while length < longer:
        shift = min(length, longer - length)
        hashes = (hashes ^ hashes >> 30) * _HASH_MULTIPLIERS[0] + np.roll(
            hashes, -shift
        )
        hashes = (hashes ^ hashes >> 27) * _HASH_MULTIPLIERS[1]
        length += shift
    return hashes


def _slice_hashes(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Return a list array holding ``hashes[start : start + count]`` for each start and count."""
    selected = hashes[ragged.concat_ranges(starts, counts)].view(np.int64)
    return ragged.to_lists(selected, ragged.bounds_of(counts))


@dataclass(frozen=True)
class _AnchorFilter:
    """First-level filter that keeps a passage of ``passage_words`` only if its anchor repeats."""

    anchor_words: int
    passage_words: int

    def names(self, batch: pa.RecordBatch) -> Columns:
        """Return the anchor hashes of each text."""
        words, hashes, _, anchors = self._choose(batch["text"])
        distinct_anchors = anchors[ragged.run_start_mask(anchors)]
        bounds = np.searchsorted(distinct_anchors, words.bounds)
        keys = {name: batch[name] for name in ROW_KEY}
        return {
            **keys,
            "names": ragged.to_lists(hashes[distinct_anchors].view(np.int64), bounds),
        }

    def suspects(self, batch: pa.RecordBatch, length: int) -> Columns:
        """Return the candidate windows of ``length`` words in passages whose anchor repeats."""
        words, hashes, passage_starts, anchors = self._choose(batch["text"])
        is_new_anchor = ragged.run_start_mask(anchors)
        is_repeated = _repeated_window_mask(
            batch, np.searchsorted(anchors[is_new_anchor], words.bounds)
        )
        passage_starts = passage_starts[is_repeated[np.cumsum(is_new_anchor) - 1]]
        is_candidate = ragged.coverage_mask(
            len(words), passage_starts, passage_starts + self.passage_words - length + 1
        )
        run_starts, run_ends = ragged.find_runs(is_candidate, words.bounds)
        row_indices = ragged.parent_index_at(words.bounds, run_starts)
        hashes = _extend_window_hashes(hashes, self.anchor_words, length)
        return {
            **{name: batch[name].take(row_indices) for name in ROW_KEY},
            "offset": run_starts - words.bounds[row_indices],
            "names": _slice_hashes(hashes, run_starts, run_ends - run_starts),
        }

    def _choose(
        self, texts: pa.Array
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, window hashes, passage starts and each passage's anchor position."""
        words = Words.of(texts)
        codes, vocabulary = words.coded()
        vocabulary_bytes = vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary_bytes), np.uint64)[
            codes
        ]
        hashes = _extend_window_hashes(hashes, 1, self.anchor_words)

        # Pack the position into the low 32 bits so that ties resolve to the leftmost window.
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        num_windows = self.passage_words - self.anchor_words + 1
        while width < num_windows:
            shift = min(width, num_windows - width)
            minimizers = np.minimum(minimizers, np.roll(minimizers, -shift))
            width = width + shift
        passage_starts = words.window_starts(self.passage_words)
        return (
            words,
            hashes,
            passage_starts,
            minimizers[passage_starts].astype(np.uint32).astype(np.int64),
        )


def _extend_runs(batch: pa.RecordBatch, length: int, longer: int) -> Columns:
    """Split runs at their unique windows and hash the longer windows that fit in each new run."""
    hashes, bounds = ragged.from_lists(batch["names"])
    run_starts, run_ends = ragged.find_runs(
        _repeated_window_mask(batch, bounds), bounds
    )
    row_indices = ragged.parent_index_at(bounds, run_starts)
    word_starts = (
        batch["start"].to_numpy()[row_indices] + run_starts - bounds[row_indices]
    )
    word_counts = run_ends - run_starts + length - 1
    hashes = _extend_window_hashes(hashes.view(np.uint64), length, longer)
    return {
        **{name: batch[name].take(row_indices) for name in ("suspect", "copies")},
        "names": _slice_hashes(
            hashes, run_starts, np.maximum(word_counts - longer + 1, 0)
        ),
        "start": word_starts,
        "end": word_starts + word_counts,
        "repeated": np.full(len(word_starts), length),
    }


def _remove_word_spans(batch: pa.RecordBatch) -> Columns:
    """Remove each word span and its trailing whitespace from the text."""
    words = Words.of(batch["text"])
    data, byte_bounds = ragged.from_bytes(batch["text"])
    starts, ends, span_bounds = spans.from_arrow(batch["word_spans"])
    row_indices = ragged.parent_indices(span_bounds)
    byte_starts = words.starts[words.bounds[row_indices] + starts]
    next_word_starts = np.append(words.starts, len(data))[
        words.bounds[row_indices] + ends
    ]
    byte_lengths = (
        np.minimum(next_word_starts, byte_bounds[row_indices + 1]) - byte_starts
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[ragged.concat_ranges(byte_starts, byte_lengths)] = False
    output_bounds = byte_bounds - ragged.bounds_of(byte_lengths)[span_bounds]
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(ragged.bounds_of(ends - starts)[span_bounds]),
        "text": ragged.to_strings(data[keep_mask], output_bounds),
        "word_spans": spans.to_arrow(starts, ends, span_bounds),
        "longest_window": batch["longest_window"].fill_null(0),
    }
