"""Per-document text statistics used by the quality filters."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tapeline.llm import ragged
from tapeline.llm.words import WHITE_SPACE, Words, is_one_of
from tapeline.llm.workers import make_column_udf

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_NON_WORD_START_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3


def signals(spark: SparkSession, text: Column) -> Column:
    """Compute a struct of ``SIGNALS`` for non-null text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated word trigrams. Capitals and non-letters are counted for ASCII only.
    """
    fields = ", ".join(f"{name}: BIGINT" for name in SIGNALS)
    return make_column_udf(spark, _count_signals, f"STRUCT<{fields}>")(text)


def _count_signals(texts: pa.Array) -> pa.Array:
    data, byte_offsets = ragged.from_bytes(texts)
    words = Words.of(texts)
    n_lines, n_distinct_lines = _count_lines(texts, words)

    def count_matching_bytes(members: bytes) -> np.ndarray:
        return ragged.count_per_list(is_one_of(data, members), byte_offsets)

    counts = {
        "n_words": words.counts,
        "word_chars": np.diff(byte_offsets)
        - count_matching_bytes(_NON_WORD_START_BYTES),
        "n_symbols": count_matching_bytes(_SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": count_matching_bytes(_CAPITALS),
        "n_non_letters": count_matching_bytes(_NON_LETTERS),
    }
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], SIGNALS)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``(left, right)`` pairs as dense integer codes."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = Words.of(texts, b"\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = ragged.parent_indices(lines.bounds)[has_word]
    unique_keys = np.unique(text_indices << 32 | lines.coded()[0][has_word])
    return tuple(
        np.bincount(idx, minlength=len(texts))
        for idx in (text_indices, unique_keys >> 32)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    codes, _ = words.coded()
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    ngram_ids = ragged.parent_indices(words.bounds)[starts]
    for offset in range(_REPEAT_NGRAM_SIZE):
        ngram_ids = _encode_pairs(ngram_ids, codes[starts + offset])
        repeated_indices = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[repeated_indices]
        ngram_ids = ngram_ids[repeated_indices]
    is_repeated = ragged.coverage_mask(len(words), starts, starts + _REPEAT_NGRAM_SIZE)
    return ragged.count_per_list(is_repeated, words.bounds)
