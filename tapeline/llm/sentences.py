"""Tokenize texts into sentences of normalized words, undoing common word obfuscations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm import ragged
from tapeline.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, is_one_of

_SEPARATORS = WHITE_SPACE + b'",:;/|()[]{}'
_SENTENCE_ENDS = b".!?"
_MAX_WORD_BYTES = 48
_MAX_SENTENCE_WORDS = 32


@dataclass(frozen=True)
class Sentences:
    """A batch of tokenized texts, stored as a flat ``words`` array with offsets.

    ``bounds`` holds the word offsets of each sentence, and ``text_bounds`` the sentence offsets of
    each text. Words are lowercased and stripped of all punctuation, including internal punctuation.
    Three or more consecutive single letters are merged into one word, and consecutive duplicate
    words are collapsed. Words and sentences over the length limit are split rather than truncated.
    """

    words: pa.Array
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Tokenize ``texts``, ending sentences at newlines and at tokens ending in ``.!?``."""
        data, byte_bounds = ragged.from_bytes(pc.utf8_lower(texts))
        is_letter = ~is_one_of(data, NOT_ALPHANUMERIC)
        letters = data[is_letter]
        letter_offsets = ragged.bounds_of(is_letter)
        _, token_ends = ragged.find_runs(~is_one_of(data, _SEPARATORS), byte_bounds)
        sentence_ends = token_ends[is_one_of(data[token_ends - 1], _SENTENCE_ENDS)]
        text_offsets = letter_offsets[byte_bounds]

        word_offsets = _word_boundaries(
            letters, letter_offsets[token_ends], text_offsets
        )
        words = ragged.to_strings(letters, word_offsets)
        is_break = np.zeros(len(letters) + 1, bool)
        is_break[
            letter_offsets[
                np.concatenate([sentence_ends, np.flatnonzero(data == 10), byte_bounds])
            ]
        ] = True
        keep_mask = is_break[word_offsets[:-1]]
        keep_mask[1:] |= pc.not_equal(words[1:], words[:-1]).to_numpy(
            zero_copy_only=False
        )

        word_starts = word_offsets[:-1][keep_mask]
        unsplit_bounds = np.append(
            np.flatnonzero(is_break[word_starts]), len(word_starts)
        )
        bounds = _split_long_lists(unsplit_bounds, _MAX_SENTENCE_WORDS)
        text_bounds = np.searchsorted(
            bounds, np.searchsorted(word_starts, text_offsets)
        )
        return cls(words.filter(keep_mask), bounds, text_bounds)

    @property
    def word_bounds(self) -> np.ndarray:
        """The offsets of each text in ``words``."""
        return self.bounds[self.text_bounds]

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` per sentence."""
        return np.add.reduceat(word_values, self.bounds[:-1])


def _word_boundaries(
    letters: np.ndarray, token_ends: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    offsets = np.append(0, token_ends)
    offsets = offsets[ragged.run_start_mask(offsets)]
    spelled_out_starts = np.flatnonzero(offsets[3:] - offsets[:-3] == 3)
    inner_indices = np.stack([spelled_out_starts + 1, spelled_out_starts + 2])
    in_same_text = ~np.isin(offsets[inner_indices], text_offsets).any(axis=0)
    offsets = _split_long_lists(
        np.delete(offsets, inner_indices[:, in_same_text]), _MAX_WORD_BYTES
    )
    while (is_continuation_byte := letters[offsets[:-1]] & 0xC0 == 0x80).any():
        offsets[:-1] -= is_continuation_byte
    return offsets


def _split_long_lists(bounds: np.ndarray, max_length: int) -> np.ndarray:
    """Insert offsets into the ``bounds`` of non-empty lists so that none exceeds ``max_length``."""
    lengths = np.diff(bounds)
    oversized = np.flatnonzero(lengths > max_length)
    counts = (lengths[oversized] - 1) // max_length
    indices = np.repeat(oversized, counts)
    return np.insert(
        bounds,
        indices + 1,
        bounds[indices]
        + max_length * ragged.concat_ranges(np.ones_like(counts), counts),
    )
