"""Vectorized word splitting over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tapeline.llm import ragged

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@cache
def _build_membership_table(members: bytes) -> bytes:
    return bytes(code in members for code in range(256))


def is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(_build_membership_table(members)), bool
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts.
    """

    strings: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts into non-empty words on any of the ASCII ``separators``."""
        data, byte_offsets = ragged.from_bytes(texts)
        in_word = ~is_one_of(data, separators)
        starts, ends = ragged.find_runs(in_word, byte_offsets)
        strings = ragged.to_strings(data[in_word], ragged.bounds_of(ends - starts))
        return cls(strings, np.searchsorted(starts, byte_offsets), starts, ends)

    def __len__(self) -> int:
        return len(self.strings)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return ``(indices, dictionary)``."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return ragged.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )
