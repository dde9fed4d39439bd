"""Bitmaps with constant-time rank queries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD, _COUNT = np.dtype("<u8"), np.dtype("<u4")


@dataclass(frozen=True)
class RankedBitmap:
    """A bitmap of 64-bit words, LSB first, with a directory counting set bits before each word."""

    words: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, flags: np.ndarray) -> RankedBitmap:
        """Build a bitmap from ``flags``, which must have fewer than 2^32 elements."""
        words = np.zeros(len(flags) // 64 + 1, _WORD)
        packed = np.packbits(flags, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(words)
        return cls(words, np.cumsum(popcounts, dtype=_COUNT) - popcounts)

    @classmethod
    def from_buffers(cls, words: bytes, directory: bytes) -> RankedBitmap:
        """Create a zero-copy view of a serialized bitmap and its rank directory."""
        return cls(np.frombuffer(words, _WORD), np.frombuffer(directory, _COUNT))

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        index = positions >> 6
        return self.directory[index].astype(np.int64) + np.bitwise_count(
            self.words[index] & mask
        )
