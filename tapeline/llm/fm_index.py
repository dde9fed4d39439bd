"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one corpus shard."""

from __future__ import annotations

import numpy as np

from tapeline.llm import ragged
from tapeline.llm.bitmaps import RankedBitmap


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel.

    Uses prefix doubling, and each pass sorts only the suffixes that are still tied.
    """
    size = len(text)
    suffixes = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys, prefix_len = text.astype(np.int64), 1
    while len(tied):
        keys, starts = _sort_by_key(keys, suffixes[tied], size)
        suffixes[tied] = starts
        is_run_start = ragged.run_start_mask(keys)
        new_ranks = np.maximum.accumulate(tied * is_run_start)
        rank[starts] = new_ranks
        pending = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[pending]
        keys = new_ranks[pending] * size + rank[starts[pending] + prefix_len]
        prefix_len *= 2
    return suffixes


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key, packing each into an int64 if possible. Values must be below ``limit``."""
    value_bits = limit.bit_length()
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


class WaveletTree:
    """A wavelet tree in the matrix layout (Claude and Navarro, 2012), with one bitmap per level.

    Levels partition by the least significant bit first, so the leaves are sorted. Tracing a
    position down to the leaves therefore adds the count of smaller symbols to the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[RankedBitmap, int]] = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = (symbols & (1 << bit)).astype(bool)
            zeros = np.compress(~is_one, symbols)
            self._levels.append((RankedBitmap.of(is_one), len(zeros)))
            symbols = np.concatenate([zeros, np.compress(is_one, symbols)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, (bitmap, num_zeros) in enumerate(self._levels):
            is_one = bitmap.is_set(positions) if symbols is None else symbols >> bit & 1
            ones_before = bitmap.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A phrase index over positive symbols. Stores neither the text nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int):
        text = np.append(symbols.astype(np.int32), np.int32(0))
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = RankedBitmap.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Phrase ``i`` is the slice of ``symbols`` with offset ``starts[i]`` and length
        ``lengths[i]``. Out-of-vocabulary symbols must be passed as -1.
        """
        rows = np.tile([[0], [self._size]], len(starts))
        oov_cumsum = ragged.bounds_of(symbols < 0)
        rows[1, oov_cumsum[starts + lengths] > oov_cumsum[starts]] = 0
        active = np.arange(len(starts))
        for matched_len in range(int(lengths.max(initial=0))):
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > matched_len)
            ]
            preceding = symbols[starts[active] + lengths[active] - 1 - matched_len]
            rows[:, active] = self._preceding.sorted_rank(rows[:, active], preceding)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to text positions by stepping back to the nearest sample."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            sampled = self._sampled.is_set(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._preceding.sorted_rank(rows[~sampled])
            steps += 1
        return positions
