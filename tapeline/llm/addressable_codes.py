"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one block of token ids.

The first level stores the low-order bits of every id, plus a continuation bitmap marking the ids
with more bits. The next level stores the following bits of only those ids, and so on. The rank of
an id's continuation bit is its position in the next level, so random access to one id reads only a
few bytes per level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tapeline.llm.bitmaps import RankedBitmap

LEVEL_TYPE = "STRUCT<width: INT, chunks: BINARY, continues: BINARY, ranks: BINARY>"

# One continuation bit plus its amortized rank directory overhead.
_BITS_PER_FLAG = 1.5
_WINDOW = np.dtype("<u8")


@dataclass(frozen=True)
class Level:
    """Chunks of ``width`` bits, packed LSB first. The last level has no continuation bitmap."""

    width: int
    chunks: bytes
    continues: RankedBitmap | None

    @classmethod
    def from_record(cls, record: Mapping) -> Level:
        """Create a zero-copy view of a stored ``LEVEL_TYPE`` record."""
        flags = record["continues"]
        bitmap = RankedBitmap.from_buffers(flags, record["ranks"]) if flags else None
        return cls(record["width"], record["chunks"], bitmap)

    def record(self) -> dict:
        """Serialize the level as a ``LEVEL_TYPE`` record."""
        return {
            "width": self.width,
            "chunks": self.chunks,
            "continues": self.continues.words.tobytes() if self.continues else None,
            "ranks": self.continues.directory.tobytes() if self.continues else None,
        }

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        """Extract the chunk at each position from the 8-byte window starting at its first byte."""
        num_windows = len(self.chunks) - _WINDOW.itemsize + 1
        windows = np.ndarray((num_windows,), _WINDOW, self.chunks, strides=(1,))
        bit_offsets = positions * self.width
        shifted = windows[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint64)
        return (shifted & ((1 << self.width) - 1)).astype(np.uint32)


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of ``ids``."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    id_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                id_counts[low] * (high - low + _BITS_PER_FLAG * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def encode(ids: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit ids as levels with optimal chunk widths."""
    *leading_widths, last_width = optimal_chunk_widths(ids)
    levels = []
    for width in leading_widths:
        high_bits = ids >> width
        has_more = high_bits > 0
        levels.append(Level(width, _pack_bits(ids, width), RankedBitmap.of(has_more)))
        ids = np.compress(has_more, high_bits)
    return [*levels, Level(last_width, _pack_bits(ids, last_width), None)]


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the low ``width`` bits of each value, padded so the last window stays in bounds."""
    value_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes() + bytes(_WINDOW.itemsize)


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode only the ids at the given positions."""
    level, *rest = levels
    ids = level.chunks_at(positions)
    if rest:
        continued = np.flatnonzero(level.continues.is_set(positions))
        ids[continued] |= (
            decode_at(rest, level.continues.rank(positions[continued])) << level.width
        )
    return ids
