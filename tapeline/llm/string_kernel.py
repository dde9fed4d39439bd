"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmarks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm import ragged
from tapeline.llm.workers import iter_slices

_CODE_BITS, _GAP_BITS = 21, 4
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_BYTES_PER_BATCH = 16 * 1024


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared subsequences of ``length`` characters.

    An occurrence may skip up to ``max_gap`` characters, each of which multiplies its weight by
    ``decay``. Word boundaries count as characters. The kernel is the cosine similarity of the
    weight vectors, raised to ``degree`` so that unrelated words score near zero.
    """

    length: int = 3
    max_gap: int = 2
    decay: float = 0.7
    degree: int = 3

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse vectors in COO form: word index, subsequence hash, weight."""
        space, separator = (pa.scalar(text, words.type) for text in (" ", ""))
        padded = pc.binary_join_element_wise(space, words, space, separator)
        text = ragged.from_bytes(padded)[0].tobytes().decode()
        characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        bounds = ragged.bounds_of(pc.utf8_length(padded).to_numpy())
        word_ids = ragged.parent_indices(bounds)
        remaining_chars = bounds[word_ids + 1] - np.arange(len(word_ids)) - 1

        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            starts = np.flatnonzero(remaining_chars >= offsets[-1])
            hash_code = characters[starts] * _GOLDEN_RATIO
            for offset in offsets:
                hash_code = (
                    hash_code ^ hash_code >> 15 ^ characters[starts + offset]
                ) * _GOLDEN_RATIO
            entry = word_ids[starts] << _CODE_BITS | hash_code >> 32 - _CODE_BITS
            occurrences.append(entry << _GAP_BITS | offsets[-1] + 1 - self.length)
        ordered = np.sort(np.concatenate(occurrences))

        entries = ordered >> _GAP_BITS
        is_first = ragged.run_start_mask(entries)
        gap_weights = self.decay ** np.arange(self.max_gap + 1)
        weights = np.bincount(
            np.cumsum(is_first) - 1, gap_weights[ordered & (1 << _GAP_BITS) - 1]
        )
        word_ids, hashes = np.divmod(entries[is_first], 1 << _CODE_BITS)
        return (
            word_ids,
            hashes,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


@dataclass(frozen=True)
class Landmarks:
    """The reference words used for a Nyström approximation of the kernel."""

    words: Sequence[str]
    kernel: SubsequenceKernel

    def __getstate__(self) -> dict:
        """Exclude the cached index from serialization; each task rebuilds it."""
        return {"words": self.words, "kernel": self.kernel}

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An inverted index: offsets per subsequence hash, and each entry's landmark and weight."""
        landmark_ids, hashes, weights = self.kernel.features(
            pa.array(self.words, pa.large_string())
        )
        order = np.argsort(hashes, kind="stable")
        bounds = ragged.bounds_of(
            np.bincount(hashes, minlength=1 << _CODE_BITS)
        ).astype(np.int32)
        return bounds, landmark_ids[order], weights[order]

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield a word-by-landmark kernel matrix for each batch of ``words``."""
        bounds, landmark_ids, landmark_weights = self._index
        num_landmarks = len(self.words)
        for batch in iter_slices(words, _BYTES_PER_BATCH):
            word_ids, hashes, weights = self.kernel.features(batch)
            counts = bounds[hashes + 1] - bounds[hashes]
            postings = ragged.concat_ranges(bounds[hashes], counts)
            flat_indices = (
                np.repeat(word_ids * num_landmarks, counts) + landmark_ids[postings]
            )
            products = np.repeat(weights, counts) * landmark_weights[postings]
            cosines = np.bincount(
                flat_indices, products, len(batch) * num_landmarks
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(len(batch), num_landmarks)

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Concatenate the batches from ``similarities`` into a single matrix."""
        empty = np.zeros((0, len(self.words)), np.float32)
        return np.concatenate([empty, *self.similarities(words)])

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's kernel values with the landmark ``weights``."""
        sums = (
            np.einsum("wl,l->w", batch, weights) for batch in self.similarities(words)
        )
        return np.concatenate([np.zeros(0), *sums])

    def whitening(self) -> np.ndarray:
        """Return the Gram matrix's inverse square root, which maps kernel values to features."""
        gram_matrix = self.matrix(pa.array(self.words, pa.large_string()))
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
