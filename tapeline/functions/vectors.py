"""Nearest-neighbour search over bounded batches of vectors, for use inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORES_PER_BLOCK = 1 << 20
_PAIRS_PER_BLOCK = 1 << 10
_RELATIVE_TOLERANCE = 1e-11
_LINKS_PER_GROUP = 64


class SearchConfig(NamedTuple):
    """Result size, id columns and match filters for a k-nearest-neighbour search.

    Items are deduplicated by ``candidate``, keeping the minimum distance; ties go to the lower
    candidate. A match must equal the query in the column ``same``, unless the query's value is
    null, and must differ from it in the column ``different``.
    """

    k: int
    query: str
    candidate: str
    same: str | None = None
    different: str | None = None


class TwoLevelCentroids(NamedTuple):
    """Inverted-list centroids, encoded as sums of two small codebooks: ``groups`` and ``offsets``.

    List ``g * len(offsets) + o`` has the centroid ``groups[g] + offsets[o]``. A vector is compared
    with the two codebooks rather than with every centroid (Babenko and Lempitsky, 2016).
    """

    groups: np.ndarray
    offsets: np.ndarray

    @property
    def list_count(self) -> int:
        """The number of inverted lists, including empty ones."""
        return len(self.groups) * len(self.offsets)

    def nearest_lists(
        self, vectors: np.ndarray, width: int, previous_widths: Sequence[int] = ()
    ) -> list[np.ndarray]:
        """Return each vector's ``width`` nearest lists within its ``width`` nearest groups.

        Lists are sorted by distance. Those already selected at any of the smaller
        ``previous_widths`` are excluded.
        """
        _, groups, distances = nearest(vectors, self.groups, width)
        groups = groups.reshape(len(vectors), -1)
        distances = distances.reshape(len(vectors), -1)
        precomputed_terms = 2 * self.groups @ self.offsets.T + np.square(
            self.offsets
        ).sum(axis=1)
        per_group, results = len(self.offsets), []
        for vector, group_ids, group_dists in zip(vectors, groups, distances):
            sq_dists = (
                np.square(group_dists)[:, None]
                + precomputed_terms[group_ids]
                - 2 * self.offsets @ vector
            )
            order = np.argsort(sq_dists, axis=None, kind="stable")
            cells = order[:width]
            for prev_width in previous_widths:
                cells = cells[
                    ~np.isin(cells, order[order < prev_width * per_group][:prev_width])
                ]
            results.append(
                group_ids[cells // per_group] * per_group + cells % per_group
            )
        return results


def bundle_groups(
    centroids: np.ndarray, sizes: np.ndarray, most_rows: int
) -> np.ndarray:
    """Return a bundle id per group, greedily merging the closest up to ``most_rows`` rows."""
    bundle_ids = np.arange(len(centroids))
    bundle_sizes = sizes.copy()
    sources, targets, distances = nearest(centroids, centroids, _LINKS_PER_GROUP)
    for edge in np.argsort(distances, kind="stable"):
        left = bundle_ids[sources[edge]]
        right = bundle_ids[targets[edge]]
        if left != right and bundle_sizes[left] + bundle_sizes[right] <= most_rows:
            bundle_ids[bundle_ids == right] = left
            bundle_sizes[left] += bundle_sizes[right]
    return bundle_ids


def as_matrix(
    batch: pa.Table | pa.RecordBatch, column: str = "embedding"
) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    values = pc.list_flatten(batch[column]).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(batch.num_rows, -1)


def nearest(
    queries: np.ndarray,
    items: np.ndarray,
    k: int,
    candidates: np.ndarray | None = None,
    exclusion_mask: Callable[[slice], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, item indices and distances for each query's ``k`` nearest candidates.

    Each query's results are sorted by distance. Matrix multiplication is fast but prone to rounding
    error, so it is only used to shortlist pairs, with a tolerance for that error. Final distances
    and tie-breaks are computed from the element-wise differences of the shortlisted pairs.
    """
    candidates = np.arange(len(items)) if candidates is None else candidates
    candidate_order = np.argsort(candidates, kind="stable")
    candidate_starts = np.unique(candidates[candidate_order], return_index=True)[1]
    kth = min(k, len(candidate_starts)) - 1
    half_sq_norms = np.einsum("ij,ij->i", items, items) / 2
    block_size = max(1, _SCORES_PER_BLOCK // len(items))
    results = []
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        scores = half_sq_norms - block @ items.T
        if exclusion_mask is not None:
            scores[exclusion_mask(slice(start, start + block_size))] = np.inf
        min_scores = scores
        if len(candidate_starts) < len(items):
            min_scores = np.minimum.reduceat(
                scores[:, candidate_order], candidate_starts, axis=1
            )
        cutoff = np.partition(min_scores, kth, axis=1)[:, kth]
        cutoff += _RELATIVE_TOLERANCE * (
            np.abs(cutoff) + np.einsum("ij,ij->i", block, block)
        )
        rows, columns = np.nonzero(
            scores <= np.minimum(cutoff, sys.float_info.max)[:, None]
        )
        distances = _pair_distances(block, rows, items, columns)
        top_k = _top_k_pairs(rows, candidates[columns], distances, k)
        results.append((rows[top_k] + start, columns[top_k], distances[top_k]))
    return tuple(np.concatenate(arrays) for arrays in zip(*results))


def _pair_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    sq_dists = np.empty(len(left_rows))
    for start in range(0, len(sq_dists), _PAIRS_PER_BLOCK):
        block = slice(start, start + _PAIRS_PER_BLOCK)
        sq_dists[block] = np.square(
            left[left_rows[block]] - right[right_rows[block]]
        ).sum(axis=1)
    return np.sqrt(sq_dists)


def _top_k_pairs(
    rows: np.ndarray, candidates: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest pairs, deduplicated by candidate."""
    order = np.lexsort((candidates, distances, rows))
    pair_keys = rows[order] * (candidates.max(initial=0) + 1) + candidates[order]
    order = order[np.sort(np.unique(pair_keys, return_index=True)[1])]
    ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    return order[ranks < k]


def match_batch(queries: pa.Table, items: pa.Table, config: SearchConfig) -> pa.Table:
    """Return each query's top-k items in a batch: non-embedding columns, query id and distance."""
    mask_fns = []
    if config.same:
        query_same, item_same = _factorize_keys(
            queries[config.same], items[config.same]
        )
        mask_fns.append(
            lambda block: (query_same[block, None] != item_same)
            & (query_same[block, None] >= 0)
        )
    if config.different:
        query_different, item_different = _factorize_keys(
            queries[config.different], items[config.different]
        )
        mask_fns.append(lambda block: query_different[block, None] == item_different)
    query_rows, item_rows, distances = nearest(
        as_matrix(queries),
        as_matrix(items),
        config.k,
        _dense_ranks(items[config.candidate]),
        (
            (lambda block: np.any([fn(block) for fn in mask_fns], axis=0))
            if mask_fns
            else None
        ),
    )
    return (
        items.drop_columns("embedding")
        .take(item_rows)
        .append_column(config.query, queries[config.query].take(query_rows))
        .append_column("distance", pa.array(distances))
    )


def match_tiles(
    batches: Iterator[pa.RecordBatch], config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k matches for each ``query`` within its ``tile``.

    Input must be grouped by tile, with ``item`` rows first. Only one tile's items are buffered in
    memory; its queries are streamed one batch at a time.
    """
    for _, chunks in groupby(
        _split_batches_by_tile(batches), lambda chunk: chunk["tile"][0].as_py()
    ):
        item_buffer = []
        for chunk in chunks:
            if chunk["item"][0].is_valid:
                item_buffer.append(pa.Table.from_struct_array(chunk["item"]))
            elif item_buffer:
                item_buffer = [pa.concat_tables(item_buffer).combine_chunks()]
                yield from _match_lists(
                    pa.Table.from_struct_array(chunk["query"]), item_buffer[0], config
                )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at tile boundaries and between each tile's item rows and query rows."""
    for batch in filter(len, batches):
        is_item = batch["item"].is_valid().to_numpy(zero_copy_only=False)
        keys = np.column_stack(
            [*(field.to_numpy() for field in batch["tile"].flatten()), is_item]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(keys)]):
            yield batch.slice(start, end - start)


def _match_lists(
    queries: pa.Table, items: pa.Table, config: SearchConfig
) -> list[pa.RecordBatch]:
    """Return each query's top-k items across the inverted lists in its ``list_no`` array."""
    query_lists = pc.list_flatten(queries["list_no"]).to_numpy()
    item_lists = items["list_no"].to_numpy()
    query_rows = np.repeat(
        np.arange(len(queries)), pc.list_value_length(queries["list_no"])
    )
    items = items.drop_columns("list_no")
    results = [
        match_batch(
            queries.take(query_rows[query_lists == list_no]),
            items.filter(item_lists == list_no),
            config,
        )
        for list_no in np.intersect1d(query_lists, item_lists)
    ]
    if not results:
        return []
    matches = pa.concat_tables(results)
    rows, candidates = (
        _dense_ranks(matches[name]) for name in (config.query, config.candidate)
    )
    top_k = _top_k_pairs(rows, candidates, matches["distance"].to_numpy(), config.k)
    return matches.take(top_k).to_batches()


def _dense_ranks(values: pa.ChunkedArray) -> np.ndarray:
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)


def _factorize_keys(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode both key columns as comparable integers. Left nulls are negative and never match."""
    uniques = pc.unique(left).drop_null()
    return (
        pc.index_in(left, uniques).fill_null(-1).to_numpy(),
        pc.index_in(right, uniques).fill_null(-2).to_numpy(),
    )
