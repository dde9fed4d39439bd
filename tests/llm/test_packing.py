"""Test the genetic operators, and sequence packing against the tokenizer and a lower bound."""

from __future__ import annotations

import math
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapeline.llm import packing, queries
from tapeline.llm.corpus import read_corpus
from tapeline.llm.genetic import Island
from tapeline.llm.tokens import ID_TYPE, tokenizer_path
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

VOCABULARY = tokenizer_path(queries.PACKING_VOCABULARY)

# These fill 9 bins of 100 exactly, as 6 of 51 + 26 + 23 and 3 of 27 + 27 + 23 + 23. Best-fit
# decreasing pairs 51 with 27, and needs 11 bins.
HARD_SIZES = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], ID_TYPE
            ).tobytes()


def check_sequence_lengths(packed, capacity) -> list[int]:
    """Assert that every sequence is contiguous and within capacity, and return the lengths."""
    lengths = []
    ordered = sorted(packed, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in groupby(ordered, lambda row: row.sequence_id):
        lengths.append(0)
        for piece in pieces:
            assert piece.offset == lengths[-1]
            lengths[-1] += piece.length
    assert max(lengths) <= capacity
    return lengths


def make_pieces_df(spark, sizes):
    rows = [(doc_id, 0, size) for doc_id, size in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id BIGINT, piece INT, length BIGINT")


def test_crossover_and_mutation_preserve_items_and_respect_capacity():
    sizes = np.random.default_rng(0).integers(1, 100, 300)
    island = Island(sizes, 100, [0])
    child = np.arange(len(sizes))
    donor = island.founders(1)[0]
    for _ in range(30):
        child = island.mutate(island.crossover(child, donor))
        loads = np.bincount(child, sizes)
        assert len(child) == len(sizes) and 0 < loads.min() and loads.max() <= 100


def test_crossover_injects_whole_donor_bins():
    island = Island(np.array([34, 33, 33] * 40), 100, [0])
    child = island.crossover(np.arange(120), np.arange(120) // 3)
    assert any(len(set(bins)) == 1 for bins in child.reshape(-1, 3).tolist())


def test_elites_migrate_in_ring_topology(spark):
    rows = [(0, island, [5], [[island], [9]]) for island in range(3)]
    schema = "pool BIGINT, island INT, sizes ARRAY<INT>, population ARRAY<ARRAY<INT>>"
    actual = (
        packing.migrate(spark.createDataFrame(rows, schema), 3)
        .orderBy("island")
        .collect()
    )
    assert [row.population for row in actual] == [
        [[0], [9], [2]],
        [[1], [9], [0]],
        [[2], [9], [1]],
    ]


def test_evolution_beats_best_fit_decreasing(spark):
    assert Island(np.array(HARD_SIZES), 100, [0]).founders(1)[0].max() + 1 == 11
    pieces = make_pieces_df(spark, HARD_SIZES).selectExpr(
        "*", "'theirs' AS number", "'theirs' AS offset"
    )
    packed = packing.pack_pieces(
        pieces, 100, packing.EvolutionConfig(births_per_epoch=60)
    ).collect()
    assert check_sequence_lengths(packed, 100) == [100] * 9
    assert {row.number for row in packed} == {"theirs"}


def test_edge_cases_are_split_and_packed_losslessly_across_pools(spark):
    rows = make_edge_case_rows()
    pieces = packing.tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)), VOCABULARY, 2, 128
    )
    packed = packing.pack_pieces(
        pieces, 128, packing.EvolutionConfig(pieces_per_pool=6)
    ).cache()
    actual = packed.collect()
    assert to_multiset([(*row[:4], bytes(row.ids)) for row in actual]) == to_multiset(
        [*expected_pieces(rows, 128)]
    )

    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        check_sequence_lengths(actual, 128)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(documents(spark, []), VOCABULARY, 2, 8), 8
        ).count()
        == 0
    )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(make_pieces_df(spark, [0, 5, 9, None]), 8)


def test_sample_data(spark, small_dir):
    rows = read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    packed = queries.packed_pieces(spark, small_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 1024)
    ]
    assert to_multiset([row[:5] for row in packed]) == to_multiset(expected)
    lengths = check_sequence_lengths(packed, 1024)
    assert len(lengths) <= 1.02 * math.ceil(sum(lengths) / 1024)
