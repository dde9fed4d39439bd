"""Test the FM-index and contamination detection against a brute-force reference search."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm import decontamination, queries
from tapeline.llm.corpus import SCHEMAS, read_corpus
from tapeline.llm.fm_index import FMIndex, suffix_array
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.integers(1, 3), max_size=200)

BENCHMARK_ITEMS = [
    (1, generate_text(100, 30)),
    (10, generate_text(100, 30)),
    (2, "two; words"),
    (2, "two; words"),
    (3, "again " * 20),
    (4, "... !"),
    (5, None),
    (None, "naïve 😀"),
    (6, "école"),
    (7, "one two"),
]


def words(text) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_search(rows, items):
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        tokens = words(text)
        matched = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    matched.update(range(start, start + length))
                    item_ids |= ngram_index[tokens[start : start + length]]
        sorted_ids = tuple(sorted(map(str, item_ids - {None})))
        yield doc_id, len(tokens), len(matched), sorted_ids, bool(matched) and 20 * len(
            matched
        ) >= len(tokens)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, SCHEMAS["benchmark"])


@settings(deadline=None, database=None)
@given(SYMBOLS, st.sampled_from([1, 2**58]))
def test_suffix_array_is_sorted(symbols, scale):
    text = [*symbols, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text) * scale).tolist() == expected


@settings(deadline=None, database=None)
@given(SYMBOLS, st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 9))
def test_fm_index_locates_every_occurrence(text, pattern, sample_every):
    index = FMIndex(np.array(text, int), sample_every)
    encoded = np.array([symbol if symbol in text else -1 for symbol in pattern])
    [first], [count] = index.search(encoded, np.array([0]), np.array([len(pattern)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 250])
def test_edge_cases_match_reference_for_single_and_multiple_blocks(spark, block_bytes):
    passage = words(BENCHMARK_ITEMS[0][1])
    rows = [
        *make_edge_case_rows(),
        (20, " -- ".join(passage[3:16]).encode().upper().decode() + " w" * 247),
        (21, " ".join(passage[3:16]) + " w" * 248),
        (22, " ".join(passage[:12])),
        (23, " ".join(passage[12:24])),
        (24, f"two words {BENCHMARK_ITEMS[0][1]} two words"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    policy = decontamination.ContaminationPolicy(block_bytes=block_bytes)
    actual = decontamination.find_contamination(
        docs_df, make_benchmark_df(spark), policy
    ).collect()
    expected = [*reference_search(rows, BENCHMARK_ITEMS)]
    assert to_multiset(
        [(*row[:3], tuple(row.item_ids), row.contaminated) for row in actual]
    ) == to_multiset(expected)
    assert {row.doc_id for row in actual if row.contaminated} == {3, 4, 9, 20, 24}

    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark), policy
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id") == to_multiset(
        [row[:1] for row in expected if not row[-1]]
    )


def test_spans_are_merged_and_removed_by_code_point_offsets(spark):
    docs_df = documents(
        spark, [(1, "é😀 One, two WORDS! ü (two words)"), (2, None), (3, "clean")]
    )
    [actual] = (
        decontamination.find_contamination(docs_df, make_benchmark_df(spark))
        .filter("doc_id = 1")
        .collect()
    )
    assert list(map(tuple, actual.spans)) == [(3, 17), (22, 31)]
    clean_df = decontamination.remove_contaminated_spans(
        docs_df, make_benchmark_df(spark)
    )
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(
        [(1, "é😀 ! ü ()"), (2, None), (3, "clean")]
    )


def test_empty_tables(spark):
    assert (
        decontamination.find_contamination(
            documents(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    result_df = decontamination.find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert list(map(tuple, result_df.collect())) == [(1, 2, 0, [], [], False)]


def test_sample_data(spark, sample_dir):
    rows = (
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    items = read_corpus(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in reference_search(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir)
    ) == to_multiset(expected)
