"""Test substring deduplication by window doubling against a brute-force count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import islice

import pytest

from tapeline.llm import queries, substrings
from tapeline.llm.corpus import read_corpus
from tapeline.operators import joins
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_substring_removal(rows, length):
    tokenized_docs = [
        (doc_id, tuple(WORD_PATTERN.findall(text or ""))) for doc_id, text in rows
    ]
    window_counts = Counter(
        words[i : i + length]
        for _, words in tokenized_docs
        for i in range(len(words) - length + 1)
    )
    for doc_id, words in tokenized_docs:
        starts = [
            i for i in range(len(words)) if window_counts[words[i : i + length]] > 1
        ]
        removed_indices = {i + offset for i in starts for offset in range(length)}
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), " ".join(remaining_words)


def collect_normalized_rows(cleaned_df):
    return to_multiset(
        [
            (*row[:3], " ".join(WORD_PATTERN.findall(row.text)))
            for row in cleaned_df.collect()
        ]
    )


def test_window_lengths_double_and_include_target_length():
    assert [*islice(substrings.iter_window_lengths(35), 5)] == [9, 18, 35, 70, 140]
    assert [*islice(substrings.iter_window_lengths(1), 3)] == [1, 1, 2]
    with pytest.raises(ValueError):
        next(substrings.iter_window_lengths(0))


def test_edge_case_rows(spark):
    shared_words = generate_text(40, 80).split()
    rows = [
        *make_edge_case_rows(),
        (40, " ".join(shared_words)),
        (41, " ".join(["just", *shared_words[:34], "short"])),
        (42, "\n".join(["exactly", *shared_words[40:75], "enough"])),
        (46, f"{generate_text(46, 60)} {generate_text(5, 90)} {generate_text(47, 60)}"),
        (43, " ".join(shared_words[:20])),
        (44, " ".join(shared_words[20:40])),
        (None, f"{generate_text(45, 36)} and again {generate_text(45, 36)}"),
    ]
    cleaned_df = substrings.remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), 35
    )
    assert collect_normalized_rows(cleaned_df) == to_multiset(
        [*reference_substring_removal(rows, 35)]
    )


def test_matches_reference_when_all_short_windows_repeat(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 150)))) for n in range(40)]
    cleaned_df = substrings.remove_repeated_passages(documents(spark, rows), 15)
    expected = [*reference_substring_removal(rows, 15)]
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert collect_normalized_rows(cleaned_df) == to_multiset(expected)


def test_preserves_remaining_whitespace_and_reports_longest_window(spark):
    rows = [
        (1, " é\n\na b c d e\tkept  too\n"),
        (2, "a b c d e"),
        (3, "x a b\n"),
        (4, "a z"),
    ]
    cleaned_rows = (
        substrings.remove_repeated_passages(documents(spark, rows), 2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned_rows] == [" é\n\nkept  too\n", "", "x ", "a z"]
    assert [[*map(tuple, row.word_spans)] for row in cleaned_rows] == [
        [(1, 6)],
        [(0, 5)],
        [(1, 3)],
        [],
    ]
    assert [row.longest_window for row in cleaned_rows] == [4, 4, 2, 0]


def test_removes_passage_shared_with_duplicate_documents_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "x c d e y f g z")]
    cleaned_rows = (
        substrings.remove_repeated_passages(documents(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned_rows] == ["", "", "x y f g z"]
    assert [row.longest_window for row in cleaned_rows] == [6, 6, 3]


def test_empty_input(spark):
    assert substrings.remove_repeated_passages(documents(spark, []), 35).count() == 0


def test_sample_data(spark, small_dir):
    rows = read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_substring_removal(rows, 35)
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )
