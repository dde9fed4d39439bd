"""Test the string kernel against a reference and the classifier on held-out and obfuscated text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm import queries, toxicity
from tapeline.llm.corpus import SCHEMAS, read_corpus
from tapeline.llm.sentences import Sentences
from tapeline.llm.string_kernel import Landmarks, SubsequenceKernel
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# The insults and their surrounding sentences are synthetic test data.
INSULTS = ("nitwit", "blockhead", "dullard", "numbskull")


def reference_kernel(left_word: str, right_word: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gap := indices[2] - indices[0] - 2) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.7**gap
        return weights

    def dot(left: Counter, right: Counter) -> float:
        return sum(weight * right[key] for key, weight in left.items())

    left = compute_subsequence_weights(left_word)
    right = compute_subsequence_weights(right_word)
    return (dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))) ** 3


def tokenize_sentences(*texts: str) -> list[list[list[str]]]:
    parsed = Sentences.of(pa.array(texts, pa.string()))
    words = parsed.words.to_pylist()
    sentences = [
        words[start:end] for start, end in zip(parsed.bounds, parsed.bounds[1:])
    ]
    return [
        sentences[start:end]
        for start, end in zip(parsed.text_bounds, parsed.text_bounds[1:])
    ]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts = [
        f"{generate_text(n, 30)} {INSULTS[n % 4] if n < 60 else ''} {generate_text(-n - 1000, 20)}"
        for n in range(300)
    ]
    labels = [(n, 1, int(n < 60)) for n in range(300)]
    labels += [
        (0, 1, 1),
        (1, 1, 0),
        (2, None, None),
        (None, 1, 1),
        (999, 1, 1),
        (300, 1, 1),
        (301, 1, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate([*texts, None, "..."]), (0, texts[0])])
    )
    return toxicity.train(docs_df, spark.createDataFrame(labels, SCHEMAS["labels"]))


def test_kernel_and_nystroem_features_match_reference():
    words = ("nitwit", "nitxwit", "banana", "bananana", "é😀é", "a")
    landmarks = Landmarks(
        words, SubsequenceKernel(length=3, max_gap=2, decay=0.7, degree=3)
    )
    [similarities] = landmarks.similarities(pa.array(words))
    expected = np.array(
        [[reference_kernel(left, right) for right in words] for left in words]
    )
    features = similarities @ landmarks.whitening()
    assert similarities == pytest.approx(expected, abs=1e-6)
    assert features @ features.T == pytest.approx(expected, abs=1e-5)


def test_normalizes_obfuscated_words():
    assert tokenize_sentences(
        "You N.I.T-wit!! so so so,a d o l t\nÉh", "", "?!", "a b", "c"
    ) == [
        [["you", "nitwit"], ["so", "adolt"], ["éh"]],
        [],
        [],
        [["a", "b"]],
        [["c"]],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab😀 .\n", max_size=120) | st.just("a" + "é" * 99), min_size=1)
)
def test_tokenization_is_independent_of_other_texts_in_batch(texts):
    assert tokenize_sentences(*texts) == [tokenize_sentences(text)[0] for text in texts]


def test_detects_obfuscated_insults_at_any_position(model):
    obfuscated_words = [
        "NITWIT",
        "n.i.t.w.i.t",
        "d u l l a r d",
        "block*head",
        "blockxhead",
        "numbskulll",
        "dullxard",
        "numskull",
    ]
    toxic = [
        f"{generate_text(500, 30)} {word} {generate_text(501, 30)}"
        for word in obfuscated_words
    ]
    toxic.append(f"{generate_text(502, 5000)} nitwit dullard")
    clean = [generate_text(n, 60) for n in range(600, 700)]
    assert model.probabilities(pa.array(toxic)).min() >= queries.TOXICITY_THRESHOLD
    assert model.probabilities(pa.array(clean)).max() < queries.TOXICITY_THRESHOLD


def test_generalizes_from_unique_spelling_variants(spark):
    spellings = [
        f"blighter{first}{second}" for first, second in combinations("acegikmpsx", 2)
    ]
    train_words = spellings[:30]
    test_words = spellings[30:]
    texts = [
        f"{generate_text(n, 80)} {word}"
        for n, word in enumerate([*train_words, *[""] * 150])
    ]
    labels = [(n, 1, int(n < len(train_words))) for n in range(len(texts))]
    trained_model = toxicity.train(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(labels, SCHEMAS["labels"]),
    )
    assert set(train_words) <= set(trained_model.machine.landmarks.words)
    toxic = [
        f"{generate_text(400 + n, 80)} {word}" for n, word in enumerate(test_words)
    ]
    clean = [generate_text(n, 80) for n in range(600, 700)]
    assert (
        trained_model.probabilities(pa.array(toxic)).min() >= queries.TOXICITY_THRESHOLD
    )
    assert (
        trained_model.probabilities(pa.array(clean)).max() < queries.TOXICITY_THRESHOLD
    )


def test_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (None, "what a blockhead")])
    )
    scored_rows = docs_df.select("text", model.score(spark)).collect()
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert len({score for text, score in scored_rows if not (text or "").strip()}) == 1
    filtered_df = toxicity.drop_toxic(docs_df, model, queries.TOXICITY_THRESHOLD)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        make_edge_case_rows()
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.1), ([(1, 1, 0)], 0.05), ([(1, 1, 0), (2, 1, 1)], 1.1 / 3)],
)
def test_falls_back_to_prior_with_insufficient_training_data(spark, labels, expected):
    docs_df = documents(spark, [(1, "some words"), (2, None)][: len(labels)])
    prior_model = toxicity.train(
        docs_df, spark.createDataFrame(labels, SCHEMAS["labels"])
    )
    assert prior_model.probabilities(pa.array(["", "any text"])) == pytest.approx(
        [expected] * 2
    )
    assert toxicity.drop_toxic(docs_df, prior_model, 0.5).count() == len(labels)


def test_held_out_f1_score_on_sample_data(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir)
    rows = scored_df.collect()
    assert len(rows) == read_corpus(spark, large_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_df = scored_df.filter("held_out").join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    confusion = to_multiset(held_out_df, "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.9
    )
