"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of their word kernels, approximated with the Nystroem method.
The landmarks are the words most typical of toxic texts and the benign words most similar to them.
An insult obfuscated by inserting or deleting characters keeps most of its subsequences, and
therefore most of its weight.

The SVM is trained on sentences with multiple-instance learning (mi-SVM; Andrews et al., 2002).
Every sentence of a clean text is clean; a toxic text has at least one toxic sentence, and training
infers which. Platt scaling then converts a text's sentence margins into a label probability.

Margins are additive over words, so scoring compares each distinct word with the landmarks only
once. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import linear_models, ragged
from tapeline.llm.corpus import get_consistent_labels, select_texts, sanitize_text
from tapeline.llm.landmark_choice import choose_landmarks
from tapeline.llm.sentences import Sentences
from tapeline.llm.staging import stage
from tapeline.llm.string_kernel import Landmarks, SubsequenceKernel
from tapeline.llm.workers import (
    Columns,
    WordCache,
    make_column_udf,
    map_slices,
    resident,
)
from tapeline.session import get_parallelism
from tapeline.workspace import scratch_scope

_NUM_CALIBRATION_FEATURES = 3
# A word's contribution to the soft count of toxic words ramps from 0 to 1 over this weight range,
# given as fractions of the margin.
_CANDIDATE_WEIGHTS = (0.2, 0.7)
_SMOOTHING_WORDS = 50
_RELABEL_ITERATIONS = 3
_TRAINING_SLICE_BYTES = 256 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Training samples up to ``rows_per_label`` texts per label by id hash and keeps the top
    ``sentences_per_row`` candidate sentences of each. This bounds the data collected to the driver
    regardless of corpus size. ``landmarks`` caps the number of landmarks, half of which are toxic
    words. ``cost`` is the SVM's C parameter, which trades training error against margin width.
    """

    rows_per_label: int = 3000
    sentences_per_row: int = 3
    landmarks: int = 320
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class SentenceSVM:
    """A sentence-level SVM with one weight per landmark."""

    landmarks: Landmarks
    weights: tuple[float, ...]
    intercept: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute calibration features per text: max margin, soft toxic word count and density."""
        sentences = Sentences.of(texts)
        weights = resident(_make_word_weight_cache, self)(sentences.words).to_numpy()
        margins = sentences.sums(weights) + self.intercept
        max_margins = np.full(len(texts), -1.0)
        np.maximum.at(
            max_margins, ragged.parent_indices(sentences.text_bounds), margins
        )
        candidates = np.flatnonzero(weights > _CANDIDATE_WEIGHTS[0])
        scores = np.interp(weights[candidates], _CANDIDATE_WEIGHTS, (0, 1))
        soft_counts = np.bincount(
            ragged.parent_index_at(sentences.word_bounds, candidates),
            scores,
            len(texts),
        )
        density_pct = (
            100 * soft_counts / (np.diff(sentences.word_bounds) + _SMOOTHING_WORDS)
        )
        return np.column_stack(
            [np.minimum(max_margins, 1), np.log1p(soft_counts), np.log1p(density_pct)]
        )


def _make_word_weight_cache(machine: SentenceSVM) -> WordCache:
    weights = np.array(machine.weights, np.float32)
    return WordCache(
        lambda words: pa.array(machine.landmarks.weighted_sums(words, weights))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM (``machine``) and its Platt scaling coefficients (``curve``, intercept last)."""

    machine: SentenceSVM
    curve: tuple[float, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is labelled toxic."""
        return linear_models.sigmoid(
            self.machine.evidence(texts) @ self.curve[:-1] + self.curve[-1]
        )

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the toxicity probability of each row's full ``text``.

        Null, empty and wordless texts score like a text with no candidate toxic words. Identical
        texts get the same score regardless of their ids or other columns.
        """
        return make_column_udf(spark, self.probabilities, "DOUBLE")(sanitize_text())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving all columns unchanged."""
    return documents.filter(model.score(documents.sparkSession) < threshold)


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to documents or single sentences, using the ``toxic`` column of ``labels``.

    Labels that are null, conflicting, or missing an id or a matching document are ignored.
    Duplicate ids resolve to the lexicographically smallest text, and identical texts are
    deduplicated. If no word is discriminative (e.g. empty input or a single class), the model
    predicts the smoothed toxic class prior, or 0.1 with no labels. Other columns are ignored.
    """
    with scratch_scope():
        texts = select_texts(documents)
        valid_labels = stage(
            get_consistent_labels(labels, "toxic").join(
                texts.select("doc_id").distinct(), "doc_id"
            )
        )
        label_counts = _count_labels(valid_labels)
        sample = _sample_by_label(texts, valid_labels, config.rows_per_label)
        sample_counts = _count_labels(sample)
        toxic_fraction = float(sample_counts[1] / max(sample_counts.sum(), 1))
        landmarks, toxicity_weights = choose_landmarks(
            sample, toxic_fraction, config.landmarks, config.kernel
        )
        if not landmarks.words:
            prior_logit = float(
                np.log((label_counts[1] + 0.1) / (label_counts[0] + 0.9))
            )
            return ToxicityModel(
                SentenceSVM(landmarks, (), -1.0),
                (0.0,) * _NUM_CALIBRATION_FEATURES + (prior_logit,),
            )
        svm = _fit_svm(sample, landmarks, toxicity_weights, config)
        return ToxicityModel(
            svm, _fit_platt_scaling(sample, svm, label_counts / sample_counts)
        )


def _count_labels(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*(F.count_if(F.col("label") == label) for label in (0, 1))).first()
    )


def _sample_by_label(
    texts: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    clean, toxic = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    return stage(
        texts.join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(get_parallelism(texts.sparkSession), "text")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )


def _select_candidate_sentences(
    batch: pa.RecordBatch, landmarks: Landmarks, suspicion: np.ndarray, count: int
) -> Columns:
    """Return kernel values for each text's top ``count`` sentences by similarity to toxic words."""
    sentences = Sentences.of(batch["text"])
    encoded = sentences.words.dictionary_encode()
    word_scores = landmarks.weighted_sums(encoded.dictionary, suspicion)
    max_scores = np.maximum.reduceat(
        word_scores[encoded.indices.to_numpy()], sentences.bounds[:-1]
    )
    text_indices = ragged.parent_indices(sentences.text_bounds)
    ranks = np.arange(len(text_indices)) - sentences.text_bounds[text_indices]
    selected = np.lexsort([-max_scores, text_indices])[ranks < count]

    lengths = np.diff(sentences.bounds)[selected]
    words = sentences.words.take(
        ragged.concat_ranges(sentences.bounds[selected], lengths)
    )
    sums = np.add.reduceat(landmarks.matrix(words), ragged.bounds_of(lengths)[:-1])
    return {
        "doc_id": batch["doc_id"].take(text_indices[selected]),
        "rank": ranks[ranks < count],
        "label": batch["label"].take(text_indices[selected]),
        "values": ragged.to_lists(
            sums.ravel(), np.arange(len(sums) + 1) * len(suspicion)
        ),
    }


def _fit_svm(
    sample: DataFrame,
    landmarks: Landmarks,
    suspicion: np.ndarray,
    config: TrainingConfig,
) -> SentenceSVM:
    select_candidates = partial(
        _select_candidate_sentences,
        landmarks=landmarks,
        suspicion=suspicion,
        count=config.sentences_per_row,
    )
    schema = "doc_id BIGINT, rank BIGINT, label INT, values ARRAY<FLOAT>"
    table = map_slices(
        sample, select_candidates, schema, _TRAINING_SLICE_BYTES
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("rank", "ascending")])
    whitening = landmarks.whitening().astype(np.float32)
    features = _to_matrix(table["values"], len(landmarks.words)) @ whitening
    in_toxic_text = table["label"].to_numpy() == 1
    is_first = table["rank"].to_numpy() == 0

    is_toxic = in_toxic_text & is_first
    obfuscated = features[:0]
    for _ in range(_RELABEL_ITERATIONS):
        examples = np.concatenate([features, obfuscated])
        targets = np.append(is_toxic, np.ones(len(obfuscated), bool))
        # The remaining sentences of toxic texts are unlabelled, so give them zero weight.
        costs = config.cost * np.append(
            is_toxic | ~in_toxic_text, np.ones(len(obfuscated))
        )
        *coefs, intercept = linear_models.fit(
            examples, targets, costs, linear_models.squared_hinge
        )
        margins = features @ np.float32(coefs) + intercept
        weights = whitening @ coefs
        max_margins = np.maximum.reduceat(margins, np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ]
        is_toxic = in_toxic_text & ((margins > 0) | (margins == max_margins))
        obfuscated = (
            landmarks.matrix(
                _generate_obfuscated_examples(landmarks, weights, intercept)
            )
            @ whitening
        )
    return SentenceSVM(landmarks, tuple(weights.tolist()), float(intercept))


def _generate_obfuscated_examples(
    landmarks: Landmarks, weights: np.ndarray, intercept: float
) -> pa.Array:
    """Augment the toxic class by inserting an underscore into landmarks with a positive margin."""
    margins = landmarks.weighted_sums(pa.array(landmarks.words), weights) + intercept
    toxic_words = (word for word, margin in zip(landmarks.words, margins) if margin > 0)
    variants = [
        f"{word[:i]}_{word[i:]}" for word in toxic_words for i in range(1, len(word))
    ]
    return pa.array(variants, pa.string())


def _fit_platt_scaling(
    sample: DataFrame, machine: SentenceSVM, class_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit Platt scaling, weighting each text by the inverse sampling rate of its class."""
    features_udf = make_column_udf(
        sample.sparkSession,
        lambda texts: list(machine.evidence(texts)),
        "ARRAY<DOUBLE>",
    )
    table = (
        sample.select("doc_id", "label", features_udf("text").alias("evidence"))
        .toArrow()
        .sort_by("doc_id")
    )
    labels = table["label"].to_numpy()
    costs = class_weights[labels] / class_weights[labels].mean()
    features = _to_matrix(table["evidence"], _NUM_CALIBRATION_FEATURES)
    return tuple(
        linear_models.fit(features, labels == 1, costs, linear_models.logistic).tolist()
    )


def _to_matrix(list_column: pa.ChunkedArray, n_cols: int) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy().reshape(-1, n_cols)
