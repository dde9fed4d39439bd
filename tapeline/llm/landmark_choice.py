"""Select the words used as Nystroem landmarks by the toxicity model.

Random sampling would miss almost all of the few informative words. Instead, half the landmarks are
words indicative of toxic texts, and half are hard negatives: the benign words most easily confused
with them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm import ragged
from tapeline.llm.sentences import Sentences
from tapeline.llm.staging import stage
from tapeline.llm.string_kernel import Landmarks, SubsequenceKernel
from tapeline.llm.workers import make_column_udf

_SMOOTHING_TEXTS = 8
# Minimum support for a toxic landmark, summed over toxic texts that each contribute at most 1.
_MIN_SUPPORT = 0.6
_BENIGN_RATIO_THRESHOLD = 2
_STEM_LENGTHS = (5, 7)


def choose_landmarks(
    sample: DataFrame, toxic_rate: float, max_landmarks: int, kernel: SubsequenceKernel
) -> tuple[Landmarks, np.ndarray]:
    """Return up to ``max_landmarks`` landmarks and their log toxicity ratios (0 if benign).

    ``sample`` has columns ``doc_id``, ``text`` and ``label``, and ``toxic_rate`` is the fraction of
    its rows labeled 1. Returns no landmarks if either class is missing.
    """
    if not 0 < toxic_rate < 1:
        return Landmarks((), kernel), np.zeros(0)

    words = make_column_udf(sample.sparkSession, _tokenize_words, "ARRAY<STRING>")(
        "text"
    )
    texts = stage(
        sample.select("doc_id", "label", F.array_distinct(words).alias("words"))
    )
    word_stats = stage(_toxicity_ratios(texts, F.col("words"), toxic_rate))
    candidates = _with_strength(word_stats.filter("ratio > 1"), texts, toxic_rate)
    toxic_words = _select_toxic_words(
        texts.filter("label = 1"), candidates, max_landmarks // 2
    )
    log_ratios = np.log([*toxic_words.values()])
    negatives = _select_hard_negatives(
        word_stats, Landmarks(tuple(toxic_words), kernel), log_ratios
    )
    return Landmarks((*toxic_words, *negatives), kernel), np.append(
        log_ratios, np.zeros(len(negatives))
    )


def _tokenize_words(texts: pa.Array) -> pa.Array:
    sentences = Sentences.of(texts)
    return ragged.to_lists(sentences.words, sentences.word_bounds)


def _stems(word: Column) -> Column:
    return F.array(*(F.substring(word, 1, length) for length in _STEM_LENGTHS))


def _toxicity_ratios(
    texts: DataFrame, distinct_words: Column, toxic_rate: float
) -> DataFrame:
    """Compute the ``clean`` text count and smoothed toxic-to-clean ``ratio`` of each ``word``."""
    clean_count = F.sum(1 - F.col("label"))
    toxic_freq = F.sum("label") / toxic_rate + _SMOOTHING_TEXTS
    clean_freq = clean_count / (1 - toxic_rate) + _SMOOTHING_TEXTS
    return (
        texts.select("label", F.explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(clean_count.alias("clean"), (toxic_freq / clean_freq).alias("ratio"))
    )


def _with_strength(words: DataFrame, texts: DataFrame, toxic_rate: float) -> DataFrame:
    """Add ``strength``: the highest ratio among a word and its stems, minus 1.

    An insult may have many suffix variants that are each rare, while their shared stem is frequent.
    """
    all_stems = F.array_distinct(F.flatten(F.transform("words", _stems)))
    stem_ratios = _toxicity_ratios(texts, all_stems, toxic_rate).selectExpr(
        "word AS stem", "ratio AS shared"
    )
    return (
        words.withColumn("stem", F.explode(_stems(F.col("word"))))
        .join(stem_ratios, "stem")
        .groupBy("word", "ratio")
        .agg(F.max(F.greatest("ratio", "shared") - 1).alias("strength"))
    )


def _select_toxic_words(
    toxic_texts: DataFrame, candidates: DataFrame, limit: int
) -> dict[str, float]:
    """Return up to ``limit`` well-supported candidates with their ratios, highest ratio first.

    Many rare words correlate with toxicity by chance and only co-occur with stronger words. To
    filter them out, each text supports a word by its strength relative to the text's strongest.
    """
    relative_strength = F.col("strength") / F.max("strength").over(
        Window.partitionBy("doc_id")
    )
    supported = (
        toxic_texts.select("doc_id", F.explode("words").alias("word"))
        .join(candidates, "word")
        .withColumn("support", relative_strength**2)
        .groupBy("word", "ratio")
        .agg(F.sum("support").alias("support"))
        .filter(F.col("support") >= _MIN_SUPPORT)
    )
    return dict(
        supported.drop("support")
        .orderBy(F.desc("ratio"), "word")
        .limit(limit)
        .collect()
    )


def _select_hard_negatives(
    word_stats: DataFrame, landmarks: Landmarks, log_ratios: np.ndarray
) -> list[str]:
    """Select frequent benign words most similar to the toxic landmarks, up to the same count."""
    similarity = partial(landmarks.weighted_sums, weights=log_ratios)
    score = make_column_udf(word_stats.sparkSession, similarity, "DOUBLE")(
        "word"
    ) * F.sqrt("clean")
    is_benign = (F.col("ratio") < _BENIGN_RATIO_THRESHOLD) & ~F.col("word").isin(
        [*landmarks.words]
    )
    hard_negatives = (
        word_stats.filter(is_benign)
        .select("word", score.alias("confusion"))
        .orderBy(F.desc("confusion"), "word")
        .limit(len(landmarks.words))
    )
    return [row.word for row in hard_negatives.collect()]
