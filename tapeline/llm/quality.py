"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). A quarter of the labelled documents is used
to fit increasingly strict candidate cutoff sets, called *steps*. The rest are the holdout: in each
stratum, an exact binomial upper bound on a step's false rejection rate must stay within the allowed
risk. Steps are checked with fixed-sequence testing, and the significance level is split across
strata (Bonferroni correction). The guarantee therefore holds simultaneously for all strata and all
passing steps, so each stratum can select the passing step with the fewest misclassifications.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.corpus import (
    get_consistent_labels,
    assign_fold,
    null_safe_join,
    sanitize_text,
)
from tapeline.llm.staging import stage
from tapeline.llm.text_signals import signals
from tapeline.llm.workers import Columns, map_slices
from tapeline.operators.joins import broadcast_if_small

# Each rule is a ratio from 0 to 1, as (numerator, denominator). High ratios suggest low quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Ratios and cutoffs are integers scaled by this factor; no ratio exceeds the maximum cutoff.
_RATIO_SCALE = 1000
# Per step, how many bad documents a rule must reject to offset one falsely rejected good one.
_FALSE_REJECTION_COSTS = (1000, 100, 30, 10, 3)
_FOLDS = 4
_STEP_SELECTION_SCHEMA = "stratum STRING, n_good BIGINT, step INT, risk_bound DOUBLE"

Cutoffs = Mapping[str, int]


@dataclass(frozen=True)
class RiskConfig:
    """The maximum ``false_rejection`` rate in any stratum, guaranteed at the given ``confidence``.

    The rate is measured over good documents that pass the fixed base rules. The labelled
    documents must be a random sample of their stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95


@dataclass(frozen=True)
class Calibration:
    """Candidate cutoffs, plus the holdout ``n_good``, ``step`` and ``risk_bound`` per ``stratum``.

    ``step`` is a one-based index into ``ladder``. Step 0 rejects nothing and is the fallback for
    strata whose labels provide insufficient evidence.
    """

    ladder: Sequence[Cutoffs]
    strata: DataFrame


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Calibrate on all ``labels`` (``doc_id``, ``quality`` of 0 or 1) and evaluate every row.

    Returns the columns of ``compute_signals`` plus ``failed_rules`` and ``kept``. A null or empty
    text has no words and fails the base rules. Null is treated as a separate stratum. Labels that
    are null, lack an id or conflict are ignored; without labels only the base rules apply. There is
    one output row per input row, regardless of id or length. A ratio equal to its cutoff passes.
    Other columns are ignored, and empty input yields empty output.
    """
    signals_df = stage(compute_signals(documents, stratum_column))
    return apply_cutoffs(signals_df, calibrate(signals_df, labels, risk))


def compute_signals(documents: DataFrame, stratum_column: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the text quality signals and ``base_failed`` for each row."""
    signals_df = documents.select(
        F.col("doc_id").cast("long"),
        F.col(stratum_column).cast("string").alias("stratum"),
        signals(documents.sparkSession, sanitize_text()).alias("signals"),
    ).select("doc_id", "stratum", "signals.*")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return signals_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    signals_df: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> Calibration:
    """Fit candidate cutoffs and select a step per stratum. The driver collects only counts."""
    labelled = stage(
        signals_df.filter("NOT base_failed")
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .distinct()
    )
    is_train = assign_fold("doc_id", _FOLDS) == 0
    candidate_cutoffs = _propose_cutoffs(labelled.filter(is_train))

    is_good = F.col("label") == 1
    rejections = [F.size(_failed_rules(cutoffs)) > 0 for cutoffs in candidate_cutoffs]
    holdout_counts = stage(
        labelled.filter(~is_train)
        .groupBy("stratum")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.array(
                *(F.count_if(is_rejected & is_good) for is_rejected in rejections)
            ).alias("lost"),
            F.array(
                *(F.count_if(is_rejected & ~is_good) for is_rejected in rejections)
            ).alias("caught"),
        )
    )
    alpha = (1 - risk.confidence) / max(holdout_counts.count(), 1)
    choose_steps = partial(_choose_steps, allowed=risk.false_rejection, error=alpha)
    return Calibration(
        candidate_cutoffs,
        stage(map_slices(holdout_counts, choose_steps, _STEP_SELECTION_SCHEMA)),
    )


def apply_cutoffs(signals_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Add the ``failed_rules`` and ``kept`` columns using each stratum's cutoffs."""
    steps = broadcast_if_small(calibration.strata.select("stratum", "step"))
    failures_by_step = F.array(
        F.array().cast("array<string>"), *map(_failed_rules, calibration.ladder)
    )
    return (
        null_safe_join(signals_df, steps, ["stratum"], "left")
        .select(
            *signals_df.columns,
            F.get(failures_by_step, F.zeroifnull("step")).alias("failed_rules"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def clopper_pearson_upper_bound(failures: int, trials: int, error: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate where ``P(X <= failures)`` is ``error``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (
            (rate, high)
            if np.logaddexp.reduce(log_pmf) > math.log(error)
            else (low, rate)
        )
    return high


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.expr(f"{_RATIO_SCALE} * ({numerator}) div greatest({denominator}, 1)")


def _failed_rules(cutoffs: Cutoffs) -> Column:
    return F.array_compact(
        F.array(*(F.when(_rule_ratio(rule) > cutoffs[rule], rule) for rule in RULES))
    )


def _propose_cutoffs(labelled: DataFrame) -> list[Cutoffs]:
    """Fit candidate cutoff sets from a histogram with at most two rows per rule and ratio."""
    ratios = F.posexplode(F.array(*map(_rule_ratio, RULES))).alias("rule", "share")
    histogram = np.zeros((2, len(RULES), _RATIO_SCALE + 1), np.int64)
    counts = labelled.select("label", ratios).groupBy("label", "rule", "share").count()
    for label, rule, ratio, count in counts.collect():
        histogram[label, rule, ratio] = count
    bad_above, good_above = histogram.sum(axis=2, keepdims=True) - histogram.cumsum(
        axis=2
    )
    steps = [
        [_best_cutoff(gains) for gains in bad_above - cost * good_above]
        for cost in _FALSE_REJECTION_COSTS
    ]
    return [dict(zip(RULES, step)) for step in np.minimum.accumulate(steps).tolist()]


def _best_cutoff(gains: np.ndarray) -> int:
    """Return the median of the highest-gain cutoffs, or the maximum cutoff if no gain is positive."""
    best_cutoffs = np.flatnonzero(gains == gains.max())
    return (
        int(best_cutoffs[len(best_cutoffs) // 2]) if gains.max() > 0 else _RATIO_SCALE
    )


def _choose_steps(strata: pa.RecordBatch, allowed: float, error: float) -> Columns:
    def choose_step(
        n_good: int, good_rejected: list[int], bad_rejected: list[int]
    ) -> tuple[int, float]:
        choice, best_gain = (0, 0.0), 0
        for step, (n_good_rejected, n_bad_rejected) in enumerate(
            zip(good_rejected, bad_rejected), start=1
        ):
            risk_bound = clopper_pearson_upper_bound(n_good_rejected, n_good, error)
            if risk_bound > allowed:
                break
            if n_bad_rejected - n_good_rejected > best_gain:
                choice = (step, risk_bound)
                best_gain = n_bad_rejected - n_good_rejected
        return choice

    counts = (strata[name].to_pylist() for name in ("n_good", "lost", "caught"))
    steps, risk_bounds = zip(*map(choose_step, *counts))
    return {
        "stratum": strata["stratum"],
        "n_good": strata["n_good"],
        "step": steps,
        "risk_bound": risk_bounds,
    }
