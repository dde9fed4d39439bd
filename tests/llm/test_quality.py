"""Test quality signals against reference counts, and the risk bound of the calibrated cutoffs."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest

from tapeline.llm import quality, queries
from tapeline.llm.corpus import SCHEMAS, read_corpus
from tapeline.llm.text_signals import SIGNALS
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("doc_id", *SIGNALS[:5], "base_failed")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [*zip(words, words[1:], words[2:])]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_labelled_metrics_df(spark, groups):
    """Build metrics and labels from (stratum, label, symbols per 1,000 chars, count, held out)."""
    ids_by_split = {
        False: (n for n in range(10**6) if zlib.crc32(str(n).encode()) % 4 == 0),
        True: (n for n in range(10**6) if zlib.crc32(str(n).encode()) % 4 != 0),
    }
    rows = [
        (
            next(ids_by_split[held_out]),
            stratum,
            200,
            1000,
            symbols,
            0,
            0,
            5,
            0,
            0,
            False,
            label,
        )
        for stratum, label, symbols, count, held_out in groups
        for _ in range(count)
    ]
    signals_ddl = ", ".join(f"{name} BIGINT" for name in SIGNALS)
    df = spark.createDataFrame(
        rows,
        f"doc_id BIGINT, stratum STRING, {signals_ddl}, base_failed BOOLEAN, quality INT",
    )
    return df.drop("quality"), df.select("doc_id", "quality")


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 40), (25, 1000)])
def test_binomial_tail_at_upper_bound_equals_error_probability(failures, trials):
    rate = quality.clopper_pearson_upper_bound(failures, trials, 0.0125)
    tail = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(failures + 1)
    )
    assert tail == pytest.approx(0.0125)
    assert (
        quality.clopper_pearson_upper_bound(trials, trials, 0.05)
        == quality.clopper_pearson_upper_bound(0, 0, 0.05)
        == 1
    )


def test_cutoffs_apply_only_to_strata_validated_on_their_holdout(spark):
    # At 5% with a Bonferroni correction for four strata, a holdout with no false rejections needs
    # 86 good documents; without the correction, 59 would be enough.
    metrics, labels = make_labelled_metrics_df(
        spark,
        [
            ("proven", 1, 10, 50, False),
            ("proven", 0, 300, 20, False),
            ("proven", 1, 10, 86, True),
            ("thin", 1, 10, 85, True),
            ("code", 1, 10, 400, True),
            ("code", 1, 300, 19, True),
            (None, 1, 10, 200, True),
            *(
                (stratum, 0, 300, 30, True)
                for stratum in ("proven", "thin", "code", None)
            ),
            ("unlabelled", None, 300, 5, True),
        ],
    )
    calibration = quality.calibrate(metrics, labels)
    assert calibration.ladder[0]["symbols"] == 155
    by_stratum = {row.stratum: row for row in calibration.strata.collect()}
    assert {name: row.step for name, row in by_stratum.items()} == {
        "proven": 1,
        "thin": 0,
        "code": 0,
        None: 1,
    }
    assert by_stratum["proven"].risk_bound == pytest.approx(1 - 0.0125 ** (1 / 86))
    rejected = quality.apply_cutoffs(metrics, calibration).filter("NOT kept")
    assert to_multiset(rejected, "stratum", "n_symbols") == {
        ("proven", 300): 50,
        (None, 300): 30,
    }


def test_edge_case_rows_and_labels(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "a # b\n \n \na # b\na # b\r\n<é>\n<é>"),
        (31, "x y z"),
        (32, "x y z"),
    ]
    labels = [
        (5, 1, 0),
        (5, 1, 0),
        (6, 0, 0),
        (6, 1, 0),
        (7, None, None),
        (None, 0, 0),
        (99, 1, 1),
    ]
    result_df = quality.evaluate_quality(
        with_conflicting_columns(documents(spark, rows)),
        spark.createDataFrame(labels, SCHEMAS["labels"]),
    )
    expected = [reference_counts(*row) for row in rows]
    assert to_multiset(result_df, *COUNT_COLUMNS, "kept") == to_multiset(
        [(*row, not row[-1]) for row in expected]
    )


def test_empty_tables(spark):
    labels = spark.createDataFrame([], SCHEMAS["labels"])
    assert quality.evaluate_quality(documents(spark, []), labels).count() == 0


def test_sample_data(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir, "documents")
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(result_df, *COUNT_COLUMNS) == to_multiset(
        [reference_counts(row.doc_id, row.text) for row in docs_df.collect()]
    )

    labelled_df = result_df.join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).join(docs_df, "doc_id")
    confusion_matrix = to_multiset(
        labelled_df.filter("lang = 'en' AND NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
