"""Test the secret scanner against a Python regex reference, and incremental scans via the ledger."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

import pytest

from tapeline.llm import queries, secret_scan
from tapeline.llm.corpus import read_corpus
from tapeline.llm.secret_scan import BASE_RULES, ScanLedger
from tapeline.operators import joins
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "EXAMPLE00000"
LEAKS = [
    (
        20,
        f"😀 é token = \"{HEX}\" and PassWord:'hunter2hunter2' {ACCESS_KEY} {ACCESS_KEY[:-1]}",
    ),
    (
        21,
        f"token: secret: longenough1 apikey={ACCESS_KEY}9 api_key=short {HEX[:-1]} {HEX.upper()}",
    ),
    (22, "passwd=abcdefgh " * 3000),
    (22, f"{HEX}"),
    (None, "ſecret=abcdefgh toKen=abcdefgh secret=token=abcdefgh"),
]

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def reference_scan(text, whole_match=False):
    findings = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(findings, key=lambda secret: secret[1]))


def collect_findings(findings_df):
    return to_multiset(
        [(*row[:-1], tuple(map(tuple, row.secrets))) for row in findings_df.collect()]
    )


@pytest.fixture
def ledger(spark, tmp_path) -> ScanLedger:
    return ScanLedger(spark, str(tmp_path / "ledger"))


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_edge_case_rows(spark, ledger, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [*make_edge_case_rows(), *LEAKS, *LEAKS[:2]]
    findings_df = ledger.find_secrets(with_conflicting_columns(documents(spark, rows)))
    assert collect_findings(findings_df) == to_multiset(
        [(doc_id, reference_scan(text)) for doc_id, text in rows]
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def make_history_df(*rows):
        return spark.createDataFrame(rows, "path STRING, revision INT, text STRING")

    ledger = replace(ledger, rules=BASE_RULES)
    initial_rows = [
        ("a.env", 1, "token=abcdefghij"),
        ("a.env", 2, "removed"),
        ("b.env", 1, "token=abcdefghij"),
    ]
    assert ledger.scan(make_history_df(*initial_rows)) == 2 * 3
    assert ledger.scan(make_history_df(*initial_rows)) == 0
    updated_df = make_history_df(
        *initial_rows, ("moved.env", 3, "token=abcdefghij"), ("c.txt", 3, HEX)
    )
    assert ledger.scan(updated_df) == 1 * 3

    leak = (("assign", 6, 16),)
    expected = [
        ("a.env", 1, leak),
        ("a.env", 2, ()),
        ("b.env", 1, leak),
        ("moved.env", 3, leak),
    ]
    findings_df = ledger.find_secrets(updated_df, ["path", "revision"])
    assert collect_findings(findings_df) == to_multiset(
        [*expected, ("c.txt", 3, (("hex", 0, 32),))]
    )

    stricter_ledger = replace(
        ledger, rules=(replace(BASE_RULES[0], min_length=11), *BASE_RULES[1:])
    )
    assert stricter_ledger.scan(updated_df) == 3 * 1
    assert to_multiset(
        stricter_ledger.find_secrets(updated_df, ["path"]).filter("size(secrets) > 0"),
        "path",
    ) == {("c.txt",): 1}


def test_redacts_all_secret_kinds_and_preserves_other_text(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f'\ufeff😀 token = "{HEX}" é {ACCESS_KEY}': '\ufeff😀 token = "#" é #',
        f"{private_key}\n\ufeffnext": "#\n\ufeffnext",
        "see db://app:made-up@host:5432/x": "see db://app:#@host:5432/x",
        f"Bearer {'x' * 20} ghp_{'X' * 36} eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}": "Bearer # # #",
        "http://host:80/ has no secret": "http://host:80/ has no secret",
        None: None,
    }
    docs_df = with_conflicting_columns(documents(spark, enumerate(cases)))
    redacted_df = ledger.redact(docs_df, "#", "n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(n, text, text and len(text)) for n, text in enumerate(cases.values())]
    assert to_multiset(redacted_df, "doc_id", "text", "n_chars") == to_multiset(
        expected
    )
    kinds_df = ledger.find_secrets(docs_df).selectExpr("explode(secrets.kind)")
    assert set(to_multiset(kinds_df)) == {(rule.kind,) for rule in secret_scan.RULES}


def test_report_spans_full_assignment_but_redaction_masks_only_value(
    spark, ledger, tmp_path
):
    docs_df = documents(spark, [(1, f'😀 Token = "{HEX}" password=short {ACCESS_KEY}')])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_redacted = to_multiset([('😀 Token = "#" password=short #',)])
    assert to_multiset(ledger.redact(docs_df, "#"), "text") == expected_redacted

    spans = "assign:2:43,hex:11:43,access:60:76"
    report_df = queries.secret_findings(spark, str(tmp_path), ledger=ledger.path)
    assert to_multiset(report_df) == to_multiset(
        [(1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    )
    assert to_multiset(ledger.redact(docs_df, "#"), "text") == expected_redacted


def test_empty_input(spark, ledger):
    assert ledger.find_secrets(documents(spark, [])).count() == 0
    assert ledger.redact(documents(spark, [])).count() == 0


def test_sample_data(spark, sample_dir):
    expected = []
    for row in read_corpus(spark, sample_dir, "documents").collect():
        findings = reference_scan(row.text, whole_match=True)
        spans = ",".join(":".join(map(str, secret)) for secret in findings)
        counts = [
            sum(secret[0] == rule[0] for secret in findings) for rule in REFERENCE_RULES
        ]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert to_multiset(queries.secret_findings(spark, sample_dir)) == to_multiset(
        expected
    )
