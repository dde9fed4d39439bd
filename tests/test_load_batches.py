"""Tests for generating, validating, publishing and reporting on load-test event files."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tapeline.jobs import load_tests
from tapeline.operators import load_batches, load_evidence, load_safety, rollup
from tapeline.plans import load_tests as plans
from tapeline.sinks.topics import FileTopic
from tapeline.sources.tables import read_table
from tests import builders as make
from tests.builders import (
    Crash,
    crash,
    make_df,
    read_json_lines,
    read_lines,
    read_report,
    collect_sorted_rows,
)


def test_overlapping_runs_roll_up_to_expected_values(spark):
    runs_df = make_df(spark, "load_runs", [make.run(1, 100), make.run(2, 1000)])
    rollup_df = rollup.minute_rollup(load_batches.generate_events(runs_df))
    actual = {
        (row[0], row[1].minute): row[2:5] for row in collect_sorted_rows(rollup_df)
    }
    assert len(actual) == 51
    assert actual["BTCUSDT", 1] == (34, Decimal("67500.67147059"), Decimal("2.623"))
    assert actual["ETHUSDT", 8] == (20, Decimal("3200.445"), Decimal("1.09"))
    assert actual["SOLUSDT", 16] == (13, Decimal("150.8"), Decimal("1.17"))


def test_writes_ordered_lines_for_valid_runs_and_errors_for_invalid_runs(spark, lake):
    runs_df = make_df(
        spark, "load_runs", [make.run(1, 5000), make.run(2), make.run(3, 7, "today")]
    )
    output_dir = load_tests.write_batch_files(lake, runs_df)
    event_ids = [line["event_id"] for line in read_json_lines(f"{output_dir}/run_id=1")]
    assert event_ids == [make.planned_id(position, 5000) for position in range(1, 5001)]
    assert json.loads(read_lines(f"{output_dir}/run_id=2")[1]) == {
        "schema_version": "1.0",
        "event_id": make.planned_id(2),
        "symbol": "ETHUSDT",
        "event_type": "trade",
        "price": "3200.01",
        "quantity": "0.011",
        "event_timestamp": "2026-01-01T00:00:01+00:00",
    }
    invalid_df = (
        lake.snapshots("refused_runs")
        .read()
        .selectExpr("run_id", "size(errors) AS errors")
    )
    assert collect_sorted_rows(invalid_df) == [(3, 2)]


def test_read_back_verification_passes_only_after_refresh(spark):
    stamps = [f"2026031012000{n}" for n in range(3)]
    runs_df = make_df(
        spark, "load_runs", [make.run(n, stamp=stamp) for n, stamp in enumerate(stamps)]
    )
    first_df, second_df = (
        make_df(
            spark,
            "market_events",
            [make.trade(make.planned_id(n, stamp=stamp), 60 * n) for n in minutes],
        )
        for stamp, minutes in zip(stamps, ((1, 2, 3), (1, 2)))
    )

    def verify_runs(refreshed_df) -> list[tuple]:
        return collect_sorted_rows(
            load_evidence.verify_read_back(
                runs_df, first_df.union(second_df), rollup.minute_rollup(refreshed_df)
            )
        )

    empty_run_row = (2, None, 0, 0, 0, 0, False)
    assert verify_runs(first_df) == [
        (0, "BTCUSDT", 3, 3, 3, 1, False),
        (1, "BTCUSDT", 2, 2, 2, 0, False),
        empty_run_row,
    ]
    assert verify_runs(first_df.union(second_df)) == [
        (0, "BTCUSDT", 3, 3, 3, 3, True),
        (1, "BTCUSDT", 2, 2, 2, 2, True),
        empty_run_row,
    ]


def test_positions_are_contiguous_in_large_file_with_blank_lines(spark):
    raw_lines = [" " if line_no % 7 == 0 else "[]" for line_no in range(1, 10_001)]
    lines_df = make_df(spark, "batch_lines", make.file_lines(1, raw_lines))
    checked_df = load_batches.check_lines(
        make_df(spark, "load_runs", [make.run(1)]), lines_df
    )
    nonblank_line_numbers = [
        line_no for line_no, text in enumerate(raw_lines, 1) if text.strip()
    ]
    actual = collect_sorted_rows(
        load_batches.violations(checked_df), "position", "line_no"
    )
    assert actual == list(enumerate(nonblank_line_numbers, 1))


def _build_validation_report(spark, lake, raw_lines) -> dict:
    lines_df = make_df(spark, "batch_lines", make.file_lines(1, raw_lines))
    load_tests.validate_batches(
        lake, make_df(spark, "load_runs", [make.run(1)]), lines_df
    )
    return read_report(f"{lake.snapshots('batch_reports').latest()}/run_id=1")


def test_errors_include_expected_and_actual_values(spark, lake):
    second_id = make.planned_id(2)
    # The malformed lines are synthetic.
    raw_lines = [
        "{",
        make.message(second_id),
        "",
        make.message(second_id, symbol=[7], price=0),
        "7",
    ]
    report = _build_validation_report(spark, lake, raw_lines)
    assert list(report) == sorted(report) and report["error_count"] == 7
    assert report["errors"] == [
        'wrong_count: expected "100", found "4"',
        "line 1: bad_json",
        "line 4: not_object",
        f'line 3: wrong_id: expected "{make.planned_id(3)}", found "{second_id}"',
        'line 3: wrong_symbol: expected "BTCUSDT,ETHUSDT,SOLUSDT", found "[7]"',
        'line 3: contract: found "price,symbol"',
        f'duplicate_ids: found "{second_id}"',
    ]


def test_report_does_not_truncate_errors(spark, lake):
    report = _build_validation_report(spark, lake, ["7"] * 10_001)
    assert report["error_count"] == len(report["errors"]) == 10_002
    assert report["errors"][1:] == [f"line {n}: not_object" for n in range(1, 10_002)]


def test_writes_receipts_only_for_published_messages(spark, lake, monkeypatch):
    payloads = [make.message(make.planned_id(n)) for n in range(1, 101)]
    batch_lines = make.file_lines(
        1, ["", *(f" {text}\r" for text in payloads)]
    ) + make.file_lines(2, payloads[1:])
    input_dfs = (
        make_df(spark, "load_runs", [make.run(1), make.run(2)]),
        make_df(spark, "batch_lines", batch_lines),
    )
    topic = FileTopic(lake, "trades")
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(topic, "send", crash)
        load_tests.publish_batches(lake, *input_dfs, topic)
    assert lake.publish_receipts.read().isEmpty()

    for _ in range(2):
        load_tests.publish_batches(lake, *input_dfs, topic)
    sent_df = load_batches.sent_messages(topic.read()).drop("run_id")
    receipts_df = read_table(spark, lake.root, "publish_receipts").join(
        sent_df, "message_id", "full"
    )
    actual = collect_sorted_rows(
        receipts_df, "run_id", "position", "receipt_id", "event_id", "message"
    )
    assert actual == [
        (1, n, n, make.planned_id(n), text) for n, text in enumerate(payloads, 1)
    ]
    (summary,) = read_json_lines(lake.snapshots("publish_summaries").latest())
    assert (
        summary["run_id"],
        summary["published_count"],
        summary["last_message_id"],
    ) == (1, 100, "1/100")


def test_receipt_counts_match_expected_size_of_valid_runs(spark, sample_dir, lake):
    valid_df = plans.validate_load_batches(spark, sample_dir).filter("status = 'ok'")
    expected = collect_sorted_rows(valid_df, "run_id", "expected_size")
    assert (
        collect_sorted_rows(
            plans.publish_load_batches(spark, sample_dir).groupBy("run_id").count()
        )
        == expected
    )
    plans.load_test_round_trip(spark, sample_dir, out=lake.root)
    assert (
        collect_sorted_rows(
            plans.publish_throughput(spark, lake.root), "run_id", "published_count"
        )
        == expected
    )


def test_writes_publish_summary_per_run(spark, lake):
    receipts = [
        make.receipt(1, "a"),
        make.receipt(2, "b", 4),
        make.receipt(3, "c", 8, message_id=None),
    ]
    load_tests.write_publish_summaries(
        lake, make_df(spark, "publish_receipts", receipts)
    )
    assert read_json_lines(lake.snapshots("publish_summaries").latest()) == [
        {
            "call_count": 3,
            "elapsed_seconds": 8,
            "error_count": 1,
            "first_message_id": "m1",
            "last_message_id": "m2",
            "message_id_count": 2,
            "messages_per_second": 0.25,
            "published_count": 2,
            "run_id": 1,
        }
    ]


def test_audit_uses_inclusive_time_bounds_for_overlaps_and_errors(spark):
    receipts = [
        *(
            make.receipt(1, "a", 0),
            make.receipt(2, "b", 1, message_id=None),
            make.receipt(3, "b", 1),
        ),
        *(make.receipt(4, "c", 10, run_id=2), make.receipt(5, "d", 11, run_id=3)),
    ]
    entries = [
        make.worker_log_entry(1, 10, event_id="a"),
        make.worker_log_entry(2, 99, event_id="a"),
    ]
    entries += [
        make.worker_log_entry(3 + second, second, status="error")
        for second in (0, 0, 10, 12)
    ]
    audit_df = load_safety.audit_runs(
        make_df(spark, "publish_receipts", receipts),
        make_df(spark, "service_logs", entries),
    )
    assert collect_sorted_rows(audit_df) == [
        (1, make.at(0), make.at(10), 1, 1, 1, 2, 0, False),
        (2, make.at(10), make.at(10), 1, 0, 0, 1, 0, False),
        (3, make.at(11), make.at(11), 0, 0, 0, 0, 0, True),
    ]
