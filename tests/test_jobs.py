"""Tests for batch job side outputs, idempotency and failure recovery."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tapeline.jobs import export, ingest, monitoring, refresh
from tapeline.journal import Journal
from tapeline.plans.catalog import named_queries, get_query_options
from tapeline.plans.expected_sql import list_queries_with_sql
from tapeline.plans.inputs import create_lake_with_events
from tapeline.sinks.lake import Lake
from tapeline.sources.tables import read_table, read_tables
from tests import builders as make
from tests.builders import (
    Crash,
    at,
    crash,
    make_df,
    read_json_lines,
    read_lines,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, assert_same_rows

QUERIES = named_queries()
# Exclude the incremental refresh: it returns only the rows it writes, so a rerun returns none.
TABLE_WRITERS = [
    name
    for name in list_queries_with_sql()
    if "out" in get_query_options(QUERIES[name])
    and name != "incremental_silver_refresh"
]


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", TABLE_WRITERS)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    QUERIES[name](spark, odd_dir, out=str(tmp_path / name))
    assert_matches_sql(
        QUERIES[name](spark, odd_dir, out=str(tmp_path / name)), name, odd_dir
    )


def test_push_ingest_records_requests_exactly_once_after_failure(
    spark, odd_dir, lake, monkeypatch
):
    requests_df = read_table(spark, odd_dir, "push_requests")
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(lake.events, "append", crash)
        ingest.ingest_push(lake, requests_df)
    assert not Path(lake.path("push_outcomes")).exists()
    ingest.ingest_push(lake, requests_df.filter("request_id < 100"))
    ingest.ingest_push(lake, requests_df)

    outcomes_df = spark.read.parquet(lake.path("push_outcomes"))
    assert_matches_sql(outcomes_df, "push_outcomes", odd_dir)
    rejected_df = outcomes_df.filter("fault IS NOT NULL").join(
        requests_df, "request_id"
    )
    quarantined_df = lake.quarantine.read().selectExpr(
        "request_id", "fault", "string(content) AS body"
    )
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        rejected_df, *quarantined_df.columns
    )
    logged_ids = sorted(
        (line["request_id"],) for line in read_json_lines(lake.path("worker_log"))
    )
    assert logged_ids == collect_sorted_rows(
        QUERIES["worker_log_records"](spark, odd_dir), "request_id"
    )


def test_reopened_lake_retains_adopted_trades(spark, data_folder, tmp_path):
    data_dir = data_folder(
        market_events=[make.trade("stored"), make.trade("stored too", 1)],
        topic_records=[
            make.record(n, make.message(event_id))
            for n, event_id in enumerate(("stored", "new"))
        ],
    )
    QUERIES["ingest_to_silver_job"](spark, data_dir, out=str(tmp_path))
    lake = Lake(spark, str(tmp_path))
    ingest.ingest_and_refresh(
        lake, *read_tables(spark, data_dir, "topic_records", "push_requests")
    )

    events_df, aggregates_df = read_tables(
        spark, lake.root, "market_events", "minute_aggregates"
    )
    expected = [("new",), ("stored",), ("stored too",)]
    assert (
        collect_sorted_rows(lake.events.read(), "event_id")
        == collect_sorted_rows(events_df, "event_id")
        == expected
    )
    assert collect_sorted_rows(aggregates_df, "event_count") == [(3,)]
    assert spark.read.parquet(lake.events.path).count() == 1


def test_adopt_skips_existing_trades(spark, data_folder, lake):
    lake.events.append(
        make_df(spark, "market_events", [make.trade("shared", price="1")])
    )
    data_dir = data_folder(
        market_events=[make.trade(event_id, price="2") for event_id in ("shared", "x")]
    )
    events_df = create_lake_with_events(spark, data_dir, lake.root).events.read()
    assert collect_sorted_rows(events_df, "event_id", "price") == [
        ("shared", 1),
        ("x", 2),
    ]


def test_delivery_attempts_accumulate_across_runs(spark, lake):
    def route_requests(**attempts: range) -> tuple[list[tuple], list[tuple]]:
        requests = [
            make.push_request(n, make.push_envelope("{}", key), n)
            for key in attempts
            for n in attempts[key]
        ]
        dead_letters_df = ingest.route_dead_letters(
            lake, make_df(spark, "push_requests", requests)
        )
        pending_retries = collect_sorted_rows(
            lake.snapshots("retry_set").read(), "message_id", "attempts"
        )
        return (
            collect_sorted_rows(dead_letters_df, "message_id", "attempts", "dead_at"),
            pending_retries,
        )

    assert route_requests(a=range(1, 4), b=range(11, 13)) == ([], [("a", 3), ("b", 2)])
    assert route_requests(a=range(3, 6)) == ([("a", 5, at(5))], [("b", 2)])
    assert route_requests(a=range(1), b=range(13, 17)) == (
        [("a", 6, at(4)), ("b", 6, at(15))],
        [],
    )


def test_counters_accumulate_across_runs(spark, lake):
    def update_counters(**seconds: int) -> list[tuple]:
        entries = [
            make.worker_log_entry(ord(name), second) for name, second in seconds.items()
        ]
        points_df = monitoring.write_counters(
            lake, make_df(spark, "service_logs", entries)
        )
        return collect_sorted_rows(points_df, "bucket_start", "delta")

    assert update_counters(a=0, b=1, c=60) == [(at(0), 2), (at(60), 1)]
    assert (
        update_counters(c=60, d=2, e=3600)
        == update_counters()
        == [(at(0), 3), (at(60), 1), (at(3600), 1)]
    )


def test_publish_withholds_trades_that_violate_contract(spark, data_folder, lake):
    trades = [
        make.trade("sound"),
        make.trade("dust", quantity="0"),
        make.trade("", symbol=""),
    ]
    published_df = QUERIES["publish_events_job"](
        spark, data_folder(market_events=trades), out=lake.root
    )
    withheld = collect_sorted_rows(
        lake.snapshots("withheld_events").read(), "event_id", "broken_fields"
    )
    assert withheld == [("", ["event_id", "symbol"]), ("dust", ["quantity"])]
    assert collect_sorted_rows(published_df, "event_id") == [("sound",)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_volume_overflow_fails_refresh_without_modifying_aggregates(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    trades = [make.trade(event_id, quantity="6000000000") for event_id in "ab"] + [
        make.trade("c", 86_400)
    ]
    lake = Lake(spark)
    lake.events.append(make_df(spark, "market_events", trades))
    existing_df = make_df(spark, "minute_aggregates", [make.minute("BTCUSDT", 0)])
    lake.minute_aggregates.append(existing_df)
    with pytest.raises(PySparkException, match="total_quantity of BTCUSDT"):
        refresh.refresh_all(lake)
    assert collect_sorted_rows(lake.minute_aggregates.read()) == collect_sorted_rows(
        existing_df
    )


def test_refresh_log_redacts_secrets():
    records = []
    with pytest.raises(OSError), refresh.refresh_log(records.append):
        # The credentials and token are fake.
        raise OSError(
            "no access to s3a://reader:hunter2@bucket/lake?token=abc123&part=1"
        )
    (record,) = records
    assert (record["status"], record["error_type"]) == ("error", "OSError")
    assert (
        record["error_message"] == "no access to s3a://***@bucket/lake?token=***&part=1"
    )


def _fail_before_recording_progress(patch: pytest.MonkeyPatch) -> None:
    original_append = Journal.append

    def append_unless_done(journal: Journal, entry: dict) -> None:
        if entry.get("done"):
            crash()
        original_append(journal, entry)

    patch.setattr(Journal, "append", append_unless_done)


def test_incremental_refreshes_match_full_rollup(spark, odd_dir, monkeypatch):
    lake = create_lake_with_events(spark, odd_dir)
    refresh.refresh_incrementally(lake, at(60))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        _fail_before_recording_progress(patch)
        refresh.refresh_incrementally(lake, at(6000))
    refresh.refresh_incrementally(lake)
    assert refresh.refresh_incrementally(lake).isEmpty()
    assert_matches_sql(
        lake.minute_aggregates.read().drop("updated_at"), "minute_rollup", odd_dir
    )


def test_interrupted_export_resumes_without_duplicates(spark, odd_dir, monkeypatch):
    events_df = read_table(spark, odd_dir, "market_events")
    lake = create_lake_with_events(spark, odd_dir)
    export.export_events(lake, at(60))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        _fail_before_recording_progress(patch)
        export.export_events(lake, at(6000))
    export.export_events(lake)
    assert_same_rows(
        export.read_warehouse(lake).drop("event_date").toArrow(), events_df.toArrow()
    )


def test_incremental_jobs_process_late_arriving_trades(spark, lake):
    for trade in (make.trade("prompt", lag=500), make.trade("backlog", lag=1)):
        lake.events.insert_absent(make_df(spark, "market_events", [trade]))
        export.export_events(lake)
        upserted_df = refresh.refresh_incrementally(lake)
    assert collect_sorted_rows(upserted_df, "event_count", "new_events", "action") == [
        (2, 1, "updated")
    ]
    assert collect_sorted_rows(export.read_warehouse(lake), "event_id") == [
        ("backlog",),
        ("prompt",),
    ]


def test_typed_logs_preserve_unparseable_text(spark, lake):
    # The truncated line is synthetic.
    entries = [
        make.worker_log_entry(1),
        *[make.log_entry(2, 0, line_text='{"status": "o')] * 2,
    ]
    typed_df = monitoring.write_typed_logs(
        lake, make_df(spark, "service_logs", entries)
    )
    assert collect_sorted_rows(typed_df, "kind", "unparsed_text") == [
        ("text", '{"status": "o'),
        ("worker", None),
    ]


def test_exposition_contains_latest_value_per_metric(spark, lake, odd_rows):
    samples = odd_rows["consumer_metrics"]
    gauges_df = monitoring.write_exposition(
        lake, make_df(spark, "consumer_metrics", samples), "latest"
    )
    sorted_samples = sorted(
        samples, key=lambda row: (row["measured_at"], row["metric_id"])
    )
    latest = {row["metric_name"]: row["metric_value"] for row in sorted_samples}

    help_line, type_line, *lines = read_lines(
        lake.snapshots("metrics_exposition").latest()
    )
    assert help_line.startswith("# HELP latest ") and type_line == "# TYPE latest gauge"
    assert lines == [
        line for _, line in collect_sorted_rows(gauges_df, "metric_name", "line")
    ]
    for line, name in zip(lines, sorted(latest), strict=True):
        series, _, value = line.rpartition(" ")
        escaped = "".join(f"\\{char}" if char in '\\"' else char for char in name)
        assert series == f'latest{{metric_name="{escaped}"}}'
        assert float(value) == latest[name] or (
            math.isnan(latest[name]) and value == "NaN"
        )


def test_exposition_without_metrics_contains_only_header(spark, lake):
    monitoring.write_exposition(lake, make_df(spark, "consumer_metrics", []))
    lines = read_lines(lake.snapshots("metrics_exposition").latest())
    assert [line.split()[1] for line in lines] == ["HELP", "TYPE"]
