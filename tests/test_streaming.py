"""Tests for streaming jobs with varying micro-batch boundaries, crashes and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.operators import rollup
from tapeline.plans import streams
from tapeline.plans.catalog import named_queries
from tapeline.sinks.lake import Lake
from tapeline.sources.tables import read_table, stream_table
from tapeline.streaming.aggregates import SymbolBoard
from tapeline.streaming.consumer import TopicConsumer
from tapeline.streaming.runner import StreamJob
from tapeline.streaming.tracking import DeliveryTracker, PublishMatcher
from tapeline.streaming.trades import LateSplit, RepeatFilter
from tests import builders as make
from tests.builders import crash, make_df, read_json_lines, collect_sorted_rows
from tests.comparison import assert_matches_sql

STREAMING_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ == streams.__name__
}


@pytest.fixture
def crashing(monkeypatch):
    """Crash each micro-batch once after its writes, then restart the query to retry it."""
    original_write = StreamJob._write_and_tidy
    original_start = StreamJob.start
    crashed_batches = set()

    def write_then_crash(job, batch_df, batch_id):
        original_write(job, batch_df, batch_id)
        if (job, batch_id) not in crashed_batches:
            crashed_batches.add((job, batch_id))
            crash()

    def start_with_retry(job, *sources):
        with pytest.raises(StreamingQueryException, match="Crash"):
            original_start(job, *sources).awaitTermination()
        return original_start(job, *sources)

    monkeypatch.setattr(StreamJob, "_write_and_tidy", write_then_crash)
    monkeypatch.setattr(StreamJob, "start", start_with_retry)


@pytest.fixture(scope="module")
def backlog_dir(data_folder) -> str:
    """Create a topic backlog of 40 trades in one minute, plus one unaggregated stored trade."""
    return data_folder(
        market_events=[make.trade("old", symbol="OLD")],
        topic_records=[make.record(n, make.message(f"e{n}"), n) for n in range(40)],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a job's input tables and processes the backlog."""

    def append_and_process(job: StreamJob, **rows_by_table: list[dict]):
        for table in job.reads:
            df = make_df(spark, table, rows_by_table.get(table, [])).coalesce(1)
            df.write.mode("append").parquet(str(tmp_path / table))
        return job.catch_up(
            *(stream_table(spark, str(tmp_path), table) for table in job.reads)
        )

    return append_and_process


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("batches", "refreshes"), [(1, [(40, 2)]), (2, [(40, 2)]), (4, [(30, 2), (40, 1)])]
)
def test_catch_up_refreshes_rollup_and_logs_exactly_once(
    spark, backlog_dir, crashing, batches, refreshes
):
    lake = Lake(spark)
    streams.topic_ingest_job(spark, backlog_dir, batches=batches, out=lake.root)
    assert collect_sorted_rows(
        lake.minute_aggregates.read(), "symbol", "event_count"
    ) == [("BTCUSDT", 40), ("OLD", 1)]
    assert named_queries()["silver_drift_audit"](spark, lake.root).isEmpty()
    message_logs, refresh_logs = (
        read_json_lines(lake.path(f"consumer_log/{log_type}"))
        for log_type in ("messages", "refreshes")
    )
    assert sorted(entry["offset"] for entry in message_logs) == list(range(40))
    assert [
        (entry["processed"], entry["affected_rows"]) for entry in refresh_logs
    ] == refreshes
    assert {entry["status"] for entry in refresh_logs} == {"silver_refreshed"}


def test_interrupted_replay_resumes_only_with_same_input(
    spark, odd_dir, backlog_dir, lake, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(SymbolBoard, "write_batch", crash)
        streams.stream_symbol_state(spark, odd_dir, out=lake.root)
    assert Path(SymbolBoard(lake).checkpoint).exists()
    symbol_state_df = streams.stream_symbol_state(spark, odd_dir, out=lake.root)
    assert_matches_sql(symbol_state_df, "stream_symbol_state", odd_dir)
    with pytest.raises(FileExistsError):
        streams.stream_symbol_state(spark, backlog_dir, out=lake.root)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("table", "write"),
    [("quarantine", "append"), ("events", "append"), ("minute_aggregates", "upsert")],
)
def test_consumer_completes_all_outputs_after_restart(spark, odd_dir, table, write):
    def consume(lake: Lake) -> None:
        topic_df = stream_table(spark, odd_dir, "topic_records")
        TopicConsumer(lake, refresh_interval=1).catch_up(topic_df)

    failing_lake = Lake(spark)
    setattr(getattr(failing_lake, table), write, crash)
    with pytest.raises(StreamingQueryException, match="Crash"):
        consume(failing_lake)
    lake = Lake(spark, failing_lake.root)
    consume(lake)

    queries = named_queries()
    metric_columns = ("metric_name", "metric_value", "measured_at")
    metrics_df = read_table(spark, lake.root, "consumer_metrics")
    expected = collect_sorted_rows(
        queries["consumer_metric_series"](spark, odd_dir), *metric_columns
    )
    assert collect_sorted_rows(metrics_df, *metric_columns) == expected
    assert collect_sorted_rows(metrics_df, "metric_id") == [
        (n + 1,) for n in range(len(expected))
    ]
    validation_df = queries["validate_messages"](spark, odd_dir)
    invalid_rows = collect_sorted_rows(
        validation_df.filter("fault IS NOT NULL"), "record_offset", "fault"
    )
    assert (
        collect_sorted_rows(lake.quarantine.read(), "record_offset", "fault")
        == invalid_rows
    )
    valid_ids = set(
        collect_sorted_rows(validation_df.filter("fault IS NULL"), "event_id")
    )
    assert sorted(collect_sorted_rows(lake.events.read(), "event_id")) == sorted(
        valid_ids
    )
    aggregates_df = lake.minute_aggregates.read().drop("updated_at")
    assert collect_sorted_rows(aggregates_df) == collect_sorted_rows(
        rollup.minute_rollup(lake.events.read())
    )


def test_running_consumer_refreshes_when_processed_count_reaches_interval(
    lake, deliver, monkeypatch
):
    job = TopicConsumer(lake, refresh_interval=3)
    monkeypatch.setattr(job, "finish", lambda: None)
    first_batch = [make.record(1, make.message("a", symbol="A")), make.record(2, "{}")]
    deliver(job, topic_records=first_batch)
    assert lake.minute_aggregates.read().isEmpty()
    second_batch = [
        make.record(3, make.message("a")),
        make.record(4, make.message("b", symbol="B")),
    ]
    deliver(job, topic_records=second_batch)
    assert collect_sorted_rows(
        lake.minute_aggregates.read(), "symbol", "event_count"
    ) == [("A", 1), ("B", 1)]
    assert collect_sorted_rows(job.progress(), "processed", "rejected", "inserted") == [
        (3, 1, 2)
    ]
    metrics_df = read_table(lake.spark, lake.root, "consumer_metrics")
    totals_df = metrics_df.filter("metric_name = 'events_processed_total'")
    assert collect_sorted_rows(totals_df, "metric_id", "metric_value") == [
        (1, 1),
        (5, 2),
        (8, 3),
    ]


def test_aggregation_writes_only_changed_rows_and_preserves_state_partitions(
    spark, lake, deliver
):
    job = SymbolBoard(lake)
    job.state_partitions = 2
    deliver(job, market_events=[make.trade(symbol, symbol=symbol) for symbol in "ABC"])
    symbol_state_df = deliver(job, market_events=[make.trade("later", symbol="B")])
    assert collect_sorted_rows(symbol_state_df, "symbol", "event_count") == [
        ("A", 1),
        ("B", 2),
        ("C", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.table.path}/batches-1-1"), "symbol"
    ) == [("B",)]
    assert {part.name for part in Path(job.checkpoint, "state/0").glob("[0-9]*")} == {
        "0",
        "1",
    }


def test_message_is_dead_lettered_once_after_max_attempts(lake, deliver):
    job = DeliveryTracker(lake)
    attempts = [make.push_request(n, make.push_envelope("{}"), n) for n in range(6)]
    deliver(job, push_requests=attempts[:4])
    assert job.dead_letters.read().isEmpty()
    deliver(job, push_requests=attempts[4:])
    states_df = deliver(
        job, push_requests=[make.push_request(6, make.push_envelope(make.message()), 6)]
    )
    assert collect_sorted_rows(job.dead_letters.read(), "message_id", "dead_at") == [
        ("m1", make.at(4))
    ]
    assert collect_sorted_rows(states_df, "state", "attempts", "failures") == [
        ("dead_letter", 7, 6)
    ]


def test_deduplicator_evicts_expired_state(lake, deliver):
    job = RepeatFilter(lake)
    arrival_times = {"forgotten": 0, "just kept": 1, "newest": 601}
    records = [
        make.record(seconds, make.message(event_id), seconds)
        for event_id, seconds in arrival_times.items()
    ]
    deliver(job, topic_records=records)
    assert collect_sorted_rows(job.memory.before(1), "event_id") == [
        ("just kept",),
        ("newest",),
    ]


def test_every_trade_is_either_late_or_on_time(lake, deliver, odd_rows):
    job = LateSplit(lake)
    late_ids = collect_sorted_rows(
        deliver(job, market_events=odd_rows["market_events"]), "event_id"
    )
    on_time_ids = collect_sorted_rows(job.on_time.read(), "event_id")
    assert late_ids and on_time_ids
    assert sorted(late_ids + on_time_ids) == sorted(
        (row["event_id"],) for row in odd_rows["market_events"]
    )


def test_receipt_is_matched_regardless_of_stream_arrival_order(lake, deliver):
    job = PublishMatcher(lake)
    receipts = [make.receipt(1, "logged late"), make.receipt(2, "logged early")]
    log_entries = [
        make.worker_log_entry(n, 600, event_id=row["event_id"])
        for n, row in enumerate(receipts)
    ]
    outcomes_df = deliver(
        job, publish_receipts=receipts[:1], service_logs=log_entries[1:]
    )
    assert collect_sorted_rows(outcomes_df, "receipt_id", "outcome") == [(1, "expired")]
    outcomes_df = deliver(
        job, publish_receipts=receipts[1:], service_logs=log_entries[:1]
    )
    assert collect_sorted_rows(outcomes_df, "receipt_id", "wait_seconds") == [
        (1, 600),
        (2, 600),
    ]


def test_replay_rejects_job_with_existing_checkpoint(spark, lake):
    job = SymbolBoard(lake)
    Path(job.checkpoint).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        job.replay((make_df(spark, "market_events", []), "ingested_at"))


def test_job_runs_with_processing_time_trigger(spark, odd_dir, lake):
    job = SymbolBoard(lake)
    query = job.start(stream_table(spark, odd_dir, "market_events"), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(job.result(), "stream_symbol_state", odd_dir)
