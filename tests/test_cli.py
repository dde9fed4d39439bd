"""End-to-end tests of CLI arguments, exit codes and outputs."""

from __future__ import annotations

import json

import pytest

from tapeline.cli import commands, main
from tapeline.jobs import export
from tapeline.plans.catalog import named_queries
from tapeline.sinks.topics import FileTopic
from tests import builders as make
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    """Run a command against the test lake, assert its exit code and return its stdout."""
    monkeypatch.setenv(commands.LAKE_ENV_VAR, lake.root)

    def run_command(*args: object, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_list_prints_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines[::2]] == sorted(named_queries())
    assert all(line.strip() for line in lines[1::2])


def test_query_accepts_options_and_writes_output(spark, run, odd_dir, tmp_path):
    query_args = ("query", "events_page", "--data", odd_dir)
    run(
        *query_args,
        "--set",
        "limit=2",
        "--set",
        "offset=5",
        "--output",
        tmp_path / "page",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "page")), "position"
    ) == [(6,), (7,)]
    with pytest.raises(ValueError, match="no option 'size'"):
        run(*query_args, "--set", "size=2")


def test_refresh_without_tables_logs_one_error_and_fails(run, monkeypatch):
    assert json.loads(run("refresh", status=1))["error_type"] == "FileNotFoundError"
    monkeypatch.delenv(commands.LAKE_ENV_VAR)
    assert "no table location" in json.loads(run("refresh", status=1))["error_message"]


def test_refresh_run_time_is_independent_of_cutoff(spark, run, lake):
    trades = [make.trade("early"), make.trade("late", lag=100)]
    lake.events.append(make.make_df(spark, "market_events", trades))
    for args, count in ((("--until", make.at(50)), 1), (("--incremental",), 2)):
        run("refresh", *args, "--at", make.at(-count))
        aggregates = collect_sorted_rows(
            lake.minute_aggregates.read(), "event_count", "updated_at"
        )
        assert aggregates == [(count, make.at(-count))]
    assert len(run("superseded").splitlines()) == 1


def test_topic_and_push_trades_reach_all_sinks(spark, run, lake, data_folder):
    data_dir = data_folder(
        market_events=[make.trade("stored")],
        minute_aggregates=[make.minute("OLD", -86_400)],
        topic_records=[make.record(1, make.message("by topic"))],
        push_requests=[
            make.push_request(1, make.push_envelope(make.message("by push")))
        ],
    )
    for command in ("adopt", "consume", "push"):
        run(command, "--data", data_dir)
    log_record = json.loads(run("refresh"))
    assert (log_record["status"], log_record["affected_rows"]) == ("ok", 1)
    assert json.loads(run("ingest", "--data", data_dir)) == {"affected_rows": 1}
    for command in (["summarize"], ["export"], ["publish", "--topic", "trades"]):
        run(*command)

    weekly_df = spark.read.parquet(lake.path("weekly_summary"))
    assert collect_sorted_rows(weekly_df, "symbol", "event_count") == [
        ("BTCUSDT", 3),
        ("OLD", 1),
    ]
    assert (
        export.read_warehouse(lake).count()
        == FileTopic(lake, "trades").read().count()
        == 3
    )
    assert "by push" in run(
        "query", "events_page", "--data", lake.root, "--set", "offset=0"
    )


def test_search_with_persisted_index_matches_exact_search(
    spark, run, odd_dir, tmp_path
):
    for command in ("adopt", "embed"):
        run(command, "--data", odd_dir)
    run("index")
    run("search", "--data", odd_dir, "--recall", 1, "--output", tmp_path / "matches")
    matches_df = spark.read.parquet(str(tmp_path / "matches"))
    exact_df = named_queries()["vector_search"](spark, odd_dir)
    assert collect_sorted_rows(matches_df) == collect_sorted_rows(
        exact_df, *matches_df.columns
    )


def test_derives_counters_and_alerts_from_logs(spark, run, lake, odd_dir):
    run("monitor", "--data", odd_dir)
    points_df = spark.read.parquet(lake.path("counter_points")).drop("day")
    assert_matches_sql(points_df, "log_counters_job", odd_dir)
    run("stream", "error_alerts", "--data", odd_dir)
    alerts_df = spark.read.parquet(lake.path("error_alerts")).drop("day")
    assert_matches_sql(alerts_df, "stream_error_alerts", odd_dir)


def test_validate_passes_generated_files_and_fails_missing_files(run, data_folder):
    data_dir = data_folder(load_runs=[make.run(1), make.run(2, 1000)])
    output_dir = json.loads(run("generate", "--data", data_dir))["folder"]
    assert (
        json.loads(run("validate", "--data", data_dir, "--files", output_dir))[
            "failed_runs"
        ]
        == 0
    )
    assert json.loads(run("validate", "--data", data_dir, status=1))["failed_runs"] == 2


def test_validate_file_prints_report(run, tmp_path):
    path = tmp_path / "events.jsonl"
    args = (
        "validate-file",
        path,
        "--size",
        100,
        "--prefix-timestamp",
        "20260310120000",
    )
    assert json.loads(run(*args, status=1))["errors"] == [f'no_file: expected "{path}"']
    path.write_text(
        "\n\n".join(make.message(make.planned_id(n)) for n in range(1, 101))
    )
    report = json.loads(run(*args))
    assert (report["status"], report["last_event_id"]) == ("ok", make.planned_id(100))
