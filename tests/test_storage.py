"""Tests for sources, tables, snapshots and scratch space, including their state after a failure."""

from __future__ import annotations

import json
import threading
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tapeline import files, workspace
from tapeline.operators import joins
from tapeline.sinks import batches
from tapeline.sources import schemas
from tapeline.sources.jdbc import Database
from tapeline.sources.json_lines import read_log_export, read_numbered_lines
from tapeline.sources.kafka import as_topic_records
from tapeline.sources.tables import to_struct_type, read_table
from tests import builders as make
from tests.builders import (
    Crash,
    crash,
    make_df,
    collect_sorted_rows,
    get_shuffled_columns,
)

SECONDS_PER_DAY = 86_400


def test_insert_absent_skips_existing_keys_across_date_partitions(spark, lake):
    lake.events.insert_absent(
        make_df(spark, "market_events", [make.trade("a", price="1")])
    )
    second_batch = [
        make.trade("a", 3 * SECONDS_PER_DAY, price="2"),
        make.trade("A", price="3"),
    ]
    lake.events.insert_absent(make_df(spark, "market_events", second_batch))
    assert collect_sorted_rows(lake.events.read(), "event_id", "price") == [
        ("A", 3),
        ("a", 1),
    ]


def test_append_ignores_staged_task_output_from_killed_job(spark, lake):
    rows = [make.vector_row(1, "e1", None)]
    staging_dir = Path(
        lake.embeddings.path, "_temporary/0/task_202603100000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(
        make.make_arrow_table("embedding_feed", rows),
        staging_dir / "part-00000.parquet",
    )
    lake.embeddings.insert_absent(make_df(spark, "embedding_feed", rows))
    assert lake.embeddings.read().count() == 1


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    table = lake.minute_aggregates
    existing_rows = [
        make.minute("A", 0),
        make.minute("B", 0),
        make.minute("A", SECONDS_PER_DAY),
    ]
    table.append(make_df(spark, "minute_aggregates", existing_rows))
    old_partitions = table.manifest().partitions
    changes = [make.minute("A", 0, count=5), make.minute("C", 0, count=6)]
    assert table.upsert(make_df(spark, "minute_aggregates", changes)) == 2
    counts = collect_sorted_rows(table.read(), "symbol", "event_count")
    assert counts == [("A", 1), ("A", 5), ("B", 1), ("C", 6)]
    assert table.manifest().partitions["2026-03-11"] == old_partitions["2026-03-11"]
    assert table.superseded() == [f"{table.path}/{old_partitions['2026-03-10']}"]


def test_upsert_leaves_table_unchanged_when_commit_fails(spark, lake, monkeypatch):
    def make_two_day_df(count: int):
        return make_df(
            spark,
            "minute_aggregates",
            [make.minute("A", s, count) for s in (0, SECONDS_PER_DAY)],
        )

    lake.minute_aggregates.upsert(make_two_day_df(1))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(files, "move", crash)
        lake.minute_aggregates.upsert(make_two_day_df(2))
    assert collect_sorted_rows(
        read_table(spark, lake.root, "minute_aggregates")
    ) == collect_sorted_rows(make_two_day_df(1))
    lake.minute_aggregates.upsert(make_two_day_df(3))
    assert collect_sorted_rows(
        read_table(spark, lake.root, "minute_aggregates")
    ) == collect_sorted_rows(make_two_day_df(3))


def test_adopted_rollup_is_written_once_on_first_upsert(spark, lake, data_folder):
    data_dir = data_folder(
        minute_aggregates=[make.minute("A", 0), make.minute("A", -SECONDS_PER_DAY)]
    )
    table = lake.minute_aggregates
    table.adopt(f"{data_dir}/minute_aggregates.parquet")
    assert table.read().count() == 2 and not list(Path(table.path).rglob("*.parquet"))
    table.upsert(make_df(spark, "minute_aggregates", [make.minute("A", 0, count=7)]))
    assert collect_sorted_rows(table.read(), "event_count") == [(1,), (7,)]
    assert (
        sum(
            pq.read_metadata(part).num_rows for part in Path(table.path).rglob("part-*")
        )
        == 2
    )


@pytest.mark.parametrize("key_bytes", [1, 2**40])
def test_prefilter_prunes_stored_keys_without_shuffle(spark, key_bytes):
    stored_df = spark.range(20_000).selectExpr("string(id) AS key")
    incoming_df = spark.range(19_900, 20_100).selectExpr("string(id) AS key")
    candidates_df = joins.prefilter_stored_keys(stored_df, incoming_df, key_bytes)
    assert 100 <= candidates_df.count() <= 110 and "key" not in get_shuffled_columns(
        candidates_df
    )
    new_keys_df = joins.anti_join_stored(incoming_df, stored_df, ["key"], key_bytes)
    assert collect_sorted_rows(new_keys_df) == [
        (str(n),) for n in range(20_000, 20_100)
    ]


def test_change_log_compacts_batches(spark, lake, monkeypatch):
    monkeypatch.setattr(batches, "FOLDERS_PER_MERGE", 2)
    log = lake.change_log("states", "id BIGINT, version INT", "id")
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        log.write(
            spark.range(batch_id, 7, 1, 1).selectExpr("id", f"{batch_id} AS version"),
            batch_id,
        )
    assert collect_sorted_rows(log.read()) == [(n, min(n, 5)) for n in range(7)]
    assert {Path(part).parent.name for part in log.read().inputFiles()} == {
        "batches-0-3",
        "batches-4-5",
    }
    assert collect_sorted_rows(log.look_up(spark.range(6, 7), before_batch=5)) == [
        (6, 4)
    ]
    assert len(log.superseded()) == 7


def test_retried_batch_does_not_read_its_own_writes(spark, lake):
    log = lake.change_log("states", "id BIGINT, version INT", "id")
    for batch_id, num_keys in enumerate((2, 1)):
        log.write(
            spark.range(num_keys).selectExpr("id", f"{batch_id} AS version"), batch_id
        )
    assert collect_sorted_rows(log.read()) == [(0, 1), (1, 0)]
    assert collect_sorted_rows(log.look_up(spark.range(1), before_batch=1)) == [(0, 0)]


def test_uncommitted_snapshot_is_not_visible(spark, lake):
    snapshots = lake.snapshots("report")
    with pytest.raises(FileNotFoundError):
        snapshots.latest()
    snapshots.write(spark.range(1))
    with pytest.raises(Crash), snapshots.next_edition() as snapshot_dir:
        spark.range(5).write.parquet(snapshot_dir)
        crash()
    assert snapshots.read().count() == 1
    snapshots.write(spark.range(2))
    assert snapshots.read().count() == 2


def test_journal_returns_latest_entry(lake):
    journal = lake.journal("notes")
    assert journal.latest() is None
    for number in range(1, 11):
        journal.append({"step": number})
        assert (journal.last_number(), journal.latest()) == (number, {"step": number})


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope():
        (uri,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
        part = Path(uri.removeprefix("file://"))
        assert part.exists() and part.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not part.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    barrier = threading.Barrier(2, timeout=30)
    results = []

    def failing_step() -> None:
        barrier.wait()
        crash()

    def slow_step() -> None:
        barrier.wait()
        results.append(spark.range(10).count())

    with pytest.raises(Crash):
        workspace.run_concurrently(spark, failing_step, slow_step)
    assert results == [10]


def test_line_order_is_preserved_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    lines = [
        f"line {number * 7919 % 1000}" if number % 9 else "" for number in range(1500)
    ]
    (tmp_path / "events.jsonl").write_text("\n".join(lines) + "\n")
    lines_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
        enumerate(lines, 1)
    )


def test_read_log_export_skips_malformed_lines(spark, tmp_path):
    entry = json.dumps(
        make.worker_log_entry(7), default=lambda timestamp: timestamp.isoformat()
    )
    # The malformed lines are synthetic.
    (tmp_path / "export.json").write_text(
        "\n".join([entry, entry[:40], "plain text", "{}"])
    )
    entries_df = read_log_export(spark, str(tmp_path))
    assert collect_sorted_rows(entries_df, "log_id", "logged_at") == [(7, make.START)]


def test_kafka_rows_are_converted_to_topic_records(spark):
    kafka_schema = """
        key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
        timestamp TIMESTAMP, timestampType INT"""
    row = {
        "value": b"{}",
        "topic": "t",
        "partition": 3,
        "offset": 9,
        "timestamp": make.START,
    }
    records_df = as_topic_records(make_df(spark, kafka_schema, [row]))
    assert records_df.schema == to_struct_type(schemas.TOPIC_RECORDS)
    assert collect_sorted_rows(records_df) == [(3, 9, "t", None, b"{}", make.START)]


def test_jdbc_read_uses_min_and_max_as_partition_bounds(spark, monkeypatch):
    load_calls = []

    def fake_load(_database, _spark, **options):
        load_calls.append(options)
        return spark.sql(
            "SELECT 3 AS low, 90 AS high" if "query" in options else "SELECT 7 AS id"
        )

    monkeypatch.setattr(Database, "_load", fake_load)
    # These are dummy credentials.
    database = Database(
        "jdbc:postgresql://host/db", {"password": "hunter2"}, connections=4
    )
    assert database.read(spark, "trades", "id BIGINT", "id").dtypes == [
        ("id", "bigint")
    ]
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "3",
        "upperBound": "90",
        "numPartitions": 4,
    }
    assert load_calls[-1] == {"dbtable": "trades", **partition_options}
    assert "hunter2" not in repr(database)
