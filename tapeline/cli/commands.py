"""CLI command handlers. A return value of None means success."""

from __future__ import annotations

import json
import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tapeline import files
from tapeline.jobs import (
    embedding_store,
    export,
    ingest,
    load_tests,
    monitoring,
    refresh,
)
from tapeline.jobs.vector_index import VectorIndex
from tapeline.operators.embeddings import VECTOR_COLUMNS, filter_usable_embeddings
from tapeline.operators.search import usable_probes
from tapeline.plans.catalog import named_queries, get_query_options
from tapeline.sinks.lake import Lake
from tapeline.sinks.topics import FileTopic, KafkaTopic
from tapeline.sources.jdbc import Database
from tapeline.sources.json_lines import read_log_export
from tapeline.sources.kafka import stream_kafka
from tapeline.sources.schemas import MARKET_EVENTS, MINUTE_AGGREGATES
from tapeline.sources.tables import (
    read_repartitioned,
    read_table,
    stream_table,
    resolve_table_path,
)
from tapeline.streaming.catalog import STREAM_JOBS
from tapeline.streaming.consumer import TopicConsumer
from tapeline.streaming.runner import StreamJob

LAKE_ENV_VAR = "TAPELINE_LAKE"
REFRESH_INTERVAL_ENV_VAR = "TAPELINE_REFRESH_EVERY"
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "TAPELINE_JDBC_USER",
    "password": "TAPELINE_JDBC_PASSWORD",
}


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    if not args.lake:
        raise ValueError(f"no table location: pass --lake or set {LAKE_ENV_VAR}")
    return Lake(spark, args.lake)


def _print_json(record: dict) -> None:
    print(json.dumps(record, sort_keys=True), flush=True)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.format(args.format).save(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_stream(job: StreamJob, sources: list[DataFrame], args: Namespace) -> None:
    job.state_partitions = args.state_partitions
    if args.every:
        job.start(*sources, every=args.every).awaitTermination()
    else:
        job.catch_up(*sources)


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Backfill the lake with trades and minute aggregates from a data directory or a database."""
    lake = _open_lake(spark, args)
    if args.jdbc:
        credentials = {
            key: os.environ[var]
            for key, var in JDBC_CREDENTIAL_ENV_VARS.items()
            if var in os.environ
        }
        database = Database(args.jdbc, credentials)
        trades_df = database.read(
            spark, args.events_table, MARKET_EVENTS, "ingested_at"
        )
        aggregates_df = database.read(
            spark, args.aggregates_table, MINUTE_AGGREGATES, "window_start"
        )
        lake.events.insert_absent(trades_df)
        lake.minute_aggregates.insert_absent(aggregates_df)
        return
    lake.events.insert_absent(read_table(spark, args.data, "market_events"))
    if files.exists(spark, resolve_table_path(spark, args.data, "minute_aggregates")):
        lake.minute_aggregates.insert_absent(
            read_table(spark, args.data, "minute_aggregates")
        )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic into the lake, recording metrics and periodically refreshing the rollup."""
    if args.kafka:
        records_df = stream_kafka(spark, args.kafka, args.topic, args.max_records)
    else:
        records_df = stream_table(spark, args.data, "topic_records", args.max_files)
    job = TopicConsumer(_open_lake(spark, args), args.name, args.refresh_every)
    _run_stream(job, [records_df], args)


def push(spark: SparkSession, args: Namespace) -> None:
    """Ingest trades from push requests, log and respond to each request, and route dead letters."""
    lake = _open_lake(spark, args)
    requests_df = read_repartitioned(spark, args.data, "push_requests")
    ingest.ingest_push(lake, requests_df)
    ingest.route_dead_letters(lake, requests_df)


def ingest_both(spark: SparkSession, args: Namespace) -> None:
    """Ingest trades from topic records and push requests, then refresh the minute aggregates."""
    lake = _open_lake(spark, args)
    records_df = read_repartitioned(spark, args.data, "topic_records")
    requests_df = read_repartitioned(spark, args.data, "push_requests")
    _print_json(
        {"affected_rows": ingest.ingest_and_refresh(lake, records_df, requests_df)}
    )


def refresh_rollup(spark: SparkSession, args: Namespace) -> int:
    """Refresh the minute aggregates and print the outcome as a single JSON log line."""
    try:
        with refresh.refresh_log(_print_json) as record:
            lake = _open_lake(spark, args)
            if not files.exists(spark, lake.events.path):
                raise FileNotFoundError(
                    f"there is no event table at {lake.events.path}"
                )
            if args.incremental or args.until:
                refreshed_df = refresh.refresh_incrementally(lake, args.until, args.at)
                record["affected_rows"] = refreshed_df.count()
            else:
                record["affected_rows"] = refresh.refresh_all(lake, args.at)
    except Exception:
        # The error is already logged; a traceback would leak the secrets redacted from the log line.
        return 1
    return 0


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the minute aggregate directories superseded by later refreshes."""
    for folder in _open_lake(spark, args).minute_aggregates.superseded():
        print(folder)


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Write the daily and weekly summaries of the minute aggregates."""
    lake = _open_lake(spark, args)
    refresh.write_daily_summary(lake, lake.minute_aggregates.read())
    refresh.write_weekly_summary(lake, lake.minute_aggregates.read())


def export_trades(spark: SparkSession, args: Namespace) -> None:
    """Append the trades ingested since the last export to the warehouse table."""
    export.export_events(_open_lake(spark, args), args.until)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored trades that satisfy the event contract to a topic."""
    lake = _open_lake(spark, args)
    topic = (
        KafkaTopic(args.kafka, args.topic)
        if args.kafka
        else FileTopic(lake, args.topic)
    )
    export.publish_events(lake, topic)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Build the typed log table and per-minute counters from service logs."""
    lake = _open_lake(spark, args)
    if args.json:
        logs_df = read_log_export(spark, args.json)
    else:
        logs_df = read_repartitioned(spark, args.data, "service_logs")
    monitoring.write_typed_logs(lake, logs_df)
    monitoring.write_counters(lake, logs_df)


def generate(spark: SparkSession, args: Namespace) -> int:
    """Generate an event file for each planned load test; fail if any run is rejected."""
    lake = _open_lake(spark, args)
    runs_df = read_table(spark, args.data, "load_runs")
    folder = load_tests.write_batch_files(lake, runs_df)
    rejected_count = lake.snapshots("refused_runs").read().count()
    _print_json({"folder": folder, "refused_runs": rejected_count})
    return int(rejected_count > 0)


def validate(spark: SparkSession, args: Namespace) -> int:
    """Validate load test event files and write their reports; fail if any file has errors."""
    lake = _open_lake(spark, args)
    runs_df = read_table(spark, args.data, "load_runs")
    if args.files:
        lines_df = load_tests.read_batch_files(spark, args.files)
    else:
        lines_df = read_table(spark, args.data, "batch_lines")
    failed_count = (
        load_tests.validate_batches(lake, runs_df, lines_df)
        .filter("status = 'error'")
        .count()
    )
    _print_json(
        {
            "failed_runs": failed_count,
            "reports": lake.snapshots("batch_reports").latest(),
        }
    )
    return int(failed_count > 0)


def validate_file(spark: SparkSession, args: Namespace) -> int:
    """Validate one JSON Lines event file and print its report; fail if it has errors."""
    lake = Lake(spark, args.lake)
    runs_df, lines_df = load_tests.read_single_run(
        spark, args.file, args.size, args.prefix_timestamp
    )
    result = load_tests.validate_batches(lake, runs_df, lines_df).first()
    for line in spark.read.text(
        lake.snapshots("batch_reports").latest()
    ).toLocalIterator():
        print(line.value)
    return int(result.status != "ok")


def embed(spark: SparkSession, args: Namespace) -> None:
    """Load an embedding feed into the store if given; otherwise compute missing trade embeddings."""
    lake = _open_lake(spark, args)
    if args.data:
        embedding_store.load_feed(lake, read_table(spark, args.data, "embedding_feed"))
    else:
        embedding_store.embed_pending(lake)


def index(spark: SparkSession, args: Namespace) -> None:
    """Build the search index over the embedding store, unless it is up to date."""
    lake = _open_lake(spark, args)
    vectors_df = filter_usable_embeddings(lake.embeddings.read()).select(
        *VECTOR_COLUMNS
    )
    vector_index = VectorIndex.of(lake.search_index, vectors_df)
    _print_json(
        {"folder": vector_index.folder, "lists": vector_index.centres.list_count}
    )


def search(spark: SparkSession, args: Namespace) -> None:
    """Search the stored index for the nearest neighbors of the query vectors in a data directory."""
    probes_df = usable_probes(read_table(spark, args.data, "search_probes"))
    vector_index = VectorIndex.open(_open_lake(spark, args).search_index)
    _write_or_show(vector_index.nearest(probes_df, args.k, args.recall), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files as they arrive in a data directory."""
    job = STREAM_JOBS[args.name](_open_lake(spark, args))
    sources = [
        stream_table(spark, args.data, table, args.max_files) for table in job.reads
    ]
    _run_stream(job, sources, args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and show or write its result."""
    query_fn = named_queries()[args.name]
    defaults = get_query_options(query_fn)
    options = {"out": args.lake} if "out" in defaults else {}
    for name, _, raw_value in (pair.partition("=") for pair in args.set):
        if name not in defaults:
            raise ValueError(
                f"{args.name} has no option {name!r}; it has {sorted(defaults)}"
            )
        options[name] = (
            raw_value if defaults[name] is None else type(defaults[name])(raw_value)
        )
    _write_or_show(query_fn(spark, args.data, **options), args)
