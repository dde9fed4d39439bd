"""Subcommand and argument definitions for the CLI."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from tapeline import __version__
from tapeline.cli import commands
from tapeline.functions.contract import PUSH_TOPIC, STREAM_TOPIC
from tapeline.operators.load_batches import ALLOWED_SIZES
from tapeline.plans.catalog import named_queries
from tapeline.streaming.catalog import STREAM_JOBS
from tapeline.streaming.consumer import TopicConsumer

Command = Callable[[SparkSession, Namespace], int | None]
AddCommand = Callable[[str, Command], ArgumentParser]


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its handler function."""
    parser = ArgumentParser(
        prog="tapeline", description="Market trade events on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        default_lake = os.environ.get(commands.LAKE_ENV_VAR)
        subparser.add_argument(
            "--lake", default=default_lake, help="folder of the maintained tables"
        )
        return subparser

    for add_command_group in (
        _add_ingest_commands,
        _add_maintenance_commands,
        _add_load_test_commands,
        _add_query_commands,
    ):
        add_command_group(add_command)
    return parser


def _add_data_argument(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--data", required=True, help="folder of the input tables")
    return parser


def _add_data_or_source_arguments(
    parser: ArgumentParser, flag: str, metavar: str, description: str
) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the input tables")
    source_group.add_argument(flag, metavar=metavar, help=f"read {description} instead")
    return parser


def _add_trigger_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--every", help="such as '10 seconds'; without it, catch up and stop"
    )
    parser.add_argument(
        "--max-files", type=int, help="most input files per micro-batch"
    )
    parser.add_argument("--state-partitions", type=int, help="fixed at the first start")
    return parser


def _add_output_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--output", help="a new folder for the whole result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json"))
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    return parser


def _add_ingest_commands(command: AddCommand) -> None:
    adopt = _add_data_or_source_arguments(
        command("adopt", commands.adopt), "--jdbc", "URL", "a database"
    )
    adopt.add_argument("--events-table", default="bronze.market_events")
    adopt.add_argument(
        "--aggregates-table", default="silver.market_event_minute_aggregates"
    )

    consume = _add_trigger_arguments(command("consume", commands.consume))
    _add_data_or_source_arguments(consume, "--kafka", "SERVERS", "a Kafka topic")
    consume.add_argument("--topic", default=STREAM_TOPIC)
    consume.add_argument(
        "--max-records", type=int, help="most Kafka records per micro-batch"
    )
    consume.add_argument(
        "--name", default=TopicConsumer.name, help="a new name starts over"
    )
    consume.add_argument(
        "--refresh-every",
        default=os.environ.get(commands.REFRESH_INTERVAL_ENV_VAR),
        help="messages between refreshes; anything but a positive integer means 25",
    )

    _add_data_argument(command("push", commands.push))
    _add_data_argument(command("ingest", commands.ingest_both))
    stream = _add_trigger_arguments(
        _add_data_argument(command("stream", commands.stream))
    )
    stream.add_argument("name", choices=sorted(STREAM_JOBS))


def _add_maintenance_commands(command: AddCommand) -> None:
    refresh = command("refresh", commands.refresh_rollup)
    refresh.add_argument(
        "--incremental", action="store_true", help="only touched windows"
    )
    refresh.add_argument("--at", help="the run time in ISO-8601; by default now")
    refresh.add_argument(
        "--until", help="ingest time to stop before; implies --incremental"
    )
    command("superseded", commands.superseded)

    command("summarize", commands.summarize)
    export = command("export", commands.export_trades)
    export.add_argument("--until", help="ingest time to stop before")

    publish = command("publish", commands.publish)
    publish.add_argument("--topic", default=PUSH_TOPIC)
    publish.add_argument(
        "--kafka", metavar="SERVERS", help="by default the lake's outbox table"
    )

    _add_data_or_source_arguments(
        command("monitor", commands.monitor), "--json", "FOLDER", "a JSON-lines export"
    )
    command("embed", commands.embed).add_argument(
        "--data", help="folder that holds embedding_feed"
    )
    command("index", commands.index)


def _add_load_test_commands(command: AddCommand) -> None:
    _add_data_argument(command("generate", commands.generate))
    validate = _add_data_argument(command("validate", commands.validate))
    validate.add_argument(
        "--files", help="a folder from 'generate'; by default batch_lines"
    )

    validate_file = command("validate-file", commands.validate_file)
    validate_file.add_argument("file")
    validate_file.add_argument(
        "--size", type=int, required=True, help=f"one of {ALLOWED_SIZES}"
    )
    validate_file.add_argument(
        "--prefix-timestamp", required=True, metavar="YYYYMMDDHHMMSS"
    )


def _add_query_commands(command: AddCommand) -> None:
    query = _add_output_arguments(_add_data_argument(command("query", commands.query)))
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="name", help="see 'list'"
    )
    query.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")

    search = _add_output_arguments(
        _add_data_argument(command("search", commands.search))
    )
    search.add_argument("-k", type=int, default=10, help="matches per probe")
    search.add_argument(
        "--recall", type=float, default=0.95, help="share to aim for; 1 is exact"
    )
