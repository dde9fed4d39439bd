"""Generate load test event files and validate them before publishing."""

from __future__ import annotations

import string
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions import contract
from tapeline.functions.clock import (
    timestamp_literal,
    format_iso_timestamp,
    add_seconds,
)
from tapeline.functions.decimals import AMOUNT_TYPE
from tapeline.functions.documents import (
    evaluate_once,
    is_object,
    get_field,
    get_string_field,
    with_parsed_json,
)
from tapeline.operators.messages import apply_contract
from tapeline.session import get_parallelism

# Load test settings: event ID prefix, allowed sizes, base price per symbol, and start time.
ID_PREFIX = "loadtest-"
ALLOWED_SIZES = (100, 1000, 5000)
BASE_PRICES = {"BTCUSDT": 67500, "ETHUSDT": 3200, "SOLUSDT": 150}
FIRST_TRADE_AT = "2026-01-01T00:00:00Z"


def run_prefix() -> Column:
    """Build the prefix shared by all event IDs in a run."""
    return F.expr(
        f"concat('{ID_PREFIX}', expected_size, '-', prefix_timestamp, '-') AS prefix"
    )


def has_valid_size() -> Column:
    """Check whether a run's ``expected_size`` is in ``ALLOWED_SIZES``."""
    return F.col("expected_size").isin(*ALLOWED_SIZES)


def has_valid_timestamp() -> Column:
    """Check whether a run's ``prefix_timestamp`` is exactly 14 digits."""
    return F.col("prefix_timestamp").rlike(r"^\d{14}\z")


def argument_errors() -> Column:
    """Return an array with one error message per invalid run argument."""
    sizes = " or ".join(map(str, ALLOWED_SIZES))
    return contract.failed_checks(
        {
            f"expected_size must be {sizes}": has_valid_size(),
            "prefix_timestamp must be 14 digits": has_valid_timestamp(),
        }
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Return runs with valid arguments, along with their event ID prefix."""
    valid_runs = runs.filter(F.size(argument_errors()) == 0)
    return valid_runs.select("run_id", "expected_size", run_prefix())


def refused_runs(runs: DataFrame) -> DataFrame:
    """Return runs with invalid arguments, along with their validation ``errors``."""
    return runs.withColumn("errors", argument_errors()).filter(F.size("errors") > 0)


def _expected_id() -> Column:
    return F.expr("prefix || lpad(position, greatest(5, length(position)), '0')")


def _planned_positions(runs: DataFrame) -> DataFrame:
    # Repartition before exploding so each run stays in one task and events are not shuffled.
    repartitioned = filter_valid_runs(runs).repartition(
        get_parallelism(runs.sparkSession), "run_id"
    )
    return repartitioned.withColumn(
        "position", F.expr("explode(sequence(1L, expected_size))")
    )


def generate_events(runs: DataFrame) -> DataFrame:
    """Generate events one second apart for each valid run.

    Symbols are assigned round-robin. Price and quantity increase over a repeating 100-step cycle.
    """
    markets = [
        f"('{symbol}' AS symbol, {price} AS base)"
        for symbol, price in BASE_PRICES.items()
    ]
    with_steps = _planned_positions(runs).selectExpr(
        "*",
        f"array({', '.join(markets)})[int((position - 1) % {len(markets)})] AS market",
        "int((position - 1) % 100) AS step",
    )
    return with_steps.select(
        "run_id",
        "position",
        F.lit(contract.SCHEMA_VERSION).alias("schema_version"),
        _expected_id().alias("event_id"),
        "market.symbol",
        F.lit(contract.EVENT_TYPE).alias("event_type"),
        F.expr(f"CAST(market.base + 0.01 * step AS {AMOUNT_TYPE}) AS price"),
        F.expr(f"CAST(0.01 + 0.001 * step AS {AMOUNT_TYPE}) AS quantity"),
        add_seconds(timestamp_literal(FIRST_TRADE_AT), F.col("position") - 1).alias(
            "event_timestamp"
        ),
    )


def file_lines(events: DataFrame) -> DataFrame:
    """Serialize generated events as ordered lines for each run's file."""
    line = contract.serialize_event(
        F.col("event_id"),
        F.col("symbol"),
        F.expr("string(CAST(price AS DECIMAL(12,2)))"),
        F.expr("string(CAST(quantity AS DECIMAL(13,3)))"),
        format_iso_timestamp("event_timestamp", "+00:00"),
    )
    return events.sortWithinPartitions("run_id", "position").select(
        "run_id", line.alias("line")
    )


def _line_chunk() -> Column:
    """Assign lines to chunks of 4,096 so a large file can be split across tasks."""
    return F.shiftright("line_no", 12)


def is_non_blank() -> Column:
    """Check whether a line contains anything other than ASCII whitespace."""
    return F.col("line_text").rlike(r"\S")


def _number_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Number the non-blank lines of each valid run. Blank lines get a null ``position``."""
    chunk_keys = ["run_id", "stretch"]
    chunked = lines.withColumns(
        {"stretch": _line_chunk(), "filled": is_non_blank().cast("int")}
    )
    run_window = Window.partitionBy("run_id").orderBy("stretch")
    preceding = run_window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_offsets = (
        chunked.groupBy(*chunk_keys)
        .agg(F.sum("filled").alias("filled"))
        .select(
            *chunk_keys,
            F.zeroifnull(F.sum("filled").over(preceding)).alias("filled_before"),
        )
        .join(filter_valid_runs(runs).select("run_id", "prefix"), "run_id")
    )
    position_in_chunk = F.sum("filled").over(
        Window.partitionBy(*chunk_keys).orderBy("line_no")
    )
    # Shuffle and sort the text once for the window, the join and downstream parsing.
    return (
        chunked.repartition(get_parallelism(lines.sparkSession), *chunk_keys)
        .withColumn("within", F.when(F.col("filled") == 1, position_in_chunk))
        .join(chunk_offsets.hint("merge"), chunk_keys)
        .selectExpr(*lines.columns, "prefix", "filled_before + within AS position")
    )


def _parse_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Number lines, parse them into ``document``, and extract ``line_id`` from JSON objects."""
    parsed = with_parsed_json(_number_lines(runs, lines), "line_text", "document")
    line_id = F.coalesce(
        get_string_field("document", "event_id"), F.when(is_object("document"), "")
    )
    return evaluate_once(parsed, line_id=line_id)


def check_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each line of the valid runs and list its failed checks in ``failed``.

    Invalid lines also get ``expected`` and ``found`` maps, keyed by check name.
    """
    validated = apply_contract(_parse_lines(runs, lines))
    checked_lines = evaluate_once(validated, failed=_failed_checks())
    allowed_symbol = F.when(F.col("symbol").isin(*BASE_PRICES), F.col("symbol")).alias(
        "symbol"
    )
    key_cols = ("run_id", "line_no", "position")
    return checked_lines.select(
        *key_cols, "line_id", allowed_symbol, "failed", *_compared_values()
    )


@cache
def _compared_values() -> list[Column]:
    def get_as_string(key: str) -> Column:
        return get_field("document", key, "string")

    comparisons = {
        "wrong_id": (_expected_id(), F.col("line_id")),
        "wrong_version": (
            F.lit(contract.SCHEMA_VERSION),
            get_as_string("schema_version"),
        ),
        "wrong_type": (F.lit(contract.EVENT_TYPE), get_as_string("event_type")),
        "wrong_symbol": (F.lit(",".join(BASE_PRICES)), get_as_string("symbol")),
        "contract": (F.lit(None), F.array_join("broken_fields", ",")),
    }
    check_names = F.lit(list(comparisons))
    return [
        F.when(
            F.size("failed") > 0, F.map_from_arrays(check_names, F.array(*values))
        ).alias(name)
        for name, values in zip(("expected", "found"), zip(*comparisons.values()))
    ]


@cache
def _failed_checks() -> Column:
    empty_values = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
    field_checks = {
        "wrong_id": F.col("line_id") == _expected_id(),
        "wrong_version": get_string_field("document", "schema_version")
        == contract.SCHEMA_VERSION,
        "wrong_type": get_string_field("document", "event_type") == contract.EVENT_TYPE,
        "wrong_symbol": F.col("symbol").isin(*BASE_PRICES),
        "no_timestamp": ~F.to_json(get_field("document", "event_timestamp")).isin(
            *empty_values
        ),
        "contract": F.size("broken_fields") == 0,
    }
    return (
        F.when(F.isnotnull("line_id"), contract.failed_checks(field_checks))
        .when(F.isnull("position"), F.array())
        .otherwise(F.expr("array(IF(document IS NULL, 'bad_json', 'not_object'))"))
    )


def violations(checked_lines: DataFrame) -> DataFrame:
    """Return one row per line and failed check."""
    return checked_lines.select(
        "run_id", "position", "line_no", F.explode("failed").alias("check_name")
    )


def outgoing_messages(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert the non-blank lines of valid runs to trimmed messages keyed by run and position."""
    return (
        _number_lines(runs, lines)
        .filter("position IS NOT NULL")
        .select(
            F.concat_ws("/", "run_id", "position").alias("key"),
            F.btrim("line_text", F.lit(string.whitespace)).alias("value"),
        )
    )


def sent_messages(topic_rows: DataFrame) -> DataFrame:
    """Select messages produced by ``outgoing_messages`` and parse run and position from the key."""
    return topic_rows.filter(
        F.col("key").cast("string").rlike(r"^-?\d+/\d+\z")
    ).selectExpr(
        "bigint(split_part(string(key), '/', 1)) AS run_id",
        "bigint(split_part(string(key), '/', 2)) AS position",
        "topic",
        "string(value) AS message",
        "string(key) AS message_id",
    )


def with_event_id(messages: DataFrame) -> DataFrame:
    """Add the ``event_id`` parsed from each ``message``."""
    parsed = with_parsed_json(messages, "message", "document")
    return parsed.withColumn("event_id", get_string_field("document", "event_id")).drop(
        "document"
    )


def audit_ids(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Find missing, unexpected, duplicate or misplaced event IDs in each valid run."""
    expected = _planned_positions(runs).select(
        "run_id",
        _expected_id().alias("event_id"),
        F.col("position").alias("expected_position"),
    )
    observed = (
        _parse_lines(runs, lines)
        .filter("line_id IS NOT NULL")
        .groupBy("run_id", F.col("line_id").alias("event_id"))
        .agg(
            F.count("*").alias("occurrences"), F.min("position").alias("first_position")
        )
    )
    return (
        expected.join(observed, ["run_id", "event_id"], "full")
        .selectExpr(
            "run_id",
            "event_id",
            """CASE WHEN occurrences IS NULL THEN 'missing'
                    WHEN expected_position IS NULL THEN 'unexpected'
                    WHEN occurrences > 1 THEN 'duplicate'
                    WHEN first_position != expected_position THEN 'misplaced' END AS finding""",
            "zeroifnull(occurrences) AS occurrences",
            "expected_position",
            "first_position",
        )
        .filter("finding IS NOT NULL")
    )
