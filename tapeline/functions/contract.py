"""Trade event data contract: accepted field formats, parsing and serialization."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.clock import MICROS_PER_SECOND, MINUTE, to_micros
from tapeline.functions.decimals import AMOUNT_TYPE

# Wire format: schema version, the only supported event type, fields and topics.
SCHEMA_VERSION = "1.0"
EVENT_TYPE = "trade"
FIELDS = (
    "schema_version",
    "event_id",
    "symbol",
    "event_type",
    "price",
    "quantity",
    "event_timestamp",
)
STREAM_TOPIC = "market.events.raw"
PUSH_TOPIC = "market-events-raw"

# Epoch values above this magnitude are interpreted as milliseconds instead of seconds.
MAX_EPOCH_SECONDS = 20_000_000_000

_POSITIVE_NUMBER_PATTERN = (
    r"^\s*+\+?(?=[0.]*+[1-9])(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
)
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)


def strip_digit_separators(text: Column) -> Column:
    """Remove underscores between digits, so ``1_200`` becomes ``1200``.

    Other underscores are left in place and fail validation later.
    """
    stripped = F.regexp_replace(text, r"(?<=\d)_(?=\d)", "")
    return F.when(text.contains("_"), stripped).otherwise(text)


def is_positive_number(text: Column) -> Column:
    """Check whether a string is a positive decimal number, based on its digits before rounding."""
    return text.rlike(_POSITIVE_NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse a positive number, rounding to eight decimal places. Return null on overflow."""
    # Range-check as a double first, because a decimal cast would expand extreme exponents.
    as_double = text.try_cast("double")
    return F.when(as_double < 1e-9, F.lit(0).cast(AMOUNT_TYPE)).when(
        as_double < 1e11, text.try_cast(AMOUNT_TYPE)
    )


def extract_iso_zone(text: Column) -> Column:
    """Extract the zone of an ISO-8601 timestamp: empty if omitted, null if the format is invalid."""
    return F.get(F.regexp_extract_all(text, F.lit(_ISO_TIMESTAMP_PATTERN), 1), 0)


def parse_timestamp_micros(text: Column, zone: Column) -> Column:
    """Parse an epoch integer or ISO-8601 string into epoch microseconds.

    ``zone`` must be the result of ``extract_iso_zone(text)``.
    """
    return F.when(zone.isNotNull(), _iso_to_micros(text, zone)).when(
        text.rlike(_INTEGER_PATTERN), _epoch_to_micros(text.try_cast("bigint"))
    )


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = (micros >= to_micros(datetime.min)) & (micros <= to_micros(datetime.max))
    return F.when(in_range, F.timestamp_micros(micros))


def _iso_to_micros(text: Column, zone: Column) -> Column:
    length = F.octet_length(text) - F.octet_length(zone)
    padding = F.substr(F.lit("0000-00-00T00:00:00"), length + 1)
    as_utc = F.concat(F.substr(text, F.lit(1), length), padding, F.lit("Z")).try_cast(
        "timestamp"
    )
    parsed_offset = zone.cast("interval hour to minute").cast("bigint")
    offset_minutes = F.when(F.octet_length(zone) > 1, parsed_offset).otherwise(0)
    return F.unix_micros(as_utc) - offset_minutes * (MINUTE * MICROS_PER_SECOND)


def _epoch_to_micros(epoch_value: Column) -> Column:
    is_seconds = epoch_value.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.try_multiply(
        epoch_value, F.when(is_seconds, MICROS_PER_SECOND).otherwise(1000)
    )


def format_amount(amount: Column) -> Column:
    """Format an amount with eight decimal places, never in scientific notation."""
    # With ANSI mode off, a plain cast would format 0.00000001 as 1E-8.
    return amount.try_cast("string")


def serialize_event(
    event_id: Column,
    symbol: Column,
    price: Column,
    quantity: Column,
    event_timestamp: Column,
) -> Column:
    """Serialize a trade as compact JSON. All values must already be strings."""
    values = (F.lit(SCHEMA_VERSION), event_id, symbol, F.lit(EVENT_TYPE))
    values += (price, quantity, event_timestamp)
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in zip(FIELDS, values)))
    )


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the names of the checks that evaluate to false or null, in input order."""
    failures = [
        F.when(condition, None).otherwise(name) for name, condition in checks.items()
    ]
    # Unlike ``array_compact``, ``concat_ws`` and ``split`` support whole-stage code generation.
    failed_names = F.split(F.concat_ws(",", *failures), ",")
    return F.when(reduce(and_, checks.values()), F.array()).otherwise(failed_names)
