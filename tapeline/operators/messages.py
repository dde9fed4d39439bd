"""Parse, validate and serialize trade event messages."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions import contract
from tapeline.functions.clock import format_iso_timestamp
from tapeline.functions.documents import (
    evaluate_once,
    is_object,
    json_type,
    get_field,
    get_string_field,
    with_parsed_json,
)

# Event contract rules for stored trades. Column types enforce the remaining constraints.
_PUBLISHING_RULES = {
    "event_id": "event_id != ''",
    "event_type": f"event_type = '{contract.EVENT_TYPE}'",
    "price": "price > 0",
    "quantity": "quantity > 0",
    "symbol": "symbol != ''",
}


def apply_contract(df: DataFrame) -> DataFrame:
    """Extract the event fields from the ``document`` column and validate them against the contract.

    Adds the seven typed fields and ``broken_fields``, the sorted names of the invalid ones. The
    value of an invalid field is undefined. A valid amount that overflows its type is null.
    """
    parsed = df
    for step in _parsing_steps():
        parsed = parsed.withColumns(step)
    checked = evaluate_once(
        evaluate_once(parsed, **_typed_fields()), broken_fields=_broken_fields()
    )
    return checked.select(*df.columns, *contract.FIELDS, "broken_fields")


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    # Read both JSON numbers and strings as text; no other JSON type parses as a number or timestamp.
    amount_fields = ("price", "quantity")
    raw_timestamp = F.col("_event_timestamp")
    return [
        {
            f"_{name}": get_field("document", name, "string")
            for name in (*amount_fields, "event_timestamp")
        },
        {
            f"_{name}": contract.strip_digit_separators(F.col(f"_{name}"))
            for name in amount_fields
        },
        {"_zone": contract.extract_iso_zone(raw_timestamp)},
        {"_micros": contract.parse_timestamp_micros(raw_timestamp, F.col("_zone"))},
    ]


@cache
def _typed_fields() -> dict[str, Column]:
    def parse_constant_field(name: str, expected: str) -> Column:
        is_valid = (get_string_field("document", name) == expected) | get_field(
            "document", name
        ).isNull()
        return F.when(is_valid, expected)

    def is_positive(name: str) -> Column:
        amount_text = F.col(f"_{name}")
        overflows_double = (amount_text == "Infinity") & get_string_field(
            "document", name
        ).isNull()
        return contract.is_positive_number(amount_text) | overflows_double

    return {
        "schema_version": parse_constant_field(
            "schema_version", contract.SCHEMA_VERSION
        ),
        "event_id": get_string_field("document", "event_id"),
        "symbol": get_string_field("document", "symbol"),
        "event_type": parse_constant_field("event_type", contract.EVENT_TYPE),
        "price": contract.parse_amount(F.col("_price")),
        "quantity": contract.parse_amount(F.col("_quantity")),
        "event_timestamp": contract.micros_to_timestamp(F.col("_micros")),
        "_price_positive": is_positive("price"),
        "_quantity_positive": is_positive("quantity"),
    }


@cache
def _broken_fields() -> Column:
    rules = {
        "event_id": "event_id != ''",
        "event_timestamp": "event_timestamp IS NOT NULL",
        "event_type": "event_type IS NOT NULL",
        "price": "_price_positive",
        "quantity": "_quantity_positive",
        "schema_version": "schema_version IS NOT NULL",
        "symbol": "symbol != ''",
    }
    return contract.failed_checks({name: F.expr(rule) for name, rule in rules.items()})


def validate(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Decode and validate a binary message column. Malformed messages never fail the job.

    Adds the typed fields from ``apply_contract``, ``raw_payload`` (the decoded text) and
    ``fault``: null for a valid message, otherwise the first that applies of ``bad_utf8``,
    ``bad_json``, ``not_object``, ``contract`` and ``overflow``. ``broken_fields`` is null unless
    ``fault`` is ``contract``.
    """
    decoded = df.withColumn(
        "raw_payload", F.try_validate_utf8(F.col(payload_col).cast("string"))
    )
    validated = apply_contract(with_parsed_json(decoded, "raw_payload", "document"))
    overflow_fault = F.expr("IF(price IS NULL OR quantity IS NULL, 'overflow', NULL)")
    fault = (
        F.when(F.size("broken_fields") == 0, overflow_fault)
        .when(F.expr(f"raw_payload IS NULL AND {payload_col} IS NOT NULL"), "bad_utf8")
        .when(F.isnull("document"), "bad_json")
        .when(is_object("document"), "contract")
        .otherwise("not_object")
    )
    return (
        validated.withColumn("fault", fault)
        .withColumn(
            "broken_fields", F.expr("IF(fault = 'contract', broken_fields, NULL)")
        )
        .drop("document")
    )


def validation_results(records: DataFrame) -> DataFrame:
    """Return the typed fields or the rejection reason for each topic record."""
    return validate(records).selectExpr(
        "partition_id",
        "record_offset",
        "fault",
        "array_join(broken_fields, ',') AS broken_fields",
        *(f"IF(fault IS NULL, {name}, NULL) AS {name}" for name in contract.FIELDS),
    )


def fault_explanation() -> Column:
    """Build the error message for ``fault``. It names fields but never includes payload data."""
    return F.expr("""
        CASE fault
            WHEN 'bad_utf8' THEN 'the message is not UTF-8 text'
            WHEN 'bad_json' THEN 'the message is not valid JSON'
            WHEN 'not_object' THEN 'the message is not a JSON object'
            WHEN 'contract' THEN 'invalid or missing fields: ' || array_join(broken_fields, ', ')
            WHEN 'overflow' THEN 'the price or quantity is too large to store'
        END""")


def _is_publishable() -> Column:
    return F.expr(" AND ".join(_PUBLISHING_RULES.values()))


def serialize(events: DataFrame) -> DataFrame:
    """Serialize each stored trade that meets the event contract to compact JSON."""
    message = contract.serialize_event(
        F.col("event_id"),
        F.col("symbol"),
        contract.format_amount(F.col("price")),
        contract.format_amount(F.col("quantity")),
        format_iso_timestamp("event_timestamp"),
    )
    return events.filter(_is_publishable()).select("event_id", message.alias("message"))


def unpublishable_events(events: DataFrame) -> DataFrame:
    """Return the stored trades that ``serialize`` filters out, listing their invalid fields."""
    rules = {name: F.expr(rule) for name, rule in _PUBLISHING_RULES.items()}
    rejected = events.filter(~_is_publishable()).drop("raw_payload")
    return rejected.withColumn("broken_fields", contract.failed_checks(rules))


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Count top-level payload keys by source and JSON type, with first and last seen times."""
    payload_fields = with_parsed_json(events, "raw_payload", "document").select(
        "source_topic",
        "ingested_at",
        F.explode(get_field("document", as_type="map<string,variant>")).alias(
            "field_name", "value"
        ),
    )
    return (
        payload_fields.groupBy(
            "source_topic", "field_name", json_type("value").alias("json_type")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("in_contract", F.col("field_name").isin(*contract.FIELDS))
    )
