"""Parse HTTP push envelopes and derive response codes and worker logs."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import format_iso_timestamp, utc_date
from tapeline.functions.contract import PUSH_TOPIC
from tapeline.functions.documents import (
    evaluate_once,
    is_object,
    get_field,
    to_sorted_json,
    get_string_field,
    with_parsed_json,
)
from tapeline.operators import messages
from tapeline.operators.logs import WORKER

# Client errors (HTTP 400). All other faults are processing failures (HTTP 500).
BAD_REQUEST_FAULTS = ("bad_body", "no_message", "no_data", "bad_base64")


def unwrap_envelopes(requests: DataFrame) -> DataFrame:
    """Add each request's decoded ``payload`` or ``envelope_fault``, plus its delivery metadata."""
    parsed = with_parsed_json(requests, "body", "envelope")
    encoded = parsed.withColumn("_data", get_string_field("envelope", "message.data"))
    decoded = evaluate_once(encoded, payload=_decode_strict_base64(F.col("_data")))
    return decoded.withColumns(_delivery_details()).drop("envelope", "_data")


def _decode_strict_base64(text: Column) -> Column:
    # Spark's decoder tolerates whitespace and missing padding; both are invalid in an envelope.
    is_valid = (F.octet_length(text) % 4 == 0) & text.rlike(r"^[A-Za-z0-9+/]*+={0,2}\z")
    return F.when(is_valid, F.unbase64(text))


@cache
def _delivery_details() -> dict[str, Column]:
    fault = (
        F.when(F.isnotnull("payload"), None)
        .when(F.isnull("envelope"), "bad_body")
        .when(~is_object("envelope"), "body_not_object")
        .when(~is_object("envelope", "message"), "no_message")
        .when(get_field("envelope", "message.data", "string").isNull(), "no_data")
        .otherwise("bad_base64")
    )
    return {
        "envelope_fault": fault,
        "message_id": get_string_field("envelope", "message.messageId"),
        "publish_time": get_string_field("envelope", "message.publishTime"),
        "subscription": get_string_field("envelope", "subscription"),
    }


def envelope_report(requests: DataFrame) -> DataFrame:
    """Report each envelope's contents or parse error without validating the message itself."""
    return unwrap_envelopes(requests).selectExpr(
        "request_id",
        "envelope_fault",
        "message_id",
        "publish_time",
        "subscription",
        "CAST(octet_length(payload) AS BIGINT) AS data_bytes",
        "try_validate_utf8(CAST(payload AS STRING)) AS data_text",
    )


def validate(requests: DataFrame) -> DataFrame:
    """Unwrap and validate requests. In ``fault``, envelope errors override message errors."""
    validated = messages.validate(unwrap_envelopes(requests))
    return validated.withColumn("fault", F.coalesce("envelope_fault", "fault"))


def outcomes(deliveries: DataFrame) -> DataFrame:
    """Return the HTTP response for each validated request. Duplicates are acknowledged as usual."""
    fault = F.col("fault")
    status_code = (
        F.when(fault.isNull(), 200)
        .when(fault.isin(*BAD_REQUEST_FAULTS), 400)
        .otherwise(500)
    )
    return deliveries.select(
        "request_id",
        status_code.alias("outcome_code"),
        _status(),
        "fault",
        F.when(fault.isNull(), F.col("event_id")).alias("event_id"),
    )


def _status() -> Column:
    return F.expr("IF(fault IS NULL, 'ok', 'error') AS status")


def log_records(deliveries: DataFrame, processing_time_ms: float = 0.0) -> DataFrame:
    """Build a worker log record for each push delivery with a valid envelope.

    Messages are processed in batches, so ``processing_time_ms`` is a caller-supplied mean per message.
    """
    meets_contract = "fault IS NULL OR fault = 'overflow'"
    return deliveries.filter("envelope_fault IS NULL").select(
        "request_id",
        F.lit(WORKER.name).alias("service"),
        F.lit(WORKER.component).alias("component"),
        F.lit(WORKER.operation).alias("operation"),
        F.lit(PUSH_TOPIC).alias("source_topic"),
        F.col("arrived_at").alias("timestamp_utc"),
        _status(),
        F.col("fault").alias("error_type"),
        messages.fault_explanation().alias("error_message"),
        F.expr(f"IF({meets_contract}, event_id, NULL) AS event_id"),
        F.expr(f"IF({meets_contract}, symbol, NULL) AS symbol"),
        F.lit(float(processing_time_ms)).alias("processing_time_ms"),
    )


def log_lines(records: DataFrame) -> DataFrame:
    """Return each log record's UTC date and JSON line, with sorted keys.

    The ``error_*`` keys are omitted for successful deliveries.
    """
    fields = {name: F.col(name) for name in records.columns}
    fields["timestamp_utc"] = format_iso_timestamp("timestamp_utc", "+00:00")
    success_fields = {
        name: value for name, value in fields.items() if not name.startswith("error_")
    }
    line = F.when(F.col("status") == "ok", to_sorted_json(**success_fields))
    day = utc_date("timestamp_utc").alias("day")
    return records.select(
        "request_id", day, line.otherwise(to_sorted_json(**fields)).alias("line")
    )
