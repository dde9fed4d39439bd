"""Match log entries to services and parse log lines into typed fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.documents import (
    get_integer_field,
    get_number_field,
    pushdown_barrier,
    get_string_field,
    with_parsed_json,
)


@dataclass(frozen=True)
class Service:
    """Identifiers that match a service's log lines, and its ``source`` label in reports."""

    source: str
    resource_type: str
    name: str
    component: str
    operation: str

    def hosts(self, any_deployment: bool = False) -> Column:
        """Check whether an entry comes from the service's resource, without parsing it."""
        type_match = F.col("resource_type") == self.resource_type
        return (
            type_match
            if any_deployment
            else type_match & (F.col("resource_name") == self.name)
        )

    def wrote(self, any_deployment: bool = False) -> Column:
        """Check whether a parsed line matches the service's resource, name and operation."""
        operation_match = (F.col("service") == self.name) & (
            F.col("operation") == self.operation
        )
        return self.hosts(any_deployment) & operation_match


# Identifiers of the deployed services in the log store.
WORKER = Service(
    source="worker",
    resource_type="cloud_run_revision",
    name="pubsub-worker",
    component="pubsub-worker",
    operation="process_message",
)
REFRESH = Service(
    source="refresh",
    resource_type="cloud_run_job",
    name="silver-refresh-job",
    component="silver-refresh",
    operation="refresh_market_event_minute_aggregates",
)
CONSUMER_RESOURCE = "topic-consumer"
PUSH_ROUTE = "/pubsub/push"

SERVICES = (WORKER, REFRESH)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


@cache
def _line_fields() -> dict[str, Column]:
    names = (
        "service",
        "operation",
        "status",
        "event_id",
        "symbol",
        "source_topic",
        "error_type",
    )
    return {
        **{name: get_string_field("line", name) for name in names},
        "error_message": F.coalesce(
            get_string_field("line", "error_message"), get_string_field("line", "error")
        ),
        "processing_time_ms": get_number_field("line", "processing_time_ms"),
        "processing_lag_seconds": get_number_field("line", "processing_lag_seconds"),
        "record_offset": get_integer_field("line", "offset"),
        "affected_rows": get_integer_field("line", "affected_rows"),
    }


def with_fields(entries: DataFrame) -> DataFrame:
    """Add ``is_structured`` and typed log fields, using one schema for all services.

    A field is null if the line is not a JSON object, or the value is missing or of the wrong type.
    Each line is parsed once, and fields that a query does not use are pruned.
    """
    # Skip plain text lines because failed parses are much slower than successful ones.
    json_text = F.expr(
        r"IF(startswith(ltrim(' \t\r\n', line_text), '{'), line_text, NULL)"
    )
    parsed = with_parsed_json(
        entries.withColumn("_braced", json_text), "_braced", "line"
    )
    typed = parsed.withColumns({"is_structured": F.isnotnull("line"), **_line_fields()})
    return typed.drop("_braced", "line")


def may_contain(keyword: str) -> Column:
    """Build a prefilter that avoids parsing lines that cannot contain the keyword."""
    text = F.col("line_text")
    return text.contains(keyword) | text.contains("\\u")


def _source_label(services: Sequence[Service]) -> Column:
    return F.coalesce(
        *(F.when(service.wrote(), service.source) for service in services)
    )


def service_lines(
    entries: DataFrame, services: Sequence[Service], *fields: Column | str
) -> DataFrame:
    """Return deduplicated log lines for the given services.

    The output columns are ``log_id``, ``logged_at``, ``source`` and the requested ``fields``.
    """
    service_entries = entries.filter(any_of([service.hosts() for service in services]))
    lines = with_fields(service_entries).filter(
        any_of([service.wrote() for service in services])
    )
    source = F.coalesce(
        *(F.when(service.hosts(), service.source) for service in services)
    )
    return lines.select(
        "log_id", "logged_at", pushdown_barrier(source.alias("source"), *fields)
    ).distinct()


def outcome_lines(
    entries: DataFrame, services: Sequence[Service], *fields: Column | str
) -> DataFrame:
    """Return the ``service_lines`` whose ``status`` is ``ok`` or ``error``."""
    return service_lines(entries, services, "status", *fields).filter(
        "status IN ('ok', 'error')"
    )


def push_entries(entries: DataFrame, *fields: Column) -> DataFrame:
    """Return deduplicated request log entries for the push endpoint."""
    requests = entries.filter(
        WORKER.hosts() & F.col("http_request.request_url").contains(PUSH_ROUTE)
    )
    return requests.select(
        "log_id", "logged_at", "http_request.status", *fields
    ).distinct()


def typed_lines(entries: DataFrame) -> DataFrame:
    """Deduplicate and parse stdout lines, keeping the raw text of those that fail to parse."""
    kind = F.coalesce(
        F.when(~F.col("is_structured"), "text"),
        _source_label(SERVICES),
        F.when(F.col("resource_name") == CONSUMER_RESOURCE, "consumer").otherwise(
            "other"
        ),
    )
    lines = entries.filter("line_text IS NOT NULL").select(
        "log_id", "logged_at", "resource_type", "resource_name", "line_text"
    )
    return with_fields(lines.distinct()).select(
        "log_id",
        "logged_at",
        "resource_name",
        kind.alias("kind"),
        *_line_fields(),
        F.expr("IF(is_structured, NULL, line_text) AS unparsed_text"),
    )


def log_time_range(entries: DataFrame) -> DataFrame:
    """Return the earliest and latest ``logged_at`` as two rows, or no rows for empty input."""
    bounds = entries.agg(F.array(F.min("logged_at"), F.max("logged_at")).alias("ends"))
    return bounds.select(F.explode("ends").alias("logged_at")).filter(
        "logged_at IS NOT NULL"
    )
