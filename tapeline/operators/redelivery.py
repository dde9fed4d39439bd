"""Track push messages across delivery attempts: retries, backoff and dead letters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import seconds_between
from tapeline.operators.ordering import (
    OrderedScan,
    greatest,
    count_aggregate,
    top_per_key,
)
from tapeline.sources.tables import empty_table

ATTEMPT_ORDER = ("arrived_at", "request_id")

MESSAGE_STATE_SCHEMA = """
    message_id STRING, state STRING, settled_at TIMESTAMP,
    attempts BIGINT, failures BIGINT, first_received_at TIMESTAMP
"""

DEAD_LETTER_SCHEMA = """
    message_id STRING, first_received_at TIMESTAMP, dead_at TIMESTAMP,
    fault STRING, body STRING, attempts BIGINT
"""


@dataclass(frozen=True)
class RetryPolicy:
    """A subscription's delivery attempt limit and backoff range."""

    max_attempts: int = 5
    min_backoff_seconds: int = 10
    max_backoff_seconds: int = 60


DEFAULT_POLICY = RetryPolicy()


def select_attempts(deliveries: DataFrame) -> DataFrame:
    """Select the retry-tracking columns from push deliveries that have a message id."""
    return deliveries.filter("message_id IS NOT NULL").selectExpr(
        "message_id", *ATTEMPT_ORDER, "fault", "CAST(content AS STRING) AS body"
    )


def resolve_message_states(
    attempts: DataFrame,
    previous_states: DataFrame | None = None,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Resolve each attempted message to ``acknowledged``, ``dead_letter`` or ``retrying``.

    ``previous_states`` holds the states from earlier attempts. The result has the columns of
    ``MESSAGE_STATE_SCHEMA`` plus ``fatal_attempt``, which is set for newly dead-lettered messages.
    Only a message's first ``policy.max_attempts`` attempts can determine its state, so no more are
    collected. ``attempts`` is scanned twice.
    """
    if previous_states is None:
        previous_states = empty_table(attempts.sparkSession, MESSAGE_STATE_SCHEMA)
    max_attempts = policy.max_attempts
    counts = attempts.groupBy("message_id").agg(
        F.count("*").alias("new_attempts"), F.count("fault").alias("new_failures")
    )
    first_attempts = (
        top_per_key(attempts, ["message_id"], ATTEMPT_ORDER, max_attempts, "place")
        .groupBy("message_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, arrived_at, fault, body))) AS opening"
            )
        )
    )
    # A pending message reaches a terminal state on its first success or its last allowed attempt.
    attempt_no = "(zeroifnull(attempts) + attempt.place)"
    is_terminal = f"{attempt_no} = {max_attempts} OR ({attempt_no} < {max_attempts} AND attempt.fault IS NULL)"
    terminal_attempt = f"IF(settled_at IS NULL, get(filter(opening, attempt -> {is_terminal}), 0), NULL)"
    return (
        counts.join(first_attempts, "message_id")
        .join(previous_states, "message_id", "left")
        .withColumn("deciding", F.expr(terminal_attempt))
        .selectExpr(
            "message_id",
            """CASE WHEN deciding IS NULL THEN coalesce(state, 'retrying')
                    WHEN deciding.fault IS NULL THEN 'acknowledged'
                    ELSE 'dead_letter' END AS state""",
            "coalesce(settled_at, deciding.arrived_at) AS settled_at",
            "zeroifnull(attempts) + new_attempts AS attempts",
            "zeroifnull(failures) + new_failures AS failures",
            "coalesce(first_received_at, opening[0].arrived_at) AS first_received_at",
            "IF(deciding.fault IS NOT NULL, deciding, NULL) AS fatal_attempt",
        )
    )


def dead_letters(states: DataFrame) -> DataFrame:
    """Return the messages newly dead-lettered by ``resolve_message_states``.

    ``fault`` and ``body`` come from the last allowed attempt.
    """
    return states.filter("fatal_attempt IS NOT NULL").selectExpr(
        "message_id",
        "first_received_at",
        "settled_at AS dead_at",
        "fatal_attempt.fault",
        "fatal_attempt.body",
        "attempts",
    )


def retry_set(states: DataFrame) -> DataFrame:
    """Return the unacknowledged messages that have attempts remaining."""
    return states.filter("state = 'retrying'").select(
        "message_id", "first_received_at", "attempts"
    )


def audit_backoff(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Check each redelivery against the retry policy. Scans ``attempts`` multiple times."""
    history = OrderedScan.of(attempts, ATTEMPT_ORDER, by=["message_id"]).annotate(
        attempts,
        {
            "earlier": count_aggregate(),
            "earlier_valid": count_aggregate(F.isnull("fault")),
            "previous_at": greatest("arrived_at"),
        },
    )
    attempt_no = F.col("earlier") + 1
    gap_seconds = seconds_between("previous_at", "arrived_at")
    verdict = (
        F.when(F.col("earlier_valid") > 0, "after_ack")
        .when(attempt_no > policy.max_attempts, "over_limit")
        .when(gap_seconds < policy.min_backoff_seconds, "too_early")
        .when(gap_seconds > policy.max_backoff_seconds, "too_late")
        .otherwise("on_schedule")
    )
    return history.filter("earlier > 0").select(
        "request_id",
        "message_id",
        attempt_no.alias("attempt_no"),
        gap_seconds.alias("gap_seconds"),
        verdict.alias("verdict"),
    )
