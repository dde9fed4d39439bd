"""Event deduplication with a fixed time to live (TTL).

A record is emitted unless the same event was emitted within the TTL. Dropped duplicates do not
refresh the TTL, so whether a record is emitted depends on the whole chain of earlier emissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import MICROS_PER_SECOND, MINUTE, add_seconds
from tapeline.operators.deliveries import TOPIC_ORDER
from tapeline.operators.joins import (
    asof_join,
    broadcast_if_small,
    salt_column,
    salted_join,
)
from tapeline.operators.ordering import first_per_key
from tapeline.workspace import materialize

DEDUP_TTL_SECONDS = 10 * MINUTE
DEDUP_STATE_SCHEMA = "event_id STRING, passed_at TIMESTAMP"

# Maximum number of arrival times (8 bytes each) to collect into a single array per event.
MAX_COLLECTED_DUPLICATES = 500_000

_IS_NOT_SUPPRESSED = "muted_until IS NULL OR at > muted_until"


def deduplicate_within_ttl(
    records: DataFrame,
    state: DataFrame,
    ttl_seconds: int = DEDUP_TTL_SECONDS,
    max_collected: int = MAX_COLLECTED_DUPLICATES,
) -> DataFrame:
    """Drop duplicates within the TTL, given each event's last emission time in ``state``.

    ``records`` is scanned multiple times and should be cached.
    """
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    with_micros = records.withColumn("at", F.unix_micros("arrived_at"))
    arrivals = with_micros.select("event_id", "at")
    expiries = state.select(
        "event_id", (F.unix_micros("passed_at") + ttl_micros).alias("muted_until")
    )
    # There are few hot keys, since each one accounts for more than ``max_collected`` records.
    hot_keys = (
        records.groupBy("event_id").count().filter(F.col("count") > max_collected)
    )
    if hot_keys.isEmpty():
        emitted = _deduplicate_collected(arrivals, expiries, ttl_micros)
    else:
        hot_keys = broadcast_if_small(
            materialize(hot_keys.join(expiries, "event_id", "left"))
        )
        skewed = (
            arrivals.join(hot_keys, "event_id")
            .filter(_IS_NOT_SUPPRESSED)
            .select("event_id", "at")
        )
        unskewed = arrivals.join(hot_keys, "event_id", "left_anti")
        emitted = _deduplicate_collected(unskewed, expiries, ttl_micros).union(
            _deduplicate_by_pointer_doubling(skewed, ttl_micros)
        )
    first_records = first_per_key(with_micros, ["event_id", "at"], TOPIC_ORDER)
    return first_records.join(emitted, ["event_id", "at"], "left_semi").select(
        *records.columns
    )


def _deduplicate_collected(
    arrivals: DataFrame, expiries: DataFrame, ttl_micros: int
) -> DataFrame:
    """Collect and sort each event's arrival times, keeping those after the previous TTL expires."""
    emitted_times_sql = f"""
        aggregate(times, slice(times, 1, 1),
                  (passes, at) -> IF(at > element_at(passes, -1) + {ttl_micros},
                                     passes || array(at), passes))"""
    return (
        arrivals.unionByName(expiries, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            F.collect_set("at").alias("times"),
            F.max("muted_until").alias("muted_until"),
        )
        .withColumn(
            "times", F.expr(f"filter(sort_array(times), at -> {_IS_NOT_SUPPRESSED})")
        )
        .selectExpr("event_id", f"explode({emitted_times_sql}) AS at")
    )


def _deduplicate_by_pointer_doubling(arrivals: DataFrame, ttl_micros: int) -> DataFrame:
    """Deduplicate hot keys without collecting an event's arrival times into one array.

    Each arrival points to the first arrival after its TTL would expire. Each iteration follows the
    pointers from the known emissions, then replaces every pointer with its two-hop target. This
    doubles the known part of each chain, so a chain of n emissions takes log2(n) iterations.
    """
    distinct_arrivals = materialize(arrivals.distinct())
    with_expiry = distinct_arrivals.withColumn(
        "wakes_at", F.col("at") + (ttl_micros + 1)
    )
    next_arrivals = distinct_arrivals.withColumnRenamed("at", "next")
    pointers = materialize(
        asof_join(
            with_expiry, next_arrivals, "event_id", "wakes_at", "next", forward=True
        )
        .filter("next IS NOT NULL")
        .select("event_id", "at", "next")
    )
    emitted = materialize(
        distinct_arrivals.groupBy("event_id").agg(F.min("at").alias("at"))
    )
    while not pointers.isEmpty():
        newly_emitted = emitted.join(pointers, ["event_id", "at"]).select(
            "event_id", "next"
        )
        # Only a chain's start or a pointer's target can be emitted, so prune the other pointers.
        candidates = emitted.union(pointers.select("event_id", "next")).distinct()
        active_pointers = pointers.join(candidates, ["event_id", "at"], "left_semi")
        second_hops = pointers.selectExpr(
            "(event_id, at AS next) AS via", "next AS beyond"
        )
        first_hops = active_pointers.selectExpr(
            "event_id", "at", "(event_id, next) AS via"
        )
        doubled_pointers = salted_join(
            first_hops, second_hops, "via", salt_column("at")
        )
        emitted = materialize(emitted.union(newly_emitted))
        pointers = materialize(
            doubled_pointers.selectExpr("event_id", "at", "beyond AS next")
        )
    return emitted


def update_dedup_state(
    state: DataFrame,
    emitted: DataFrame,
    records: DataFrame,
    ttl_seconds: int = DEDUP_TTL_SECONDS,
) -> DataFrame:
    """Upsert emission times and evict entries expired as of the latest arrival in ``records``."""
    latest_arrival = records.agg(F.max("arrived_at")).scalar()
    return (
        state.union(emitted.select("event_id", "arrived_at"))
        .filter(
            F.coalesce(
                add_seconds("passed_at", ttl_seconds) >= latest_arrival, F.lit(True)
            )
        )
        .groupBy("event_id")
        .agg(F.max("passed_at").alias("passed_at"))
    )
