"""Evaluate load test results from the logs and stored events matching each run's ID prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.clock import MINUTE, floor_time, add_seconds
from tapeline.functions.contract import PUSH_TOPIC
from tapeline.operators import logs, rollup
from tapeline.operators.joins import prefilter_by_keys, salt_column, salted_join
from tapeline.operators.load_batches import ID_PREFIX, run_prefix
from tapeline.operators.ordering import OrderedScan, total
from tapeline.workspace import materialize

# Time allowed for counters and the refresh job to catch up after a run's last event.
GRACE_PERIOD_SECONDS = 15 * MINUTE


def verify_read_back(
    runs: DataFrame, events: DataFrame, aggregates: DataFrame
) -> DataFrame:
    """Count stored trades per run and symbol, and check that the rollup includes them.

    A minute window can contain trades from several runs and from live traffic. Its aggregate
    therefore reflects a run only if its count and time range cover all trades stored for that
    window. A run with no stored trades produces one row with a null symbol.
    """
    run_prefixes = runs.select("run_id", run_prefix())
    minute_key = F.struct("symbol", rollup.window_start()).alias("minute")
    trade_counts = materialize(
        _with_candidate_prefixes(events, run_prefixes)
        .groupBy("prefix", minute_key)
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("source_topic") == PUSH_TOPIC).alias("pushed"),
        )
    )
    is_current = F.expr("""
        event_count >= all_trades
        AND first_event_timestamp <= first_at AND last_event_timestamp >= last_at""")
    rollup_freshness = (
        prefilter_by_keys(
            events.select(minute_key, "event_timestamp"), trade_counts.select("minute")
        )
        .groupBy("minute")
        .agg(
            F.count("*").alias("all_trades"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
        .join(aggregates.withColumn("minute", F.struct(*rollup.KEYS)), "minute")
        .select("minute", is_current.alias("is_current"))
    )
    symbol_counts = (
        salted_join(
            trade_counts, rollup_freshness, "minute", salt_column("prefix"), "left"
        )
        .groupBy("prefix", "minute.symbol")
        .agg(
            F.sum("trades").alias("stored_events"),
            F.sum("pushed").alias("pushed_events"),
            F.count("*").alias("minutes"),
            F.count_if("is_current").alias("reflected_minutes"),
        )
    )
    return (
        run_prefixes.join(symbol_counts, "prefix", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (prefix)",
            "minutes > 0 AND reflected_minutes = minutes AS rolled_up",
        )
    )


def evaluate_acceptance(
    runs: DataFrame, receipts: DataFrame, entries: DataFrame, events: DataFrame
) -> DataFrame:
    """Evaluate the six acceptance criteria and the overall result for each run with a receipt."""
    load_test_id = F.expr(
        f"IF(startswith(event_id, '{ID_PREFIX}'), event_id, NULL) AS event_id"
    )
    lines = materialize(logs.outcome_lines(entries, logs.SERVICES, load_test_id))
    run_metrics = _with_window_counts(
        _collect_run_evidence(runs, receipts, lines, events), lines
    )
    criteria = run_metrics.selectExpr(
        "run_id",
        """stack(6,
            'acknowledged',  'exactly',  expected_size, acknowledged,
            'ok_events',     'exactly',  expected_size, ok_events,
            'error_lines',   'exactly',  0L,            error_lines,
            'counter_sum',   'at least', expected_size, counter_sum,
            'stored_events', 'at least', 1L,            stored_events,
            'refresh_ok',    'at least', 1L,            refresh_ok
        ) AS (criterion, rule, required, observed)""",
    )
    is_met = F.expr("IF(rule = 'exactly', observed = required, observed >= required)")
    return (
        criteria.withColumn("met", is_met)
        .withColumn("accepted", F.bool_and("met").over(Window.partitionBy("run_id")))
        .drop("rule")
    )


def _collect_run_evidence(
    runs: DataFrame, receipts: DataFrame, lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute event counts and the evaluation window for each published run."""
    run_prefixes = runs.select("run_id", "expected_size", run_prefix())
    publish_stats = (
        receipts.filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.min("published_at").alias("first_receipt_at"),
            F.max("published_at").alias("last_receipt_at"),
            F.count_distinct("message_id").alias("acknowledged"),
        )
    )
    worker_lines = lines.filter(F.col("source") == logs.WORKER.source)
    records = worker_lines.unionByName(
        events.selectExpr("event_id", "'stored' AS status"), True
    )
    prefix_stats = (
        _with_candidate_prefixes(records, run_prefixes)
        .groupBy("prefix")
        .agg(
            F.expr("count(DISTINCT IF(status = 'ok', event_id, NULL)) AS ok_events"),
            F.expr("count_if(status = 'error') AS error_lines"),
            F.expr("count_if(status = 'stored') AS stored_events"),
            F.expr("max(IF(status = 'ok', logged_at, NULL)) AS last_ok_at"),
        )
    )
    count_cols = ("ok_events", "error_lines", "stored_events")
    last_minute = floor_time(F.greatest("last_receipt_at", "last_ok_at"), MINUTE)
    return (
        run_prefixes.join(publish_stats, "run_id")
        .join(prefix_stats, "prefix", "left")
        .select(
            "run_id",
            "expected_size",
            "acknowledged",
            *(F.zeroifnull(name).alias(name) for name in count_cols),
            floor_time("first_receipt_at", MINUTE).alias("opens_at"),
            add_seconds(last_minute, GRACE_PERIOD_SECONDS + MINUTE).alias("closes_at"),
        )
    )


def _with_candidate_prefixes(records: DataFrame, run_prefixes: DataFrame) -> DataFrame:
    """Explode each event ID into its possible dash-terminated run prefixes for an equi-join."""
    max_dashes = run_prefixes.agg(F.expr("max(regexp_count(prefix, '-'))")).scalar()
    return (
        records.filter(F.col("event_id").startswith(ID_PREFIX))
        .withColumn(
            "dashes", F.least(F.expr("regexp_count(event_id, '-')"), max_dashes)
        )
        .withColumn(
            "dash", F.expr("explode(IF(dashes >= 3, sequence(3, dashes), NULL))")
        )
        .withColumn("prefix", F.expr("substring_index(event_id, '-', dash) || '-'"))
    )


def _with_window_counts(run_metrics: DataFrame, lines: DataFrame) -> DataFrame:
    """Count worker and refresh successes within each run's evaluation window.

    Runs overlap, so a range join would duplicate lines for each run. Instead, each count is the
    difference between the running totals at the start and end of the window.
    """
    minute_counts = (
        lines.filter("status = 'ok'")
        .groupBy(floor_time("logged_at", MINUTE).alias("at"))
        .agg(
            *(
                F.count_if(F.col("source") == s.source).alias(s.source)
                for s in logs.SERVICES
            )
        )
        .withColumn("sign", F.lit(0))
    )
    group_cols = [
        name for name in run_metrics.columns if name not in ("opens_at", "closes_at")
    ]
    bounds = run_metrics.selectExpr(
        *group_cols, "stack(2, opens_at, -1, closes_at, 1) AS (at, sign)"
    )
    combined = bounds.unionByName(minute_counts, allowMissingColumns=True)
    timeline = materialize(combined.withColumn("is_minute", F.expr("sign = 0")))
    running_totals = OrderedScan.of(timeline, ["at", "is_minute", "run_id"]).annotate(
        timeline,
        {
            "processed": total(logs.WORKER.source),
            "refreshed": total(logs.REFRESH.source),
        },
    )
    return (
        running_totals.filter("NOT is_minute")
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(sign * processed) AS counter_sum"),
            F.expr("sum(sign * refreshed) AS refresh_ok"),
        )
    )
