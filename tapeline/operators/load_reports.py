"""Build load test validation reports from runs and their checked lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.documents import to_sorted_json
from tapeline.operators.load_batches import (
    ALLOWED_SIZES,
    has_valid_size,
    has_valid_timestamp,
    run_prefix,
)
from tapeline.operators.ordering import OrderedScan
from tapeline.session import get_parallelism

# Report sections, in order: file-level errors, malformed lines, field errors and duplicate IDs.
_FILE, _MALFORMED, _FIELDS, _REPEATS = range(4)
_ERROR_ORDER = ("section", "position", "place")


def validate_runs(runs: DataFrame, checked_lines: DataFrame) -> DataFrame:
    """Return one result per run, with argument and line count errors in ``file_errors``."""
    line_stats = checked_lines.groupBy("run_id").agg(
        F.count("position").alias("observed"),
        F.min_by("line_id", "position").alias("first_id"),
        F.max_by("line_id", "position").alias("last_id"),
        F.count("line_id").alias("ids"),
        F.count_distinct("line_id").alias("unique_ids"),
        # This set is bounded: checked lines retain only the three allowed symbols.
        F.expr("array_join(sort_array(collect_set(symbol)), ',') AS symbols"),
        F.expr("bool_or(array_contains(failed, 'contract')) AS breaks_contract"),
        F.expr("sum(size(failed)) AS line_errors"),
    )
    error_count = F.expr(
        "size(file_errors) + zeroifnull(line_errors + int(ids > unique_ids))"
    )
    return (
        runs.join(line_stats, "run_id", "left")
        .select("*", run_prefix(), _file_errors().alias("file_errors"))
        .withColumn("error_count", error_count)
        .selectExpr(
            "run_id",
            "file_name",
            "expected_size",
            "prefix",
            "zeroifnull(observed) AS observed_count",
            "coalesce(first_id, '') AS first_event_id",
            "coalesce(last_id, '') AS last_event_id",
            "zeroifnull(unique_ids) AS unique_event_ids",
            "coalesce(symbols, '') AS symbols",
            "IF(NOT breaks_contract, 'passed', 'failed') AS worker_contract_validation",
            "error_count",
            "IF(error_count = 0, 'ok', 'error') AS status",
            "file_errors",
        )
    )


def _file_errors() -> Column:
    def error_if(
        condition: Column, name: str, expected: Column, found: Column
    ) -> Column:
        values = (
            expected.cast("string").alias("expected"),
            found.cast("string").alias("found"),
        )
        return F.when(condition, F.struct(F.lit(name).alias("check_name"), *values))

    size, timestamp, observed = map(
        F.col, ("expected_size", "prefix_timestamp", "observed")
    )
    is_file_missing = has_valid_size() & has_valid_timestamp() & observed.isNull()
    return F.array_compact(
        F.array(
            error_if(
                ~has_valid_size(),
                "bad_size",
                F.lit(",".join(map(str, ALLOWED_SIZES))),
                size,
            ),
            error_if(
                ~has_valid_timestamp(),
                "bad_prefix_timestamp",
                F.lit("YYYYMMDDHHMMSS"),
                timestamp,
            ),
            error_if(is_file_missing, "no_file", F.col("file_name"), F.lit(None)),
            error_if(observed != size, "wrong_count", size, observed),
        )
    )


def errors(run_results: DataFrame, checked_lines: DataFrame) -> DataFrame:
    """Return one row per error counted in the run results, with ``expected`` and ``found``."""
    exploded = run_results.selectExpr(
        "run_id", "posexplode(file_errors) AS (place, error)"
    )
    file_errors = exploded.select(
        "run_id", F.lit(_FILE).alias("section"), "place", "error.*"
    )
    line_errors = checked_lines.selectExpr(
        "*", "posexplode(failed) AS (place, check_name)"
    ).selectExpr(
        "run_id",
        f"IF(line_id IS NULL, {_MALFORMED}, {_FIELDS}) AS section",
        "position",
        "place",
        "check_name",
        "expected[check_name] AS expected",
        "found[check_name] AS found",
    )
    duplicate_errors = (
        checked_lines.groupBy("run_id", "line_id")
        .agg(F.count("line_id").alias("lines"))
        .filter("lines > 1")
        .groupBy("run_id")
        .agg(F.array_join(F.sort_array(F.collect_list("line_id")), ",").alias("found"))
        .selectExpr("*", f"{_REPEATS} AS section", "'duplicate_ids' AS check_name")
    )
    message = F.expr(
        """
        concat_ws(': ', 'line ' || position, check_name, nullif(
            concat_ws(', ', 'expected "' || expected || '"', 'found "' || found || '"'), ''))"""
    )
    all_errors = line_errors.unionByName(file_errors, True).unionByName(
        duplicate_errors, True
    )
    return all_errors.withColumn("message", message)


def number_errors(run_errors: DataFrame) -> DataFrame:
    """Assign ``error_no`` in report order within each run. The input is read multiple times."""
    scan = OrderedScan.of(run_errors, _ERROR_ORDER, by=["run_id"])
    return scan.number(run_errors, "error_no").select(
        "run_id", "error_no", "check_name", "position", "expected", "found", "message"
    )


def report_lines(run_results: DataFrame, run_errors: DataFrame) -> DataFrame:
    """Render each run's JSON report, with sorted keys, as ordered ``line`` rows.

    Each error gets its own line to avoid collecting an unbounded list into a single row.
    """
    summary = run_results.drop("error_count", "file_errors", "file_name", "symbols")
    summary_json = to_sorted_json(
        **{name: F.col(name) for name in summary.columns},
        input=F.col("file_name"),
        symbols=F.expr("array_remove(split(symbols, ','), '')"),
    )
    header = F.format_string('{"error_count":%d,"errors":[', "error_count")
    footer = F.concat(F.lit("],"), F.substr(summary_json, F.lit(2)))
    envelope = F.stack(F.lit(2), F.lit(_FILE - 1), header, F.lit(_REPEATS + 1), footer)
    envelope_lines = run_results.select("run_id", envelope.alias("section", "line"))
    error_items = run_errors.select(
        "run_id",
        *_ERROR_ORDER,
        F.btrim(F.to_json(F.array("message")), F.lit("[]")).alias("item"),
    )
    is_last = (
        F.lead("item")
        .over(Window.partitionBy("run_id").orderBy(*_ERROR_ORDER))
        .isNull()
    )
    item_line = F.concat("item", F.when(is_last, "").otherwise(","))
    return (
        envelope_lines.unionByName(error_items, allowMissingColumns=True)
        .repartition(get_parallelism(error_items.sparkSession), "run_id")
        .withColumn("line", F.coalesce("line", item_line))
        .sortWithinPartitions("run_id", *_ERROR_ORDER)
        .select("run_id", "line")
    )
