"""Helpers for comparing a query's result against its reference SQL run on the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.plans.expected_sql import expected_sql
from tapeline.sources.schemas import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(statement).to_arrow_table()


def _to_utc(table: pa.Table) -> pa.Table:
    """Cast timezone-aware timestamps to UTC so comparisons ignore the session time zone."""
    utc = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc) if getattr(f.type, "tz", None) else f for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return _to_utc(table).sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a float tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if not actual_col.equals(expected_col):
            for i, is_equal in enumerate(
                map(_values_equal, actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert is_equal, [
                    table.slice(i, 1).to_pylist() for table in (actual, expected)
                ]


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(expected_sql(query), data_dir))
