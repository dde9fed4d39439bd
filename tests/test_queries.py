"""Compare named queries with their reference SQL on sample data, edge cases and empty tables."""

from __future__ import annotations

import pytest

from tapeline.plans.catalog import named_queries
from tapeline.plans.expected_sql import list_queries_with_sql
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.side_by_side

QUERIES = named_queries()

# Settings that differ as much as possible from the recommended ones, with auto-broadcast disabled.
NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.parquet.outputTimestampType": "INT96",
}


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_edge_cases(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.slow
@pytest.mark.parametrize("name", list_queries_with_sql())
def test_edge_cases_with_non_default_session_settings(spark, configure, odd_dir, name):
    configure(NON_DEFAULT_SESSION_SETTINGS)
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in list_queries_with_sql():
        assert_matches_sql(result, name, empty_dir)
    else:
        assert result.count() == 0
