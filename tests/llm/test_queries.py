"""Test the corpus queries against their reference SQL and through the CLI."""

from __future__ import annotations

import duckdb
import pytest

from tapeline.llm import expected_sql, queries
from tapeline.llm.__main__ import main
from tapeline.llm.corpus import read_corpus
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, expected_sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, expected_sql.REPEATED_PASSAGES),
    ],
    ids=["contamination", "repeats"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, read_corpus(spark, small_dir, name).toArrow())
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, small_dir).toArrow(), expected)


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["page_texts", small_dir, str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert output_df.count() == read_corpus(spark, small_dir, "pages").count()
