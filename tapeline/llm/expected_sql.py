"""Single-node DuckDB reference implementations of the queries that can be expressed in SQL."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

BENCHMARK_CONTAMINATION = (_SQL_DIR / "benchmark_contamination.sql").read_text()
REPEATED_PASSAGES = (_SQL_DIR / "repeated_passages.sql").read_text()
