"""Run one corpus query: ``python -m tapeline.llm QUERY DATA_FOLDER OUTPUT_FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tapeline.llm import queries
from tapeline.session import build_session

_QUERIES = (
    queries.packed_pieces,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.page_texts,
    queries.stored_tokens,
    queries.secret_findings,
    queries.shard_assignment,
    queries.near_duplicate_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its full result as Parquet."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = ArgumentParser(prog="tapeline.llm", description="Run one corpus query.")
    parser.add_argument("query", choices=sorted(queries_by_name))
    parser.add_argument("data", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
