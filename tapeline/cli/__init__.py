"""Command-line interface with one subcommand per job, plus one that runs any named query.

Every command exits with 0 on success and 1 on failure, and is safe to rerun after an interruption.
"""

from __future__ import annotations

import inspect
import logging
from collections.abc import Sequence

from tapeline.cli.arguments import build_parser
from tapeline.plans.catalog import named_queries, get_query_options
from tapeline.session import build_session


def _print_queries() -> None:
    for name, query in sorted(named_queries().items()):
        options = (
            f" [{key}={value}]"
            for key, value in get_query_options(query).items()
            if key != "out"
        )
        print(f"{name}{''.join(options)}\n    {inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        _print_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)
    return args.run(build_session(args.master), args) or 0
