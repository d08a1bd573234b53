"""CLI entry point for corpus queries: ``python -m muster.llm QUERY TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from muster import build_session
from muster.llm import queries
from muster.plans.registry import discover_plans
from muster.storage.scratch import workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, write its result as Parquet, and remove its scratch files."""
    parser = argparse.ArgumentParser(
        prog="muster.llm", description="Queries on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in discover_plans(queries).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument("tables", help="The folder of the corpus tables.")
        subparser.add_argument("output", help="A new folder for the result.")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    with workspace(spark):
        args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
