"""Command-line interface with one subcommand per plan and one argument per plan parameter."""

import argparse
import inspect
import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from muster.plans.registry import PLANS, Plan
from muster.session import build_session
from muster.storage.scratch import workspace
from muster.storage.tables import StoredTable

# Fallback help text for common arguments that a plan's docstring does not document.
_COMMON_HELP = {
    "source": "The folder of the exported tables, or catalog:DATABASE.",
    "output": "Where the job keeps its tables and checkpoint; a rerun into it resumes.",
    "run_time": "The time that the figures are for, in ISO format; by default now.",
    "collections": "The ids of the collections to report on; by default all.",
    "principals": "Report only on the devices that one of these may see.",
    "application": "The one application to report on; by default all.",
    "collection": "The one collection whose assignments to report on; by default all.",
    "assignment": "The one assignment to report on; by default all.",
    "servers": "The collection that holds the servers.",
    "workstations": "The collection that holds the workstations.",
    "follow": "Poll for new files every 20 seconds, instead of stopping after those present.",
    "files_per_batch": "The most files to take into one micro-batch.",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. ``@file`` expands to the arguments in that file."""
    parser = argparse.ArgumentParser(
        prog="muster",
        description="Reports and jobs on a fleet of managed computers.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="plan", metavar="PLAN", required=True)
    for name, plan in PLANS.items():
        description = inspect.getdoc(plan).split("\n\nArgs:")[0]
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_query_arguments(subparser, plan)
        subparser.add_argument(
            "--save", metavar="TABLE", help="Store the result in this table."
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="Print N rows of the result.",
        )
    return parser


def _add_query_arguments(subparser: argparse.ArgumentParser, plan: Plan) -> None:
    arg_docs = re.findall(
        r"^ {4}(\w+): (.+(?:\n {8}.+)*)", inspect.getdoc(plan), re.MULTILINE
    )
    help_texts = {**_COMMON_HELP, **dict(arg_docs)}
    for name, parameter in list(inspect.signature(plan).parameters.items())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(name, help=help_texts[name])
        else:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                help=help_texts[name],
                required=name == "output",
                default=datetime.now() if name == "run_time" else parameter.default,
                **_argparse_options(parameter.annotation),
            )


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Map a parameter's type annotation to ``add_argument`` keyword arguments."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    base_type = get_origin(annotation) or annotation
    options_by_type = {
        bool: {"action": "store_true"},
        datetime: {"type": datetime.fromisoformat},
        Sequence: {"nargs": "+"},
        Mapping: {"nargs": "+", "action": _StoreKeyValuePairs, "metavar": "NAME=VALUE"},
    }
    return options_by_type.get(base_type, {"type": base_type})


class _StoreKeyValuePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes pairs of the form NAME=VALUE")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one plan. Exceptions propagate, so a failure exits with a non-zero status."""
    args = vars(build_parser().parse_args(argv))
    plan_name, table_name, n_rows = (
        args.pop(name) for name in ("plan", "save", "show")
    )
    spark = build_session()
    with workspace(spark):
        result = PLANS[plan_name](spark, **args)
        if table_name:
            result = StoredTable(spark, table_name).replace(result)
        if n_rows:
            result.show(n_rows, truncate=False)
