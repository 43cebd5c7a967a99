"""Command-line interface with one subcommand per public function in ``playledger.commands``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException

from playledger import commands
from playledger.plans.ingest import LoadMode
from playledger.registry import discover_queries, get_public_functions
from playledger.session import build_session


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def date_or_moment(text: str) -> date:
    """Parse an ISO 8601 date or timestamp."""
    try:
        return date.fromisoformat(text)
    except ValueError:
        return datetime.fromisoformat(text)


# The argparse settings for each command parameter.
OPTIONS = {
    "warehouse": {"help": "location of the warehouse"},
    "raw_zone": {"help": "location of the raw zone"},
    "report": {"help": "location of a published report"},
    "output": {"help": "where to store the result"},
    "pages": {"help": "Parquet files of pages; loads also accept a raw zone"},
    "responses": {"help": "Parquet files with the log of track lookups"},
    "staged": {"help": "Parquet files of flat plays"},
    "facts": {"help": "Parquet files of exported plays"},
    "tracks": {"help": "Parquet files of exported track metadata"},
    "data": {"help": "a dataset folder or a warehouse; it is only read"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see 'queries'",
    },
    "listener": {"type": int, "help": "the id of the one listener whose data this is"},
    "mode": {
        "type": LoadMode,
        "choices": list(LoadMode),
        "help": "which plays to take (default: new)",
    },
    "since": {
        "type": date_or_moment,
        "help": "take pages from this UTC date or after this moment",
    },
    "as_of": {"type": datetime.fromisoformat, "help": "the moment to take as now"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "end of training (default: last Monday)",
    },
    "week_of": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "a day of each week to rebuild",
    },
    "week_only": {"action": "store_true", "help": "count only the current ISO week"},
    "strict": {
        "action": "store_true",
        "help": "fail if any input breaks the data contract",
    },
    "every": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "keep polling instead of stopping",
    },
}


def _docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="playledger", description="Listening history on Spark."
    )
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    subcommands.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    for name, command in get_public_functions(commands).items():
        subparser = subcommands.add_parser(
            name.replace("_", "-"),
            help=_docstring_summary(command),
            description=inspect.getdoc(command),
        )
        subparser.set_defaults(command=command)
        _spark, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary as a line of JSON, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in discover_queries().items():
            print(f"{name:32} {_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    try:
        summary = command(build_session(), **options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"playledger: {error}", file=sys.stderr)
        return 1
    print(json.dumps(summary))
    return 0
