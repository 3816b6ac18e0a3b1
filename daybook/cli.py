"""Run a plan on a directory of tables, or manage a warehouse."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from daybook import commands
from daybook.model import Period
from daybook.plans import analytics, audits, ledger, log, reports, streams, summary
from daybook.session import build_session
from daybook.sources.warehouse import Warehouse

Command = Callable[..., DataFrame]


def get_public_functions(*modules: ModuleType) -> dict[str, Command]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


PLANS = get_public_functions(reports, summary, ledger, log, audits, streams, analytics)
WAREHOUSE_COMMANDS = get_public_functions(commands)


def _renaming(text: str) -> tuple[str, str]:
    old, new = text.rsplit("=", 1)
    return old, new


# argparse options by parameter annotation. Any other annotation is treated as a Literal of choices.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    int | None: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "DAY"},
    date | None: {"type": date.fromisoformat, "metavar": "DAY"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "DAY", "nargs": "+"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Period: {"type": Period.parse, "metavar": "START/END"},
    Sequence[tuple[str, str]]: {
        "type": _renaming,
        "metavar": "THEIRS=OURS",
        "nargs": "+",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all plans and warehouse commands, with an option per parameter."""
    parser = argparse.ArgumentParser("daybook", description=__doc__)
    modes = parser.add_subparsers(required=True)
    add_commands(modes.add_parser("run", help="run a plan over a folder"), PLANS)
    warehouse_parser = modes.add_parser(
        "warehouse", help="work on the tables of a metastore database"
    )
    warehouse_parser.add_argument("database")
    warehouse_parser.add_argument(
        "--location", help="where to create the database if it is new"
    )
    add_commands(warehouse_parser, WAREHOUSE_COMMANDS)
    return parser


def add_commands(
    parser: argparse.ArgumentParser, commands_by_name: dict[str, Command]
) -> None:
    """Add a subcommand per function, exposing each parameter after the first as an option."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, command in commands_by_name.items():
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=None if required else _describe_default(parameter.default),
                **_ARGPARSE_OPTIONS_BY_TYPE.get(
                    parameter.annotation, {"choices": get_args(parameter.annotation)}
                ),
            )


def _describe_default(value: object) -> str | None:
    values = value if isinstance(value, tuple) else [value]
    return f"default: {' '.join(map(str, values))}" if value else None


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run_command(vars(build_parser().parse_args(argv)))


def run_command(arguments: dict) -> None:
    """Run one command, then show the first rows of its result or write all of them as Parquet."""
    command = arguments.pop("command")
    output = arguments.pop("output")
    if "database" in arguments:
        spark = build_session(settings={"spark.sql.catalogImplementation": "hive"})
        context = Warehouse(spark, arguments.pop("database"), arguments.pop("location"))
    else:
        context = build_session()
    result = command(context, **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
