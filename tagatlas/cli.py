"""CLI that exposes each built-in query as a subcommand, with options derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, fields

from tagatlas.plans.catalog import FILE_JOBS, QUERIES
from tagatlas.scratch import scratch_scope
from tagatlas.session import build_session
from tagatlas.streaming.job import Schedule

COMMANDS = QUERIES | FILE_JOBS


def _add_schedule(parser: argparse.ArgumentParser, default: Schedule) -> None:
    group = parser.add_argument_group("schedule")
    group.add_argument(
        "--every", type=float, help="keep running, a batch every so many seconds"
    )
    group.add_argument(
        "--duration", type=float, help="stop gracefully after so many seconds"
    )
    group.add_argument(
        "--batches", type=int, help="stop gracefully after so many batches"
    )
    group.add_argument(
        "--until-idle", action="store_true", help="stop when no input is waiting"
    )
    group.add_argument("--stop-file", help="stop gracefully when this file appears")
    parser.set_defaults(**asdict(default))


def _add_parameters(parser: argparse.ArgumentParser, query: Callable) -> None:
    _, *parameters = inspect.signature(query).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif isinstance(default, Schedule):
            _add_schedule(parser, default)
        elif isinstance(default, tuple):
            parser.add_argument(option, nargs="+", default=default)
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif default is None:
            parser.add_argument(option)
        else:
            parser.add_argument(
                option, type=type(default), default=default, help="%(default)s"
            )


def build_parser(queries: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="tagatlas", description="Run a ready-made job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_parameters(subparser, query)
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="otherwise print so many rows"
        )
        subparser.set_defaults(query=query)
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] = COMMANDS
) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser(queries).parse_args(argv))
    query, output_path, num_rows = (
        args.pop(name) for name in ("query", "save", "rows")
    )
    if "every" in args:
        args["schedule"] = Schedule(
            *(args.pop(field.name) for field in fields(Schedule))
        )

    spark = build_session()
    with scratch_scope(spark):
        result = query(spark, **args)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=80)
