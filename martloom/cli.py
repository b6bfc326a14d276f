"""Run a job or an analysis. Arguments can also be read from a file, given as @FILE."""

import argparse
import dataclasses
import datetime as dt
import inspect
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import UnionType
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from martloom.commands import ANALYSES, JOBS
from martloom.scratch import clear_scratch
from martloom.session import build_session
from martloom.sinks.tables import replace_table
from martloom.sources.tables import catalog_source

# Read secrets from the environment, because command-line arguments are visible to all local users.
SECRET_VARIABLES = {
    "password": "MARTLOOM_PASSWORD",
    "access_key": "MARTLOOM_ACCESS_KEY",
}

# Without one of these, a job writes to the scratch directory, which is cleared on exit.
_DESTINATION_PARAMS = ("target", "database")


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_minutes(text: str) -> dt.timedelta:
    return dt.timedelta(minutes=float(text))


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    dt.date: {"type": dt.date.fromisoformat},
    dt.datetime: {"type": dt.datetime.fromisoformat},
    dt.timedelta: {"type": _parse_minutes, "metavar": "MINUTES"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: {"nargs": "+", "type": _parse_setting, "metavar": "KEY=VALUE"},
}


def _iter_parameters(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield each parameter's name, type and default, unwrapping ``X | None`` to ``X``."""
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = parameter.annotation
        yield name, (
            param_type.__args__[0] if isinstance(param_type, UnionType) else param_type
        ), parameter.default


def _get_description(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, parent_required: bool = True
) -> None:
    for name, param_type, default in _iter_parameters(function):
        required = parent_required and (
            default is inspect.Parameter.empty or name in _DESTINATION_PARAMS
        )
        if name == "source":
            source_group = parser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--from-folder", help="folder with <table>.parquet for each input"
            )
            source_group.add_argument(
                "--from-database", help="catalog database with the input tables"
            )
            parser.add_argument(
                "--table-prefix", default="", help="start of their names there"
            )
        elif dataclasses.is_dataclass(param_type):
            group = parser.add_argument_group(name, _get_description(param_type))
            _add_options(group, param_type, required)
        elif name in SECRET_VARIABLES:
            parser.description += (
                f" {name} is read from the variable {SECRET_VARIABLES[name]}."
            )
        elif param_type in _ARGPARSE_KWARGS_BY_TYPE:
            show_default = isinstance(default, (str, int, float, dt.date, dt.timedelta))
            parser.add_argument(
                "--" + name.replace("_", "-"),
                required=required,
                default=argparse.SUPPRESS,
                help=f"default: {default}" if show_default else None,
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            )


def build_kwargs(function: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    """Build a function's keyword arguments from parsed options. Omitted options use defaults."""
    kwargs = {}
    for name, param_type, default in _iter_parameters(function):
        if name == "source":
            database = options["from_database"]
            prefix = options["table_prefix"]
            kwargs[name] = options["from_folder"] or catalog_source(database, prefix)
        elif dataclasses.is_dataclass(param_type):
            if fields := build_kwargs(param_type, options):
                defaults = vars(default) if isinstance(default, param_type) else {}
                kwargs[name] = param_type(**defaults | fields)
        elif SECRET_VARIABLES.get(name, "") in os.environ:
            kwargs[name] = os.environ[SECRET_VARIABLES[name]]
        elif name in options:
            kwargs[name] = (
                dict(options[name])
                if param_type == Mapping[str, str]
                else options[name]
            )
    return kwargs


def build_parser(
    program: str = "martloom", jobs: dict = JOBS, analyses: dict = ANALYSES
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        program, description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in (jobs | analyses).items():
        description = _get_description(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function, save=None)
        _add_options(subparser, function)
        if name in analyses:
            subparser.add_argument(
                "--save", metavar="TABLE", help="replace TABLE with the result"
            )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command, then show the first result rows or await its streaming query."""
    result = options.function(spark, **build_kwargs(options.function, vars(options)))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        (replace_table(result, options.save) if options.save else result).show(
            truncate=60
        )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = (parser or build_parser()).parse_args(argv)
    with build_session(f"martloom {options.command}", hive=True) as spark:
        try:
            run(spark, options)
        finally:
            clear_scratch(spark)
