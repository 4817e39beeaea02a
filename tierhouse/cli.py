"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from tierhouse import jobs
from tierhouse.errors import TierhouseError
from tierhouse.plans.context import RunContext
from tierhouse.session import build_session

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    RunContext: RunContext,
}

Jobs = dict[str, Callable[..., DataFrame]]


def find_module_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in a module, keyed by name."""
    functions = {name: f for name, f in vars(module).items() if inspect.isfunction(f)}
    local_functions = {
        name: f for name, f in functions.items() if f.__module__ == module.__name__
    }
    return {name: f for name, f in local_functions.items() if not name.startswith("_")}


def discover_jobs() -> Jobs:
    """Return all jobs in the ``jobs`` package, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        jobs_by_name |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build the argument parser from each job's signature and docstring."""
    parser = argparse.ArgumentParser(prog="tierhouse", description="Run a job.")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="exit with status 1 if any result row meets this SQL",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    global_options = ("job", "master", "show", "save", "fail_if")
    job_name, master, num_rows, output_path, fail_if = (
        options.pop(name) for name in global_options
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result_df = offered[job_name](spark, **options)
    except TierhouseError as error:
        logging.error("%s", error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(num_rows, truncate=60)
    return 1 if fail_if and not result_df.filter(fail_if).isEmpty() else 0


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    kwargs = {
        "default": argparse.SUPPRESS,
        "required": parameter.default is parameter.empty,
    }
    if typing.get_origin(type_hint) is Sequence:
        kwargs["nargs"] = "*"
    if typing.get_origin(type_hint) in (Sequence, UnionType):
        type_hint = typing.get_args(type_hint)[0]
    flag = "--" + parameter.name.replace("_", "-")
    if type_hint is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif type_hint in _CONVERTERS:
        parser.add_argument(flag, type=_CONVERTERS[type_hint], **kwargs)
