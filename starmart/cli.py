"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import inspect
import json
import pkgutil
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.cube.sales import CubeSource
from starmart.errors import LoadRefused, StarmartError
from starmart.session import build_session
from starmart.sources.database import Database
from starmart.sources.extracts import Extracts
from starmart.streaming.running import Pace
from starmart.warehouse.build import WarehouseBuild
from starmart.warehouse.settings import Settings

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "quality", "reports", "incremental", "streaming", "analytics")
_HELP = {
    "source": "folder of source tables, JDBC URL or connection .json; for cube reports also a processed cube",
    "target": "JDBC URL or connection .json",
    "location": "folder of the tables that the job keeps",
    "warehouse": "folder of the stored warehouse",
    "pace": "run until stopped, one batch per interval such as '1 minute'; by default stop when caught up",
}


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module that take `spark` first and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_public_local = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        takes_session = list(signature.parameters)[:1] == ["spark"]
        if (
            is_public_local
            and takes_session
            and signature.return_annotation is DataFrame
        ):
            jobs[name] = function
    return jobs


def discover_jobs() -> dict[str, Job]:
    """Collect the jobs from every module in the job packages."""
    jobs = {}
    for package in (import_module(f"starmart.{name}") for name in _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(import_module(module_info.name))
    return jobs


def _filter(text: str) -> tuple[str, list[str | None]]:
    """Parse a filter such as 'year=2012,2013'. An empty member is parsed as null."""
    attribute, separator, members = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not like attribute=member,member")
    return attribute, [member or None for member in members.split(",")]


def _database(text: str) -> Database:
    """Parse a JDBC URL or load a JSON connection file. Using a file keeps the password off the command line."""
    if text.startswith("jdbc:"):
        return Database(text)
    return Database(**json.loads(Path(text).read_text(encoding="utf-8")))


_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Database: _database,
}


def _resolve_parameter_type(parameter: inspect.Parameter) -> Any:
    """Return the parameter's annotated type, or the first type if it is a union."""
    annotation = parameter.annotation
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _add_option(command: ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _resolve_parameter_type(parameter)
    required = parameter.default is parameter.empty
    if param_type is bool:
        parse_kwargs = {"action": "store_true"}
    elif get_origin(param_type) is Mapping:
        parse_kwargs = {"nargs": "+", "type": _filter, "metavar": "ATTRIBUTE=MEMBERS"}
    elif get_origin(param_type) is Sequence:
        parse_kwargs = {
            "nargs": "*",
            "type": _PARSERS.get(get_args(param_type)[0], get_args(param_type)[0]),
        }
    else:
        parse_kwargs = {"type": _PARSERS.get(param_type, param_type)}
    show_default = (
        not required
        and parameter.default is not None
        and param_type not in (bool, Pace)
    )
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=None if required else parameter.default,
        help=_HELP.get(
            parameter.name, "default: %(default)s" if show_default else None
        ),
        **parse_kwargs,
    )


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def build_command_parser(
    program: str, description: str, jobs: Mapping[str, Job]
) -> ArgumentParser:
    parser = ArgumentParser(prog=program, description=description)
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        help_text = inspect.getdoc(job).replace("%", "%%")
        command = commands.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command.set_defaults(job=job, settings=None)
        for parameter in _job_parameters(job):
            _add_option(command, parameter)
            if parameter.name == "source":
                command.add_argument(
                    "--settings",
                    type=Path,
                    help="JSON file: calendar, currency and labels",
                )
        command.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        command.add_argument(
            "--show",
            type=int,
            default=50,
            help="rows to print when there is no --output",
        )
    return parser


def build_parser() -> ArgumentParser:
    return build_command_parser(
        "starmart", "Load, check and query the sales warehouse.", discover_jobs()
    )


def _resolve_source(spark: SparkSession, options: Namespace) -> CubeSource:
    is_database = options.source.startswith("jdbc:") or options.source.endswith(".json")
    source = _database(options.source) if is_database else options.source
    if not options.settings:
        return source
    settings = Settings.from_json(
        json.loads(options.settings.read_text(encoding="utf-8"))
    )
    return WarehouseBuild(Extracts(spark, source), settings)


def _build_job_arguments(spark: SparkSession, options: Namespace) -> dict[str, Any]:
    arguments = {}
    for parameter in _job_parameters(options.job):
        value = (
            _resolve_source(spark, options)
            if parameter.name == "source"
            else getattr(options, parameter.name)
        )
        is_filter = get_origin(_resolve_parameter_type(parameter)) is Mapping
        arguments[parameter.name] = dict(value) if is_filter and value else value
    return arguments


def run_command(options: Namespace) -> int:
    """Run the job selected by a `build_command_parser` parser. Return exit code 1 if the job rejects its input."""
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = options.job(spark, **_build_job_arguments(spark, options))
    except (StarmartError, AnalysisException) as error:
        if isinstance(error, LoadRefused):
            error.report.show(options.show, truncate=False)
        print(f"starmart: {error}", file=sys.stderr)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one warehouse job. The exit code is 1 if the job rejects its input and 2 for a usage error."""
    return run_command(build_parser().parse_args(argv))
