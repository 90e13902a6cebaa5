"""Command-line interface: one subcommand per job, with the job's parameters exposed as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import ModuleType, NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from gatewright.jobs import (
    access,
    activity,
    answers,
    changes,
    copies,
    directory,
    estimates,
    imports,
    predictions,
    roles,
    storage,
    streams,
    threats,
)
from gatewright.session import build_session
from gatewright.sources.jdbc import Connection
from gatewright.streaming.runner import StreamRun

JOB_MODULES = (
    changes,
    answers,
    access,
    directory,
    roles,
    imports,
    storage,
    copies,
    activity,
    threats,
    streams,
    estimates,
    predictions,
)

# argparse settings for each supported parameter type. Parameters of other types can only be set from Python.
OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    tuple[str, ...]: {"nargs": "+"},
    tuple[int, ...]: {"nargs": "+", "type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM:SS"},
    timedelta: {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
    Connection: {
        "type": lambda path: Connection(**json.loads(Path(path).read_text())),
        "metavar": "JSON_FILE",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatewright", description="Run one job on Spark."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted cluster",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result here as Parquet instead of previewing it",
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. The result preview omits session tokens because console output ends up in logs."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gatewright").setLevel(logging.INFO)
    spark = build_session(options.pop("local_cores"))
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.drop("token", "new_token").show(truncate=40)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = dict(inspect.signature(job).parameters)
    if parameters.pop("run", None):
        parameters |= inspect.signature(StreamRun).parameters
    return list(parameters.values())


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type not in OPTION_TYPES:
        return
    required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
        **OPTION_TYPES[param_type],
    )
