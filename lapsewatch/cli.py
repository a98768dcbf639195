"""Command-line interface: ``python -m lapsewatch JOB ...`` runs any job in :mod:`lapsewatch.plans`.

A job's required parameters become positional arguments and the rest become options. Dataclass parameters
take a JSON object of field overrides, as in ``--settings '{"trees": 100}'``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans import (
    evaluation,
    explanation,
    exploration,
    features,
    intake,
    monitoring,
    outreach,
    preparation,
    scoring,
    streams,
    training,
)
from lapsewatch.session import build_session

_JOB_MODULES = (
    intake,
    exploration,
    features,
    preparation,
    training,
    scoring,
    evaluation,
    explanation,
    monitoring,
    outreach,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is a public function whose first parameter is ``spark``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(job).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Customer-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    parser = build_parser(modules)
    arguments = vars(parser.parse_args(argv))
    job_name = arguments.pop("job")
    result_dir = arguments.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(f"lapsewatch {job_name}")
    try:
        result_df = discover_jobs(modules)[job_name](spark, **arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"lapsewatch {job_name}: {error}\n")
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(param_type) is Sequence:
        kwargs = {
            "nargs": "+",
            "type": _get_argument_converter(get_args(param_type)[0], None),
        }
    else:
        kwargs = {"type": _get_argument_converter(param_type, parameter.default)}

    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _get_argument_converter(param_type: Any, default: Any) -> Callable[[str], Any]:
    def settings(text: str) -> Any:
        overrides = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in json.loads(text).items()
        }
        return dataclasses.replace(default or param_type(), **overrides)

    if dataclasses.is_dataclass(param_type):
        return settings
    if get_origin(param_type) is Mapping:
        return json.loads
    return param_type.fromisoformat if param_type in (date, datetime) else param_type
