"""Command-line interface: ``python -m tallyhouse SUBJECT JOB --data-dir DIR [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    costs,
    films,
    inspections,
    networks,
    outbreak,
    profiles,
    register,
    sensors,
    trackers,
    upkeep,
)
from tallyhouse.session import build_session
from tallyhouse.sources.stored import write_table
from tallyhouse.streaming.runner import TriggerConfig

Job = Callable[..., DataFrame]

JOB_MODULES = {
    "outbreak": outbreak,
    "register": register,
    "films": films,
    "profiles": profiles,
    "networks": networks,
    "inspections": inspections,
    "costs": costs,
    "sensors": sensors,
    "trackers": trackers,
    "upkeep": upkeep,
}

_TABLE_TYPES = (DataFrame, DataFrame | None)
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "*"},
    Sequence[str]: {"nargs": "+"},
    **dict.fromkeys(_TABLE_TYPES, {"metavar": "PARQUET_PATH"}),
}


def discover_jobs(
    modules: Mapping[str, ModuleType] = JOB_MODULES,
) -> dict[str, dict[str, Job]]:
    return {
        subject: {name: getattr(module, name) for name in module.__all__}
        for subject, module in modules.items()
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_help_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("%", "%%")


def _format_default(default: object) -> str:
    return " ".join(map(str, default)) if isinstance(default, tuple) else str(default)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for param in _get_job_parameters(job):
        if param.annotation is TriggerConfig:
            parser.add_argument(
                "--every",
                help="keep running, with a batch this often, such as '1 minute'",
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="the most files in one batch"
            )
            continue
        required = param.default is param.empty
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            required=required,
            default=param.default,
            help=(
                None
                if required or param.default is None
                else f"default: {_format_default(param.default)}"
            ),
            **_ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {}),
        )
    parser.add_argument(
        "--save",
        metavar="TABLE_DIR",
        help="store the result instead of showing its first rows",
    )
    parser.set_defaults(job=job)


def build_parser(
    modules: Mapping[str, ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subject_parsers = parser.add_subparsers(required=True, metavar="SUBJECT")
    for subject, jobs in discover_jobs(modules).items():
        job_parsers = subject_parsers.add_parser(
            subject, help=_get_help_summary(modules[subject])
        ).add_subparsers(required=True, metavar="JOB")
        for name, job in jobs.items():
            _add_job_arguments(
                job_parsers.add_parser(
                    name, help=_get_help_summary(job), description=inspect.getdoc(job)
                ),
                job,
            )
    return parser


def _resolve_argument(
    spark: SparkSession, param: inspect.Parameter, args: argparse.Namespace
) -> object:
    if param.annotation is TriggerConfig:
        return replace(
            param.default, every=args.every, files_per_batch=args.files_per_batch
        )
    value = getattr(args, param.name)
    return (
        spark.read.parquet(value)
        if value and param.annotation in _TABLE_TYPES
        else value
    )


def main(
    argv: Sequence[str] | None = None, modules: Mapping[str, ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = args.job(
        spark,
        **{
            param.name: _resolve_argument(spark, param, args)
            for param in _get_job_parameters(args.job)
        },
    )
    if args.save:
        write_table(result_df, args.save)
    else:
        result_df.show(truncate=False)
