"""Command-line interface with one subcommand per job in ``tillflow.plans`` and a flag for each job option."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillflow.folders import cleanup_scratch
from tillflow.plans import (
    audience,
    backfills,
    changes,
    dimensions,
    logs,
    merchandising,
    monitors,
    orders,
    raw_layer,
    reports,
    summaries,
    traffic,
)
from tillflow.session import build_session
from tillflow.sources.exports import JdbcTable
from tillflow.streaming.runtime import CATCH_UP, DRAIN, UNBOUNDED_RETENTION, RunOptions

_JOB_MODULES = [
    logs,
    changes,
    raw_layer,
    dimensions,
    traffic,
    orders,
    summaries,
    monitors,
    backfills,
    reports,
    merchandising,
    audience,
]
_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``2s``, ``15m``, ``24h``, ``7d`` or ``forever``."""
    if text == "forever":
        return UNBOUNDED_RETENTION
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its flags from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Run one job of the shop warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        if "warehouse_dir" in parameters:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--warehouse",
                dest="warehouse_dir",
                help="folder whose stored summary answers",
            )
            source_group.add_argument(
                "--input",
                dest="data_dir",
                help="folder of input tables to build the summary from",
            )
        else:
            subparser.add_argument(
                "--input",
                dest="data_dir",
                required=True,
                help="folder of the input tables",
            )
        if "output_dir" in parameters:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                help="warehouse folder; without it, this is a trial",
            )
        for parameter in parameters.values():
            if parameter.name == "options":
                streaming_group = subparser.add_argument_group("how the stream runs")
                for field in fields(RunOptions):
                    _add_flag(
                        streaming_group, field.name, field.type, field.metadata["help"]
                    )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_flag(
                    subparser,
                    parameter.name,
                    parameter.annotation,
                    f"default: {parameter.default}",
                )
        result_group = subparser.add_mutually_exclusive_group()
        result_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        result_group.add_argument(
            "--save",
            metavar="FOLDER",
            help="new folder to write the result to, as Parquet",
        )
        result_group.add_argument(
            "--serve",
            nargs=2,
            metavar=("JDBC_URL", "TABLE"),
            help="table to add the new rows to",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job named in ``args``, overriding defaults only for options that were explicitly set."""
    job, cli_args = get_jobs()[args.job], vars(args)
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: cli_args[name] for name in parameters if name in cli_args}
    option_overrides = {
        field.name: cli_args[field.name]
        for field in fields(RunOptions)
        if field.name in cli_args
    }
    if option_overrides:
        job_kwargs["options"] = replace(
            CATCH_UP if args.output_dir else DRAIN, **option_overrides
        )
    return job(spark, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, save, export or show its result, and clean up its scratch space."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"tillflow {args.job}")
    result_df = run(spark, args)
    if args.save:
        result_df.write.parquet(args.save)
    elif args.serve:
        JdbcTable(spark, *args.serve, result_df.schema).create().append_missing(
            result_df
        )
    elif args.show:
        result_df.show(args.show, truncate=40)
    cleanup_scratch(spark)


def _add_flag(parser, name: str, arg_type, text: str) -> None:
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    flag_kwargs = {"default": argparse.SUPPRESS, "help": text}
    if get_origin(arg_type) is Sequence:
        (arg_type,) = get_args(arg_type)
        flag_kwargs["nargs"] = "+"
    if arg_type is bool:
        flag_kwargs["action"] = "store_true"
    else:
        flag_kwargs["type"] = {timedelta: duration, date: date.fromisoformat}.get(
            arg_type, arg_type
        )
    parser.add_argument("--" + name.replace("_", "-"), **flag_kwargs)
