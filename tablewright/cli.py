"""Command-line interface: ``python -m tablewright <job> <input directory> [options]``."""

import argparse
import inspect
import json
import logging
import os
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from types import UnionType

from tablewright.plans.lineage import temporary_snapshots
from tablewright.registry import JOBS
from tablewright.session import build_session

PASSWORD_ENV_VAR = "TABLEWRIGHT_DATABASE_PASSWORD"

ARGUMENT_PARSERS = {
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    Mapping: json.loads,
    Sequence: lambda value: value.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, master, show_rows, save_path = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)

    spark = build_session(master)
    with temporary_snapshots():
        result = JOBS[job_name](spark, **options)
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.parquet(save_path)
        if show_rows:
            result.show(show_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "input_dir",
            nargs="+",
            help="folders of <table>.parquet inputs; the first with one wins",
        )
        _add_job_options(command, job)
        command.add_argument(
            "--master", help="the Spark master, if it is not set by spark-submit"
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the returned rows to this new folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many returned rows",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter after the session and the input directory."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        param_type = _origin_type(parameter.annotation)
        if parameter.name == "password":
            parser.add_argument(
                option,
                default=os.environ.get(PASSWORD_ENV_VAR),
                help=f"or set {PASSWORD_ENV_VAR}",
            )
        elif param_type is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is inspect.Parameter.empty:
            parser.add_argument(
                option, type=ARGUMENT_PARSERS[param_type], required=True
            )
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option,
                type=ARGUMENT_PARSERS[param_type],
                default=parameter.default,
                help=help_text,
            )


def _origin_type(annotation) -> type:
    if isinstance(annotation, UnionType):
        return typing.get_args(annotation)[0]
    return typing.get_origin(annotation) or annotation
