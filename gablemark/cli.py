"""Command-line interface: ``gablemark JOB DATA_DIR [options]``. Options map to a job's keyword-only parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from gablemark.jobs import discover_jobs
from gablemark.session import build_session

_CONVERTERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gablemark", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--master", help="where to run; by default, spark-submit decides"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print, without --save",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, output_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif show_rows:
        result_df.show(show_rows)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        option_kwargs = {"nargs": "+"}
    else:
        option_kwargs = {"type": _CONVERTERS[param_type]}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **option_kwargs
    )
