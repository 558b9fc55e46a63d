"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin

from tallyloom import catalog
from tallyloom.session import build_session
from tallyloom.sources.formats import FORMATS, write_files
from tallyloom.sources.tables import SchemaMismatch

Jobs = Mapping[str, catalog.Job]

_HELP = {
    "data_dir": "the folder of raw tables",
    "out_dir": "where the job keeps its tables (default: a new folder in spark.checkpoint.dir)",
}


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    jobs = jobs or catalog.jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_path, output_format, num_rows = (
        options.pop(key) for key in ("job", "master", "save", "format", "show")
    )
    try:
        result_df = jobs[job_name](build_session(job_name, master), **options)
        if output_path:
            write_files(result_df, output_path, output_format)
        else:
            result_df.show(num_rows, truncate=40)
    except (FileExistsError, SchemaMismatch) as error:
        raise SystemExit(f"{job_name}: {error}") from None


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or catalog.jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="the Spark master (default: spark-submit's)"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", choices=FORMATS, default="parquet", help="for --save"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    if NoneType in get_args(arg_type):
        arg_type = get_args(arg_type)[0]
    is_sequence = get_origin(arg_type) is Sequence
    if is_sequence:
        arg_type = get_args(arg_type)[0]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_parse_date if arg_type is date else arg_type,
        nargs="+" if is_sequence else None,
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
        help=_HELP.get(parameter.name)
        or f"default: {_format_default(parameter.default)}",
    )


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date like 2024-03-31"
        ) from None


def _format_default(default: object) -> str:
    return " ".join(map(str, default)) if isinstance(default, tuple) else str(default)
