"""Command-line interface: ``fareline <job> <data_dir> [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin

from fareline.jobs import Job, get_all_jobs
from fareline.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and show its result or save it as Parquet. ``jobs`` defaults to the trip jobs."""
    jobs = jobs or get_all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareline").setLevel(logging.INFO)

    job = jobs[args.job]
    options = {
        option.name: _resolve_option_value(option, args)
        for option in _get_job_options(job)
    }
    result = job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="fareline", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.default):
                for field in dataclasses.fields(option.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    arg_type = next(iter(get_args(annotation)), annotation)
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    parser.add_argument(
        flag,
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=default,
        # Without an explicit output directory, tables would be lost when the command exits.
        required=name == "output_dir",
        help=None if default is None else "default: %(default)s",
    )


def _resolve_option_value(option: inspect.Parameter, args: argparse.Namespace) -> Any:
    if not dataclasses.is_dataclass(option.default):
        return getattr(args, option.name)
    names = [field.name for field in dataclasses.fields(option.default)]
    return dataclasses.replace(
        option.default, **{name: getattr(args, name) for name in names}
    )
