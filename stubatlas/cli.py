"""Command-line interface: ``python -m stubatlas JOB INPUT OUTPUT [options]``.

Options are generated from a job's keyword-only parameters. Settings dataclasses expand to one option per field.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stubatlas.jobs import JOBS
from stubatlas.session import build_session
from stubatlas.sources import storage
from stubatlas.sources.tables import Output


def _get_job_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, f"{name}_{field}", value)
        return
    type_kwargs = {
        tuple: {"nargs": "*"},
        int: {"type": int},
        datetime: {"type": _parse_timestamp},
    }.get(type(default), {})
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        metavar="X",
        help="default: %(default)s",
        **type_kwargs,
    )


def _get_option_value(args: argparse.Namespace, name: str, default: object) -> object:
    if dataclasses.is_dataclass(default):
        fields = dataclasses.asdict(default).items()
        return type(default)(
            **{
                field: _get_option_value(args, f"{name}_{field}", value)
                for field, value in fields
            }
        )
    value = getattr(args, name)
    return tuple(value) if isinstance(value, list) else value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stubatlas", description="Map the unfinished work in Python source code."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        job_parser.add_argument("input", help="the folder that holds the job's input")
        job_parser.add_argument(
            "output", help="the folder that receives the job's tables"
        )
        for option, default in _get_job_defaults(job).items():
            _add_option(job_parser, option, default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job. If it does not write its own output, write the result to a table named after the job."""
    job = JOBS[args.job]
    options = {
        name: _get_option_value(args, name, default)
        for name, default in _get_job_defaults(job).items()
    }
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.input, args.output, **options)
    return Output(spark, args.output).write(args.job, job(spark, args.input, **options))


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session() as spark:
        try:
            print(
                f"{args.job}: {run(spark, args).count()} rows, stored below {args.output}"
            )
        finally:
            storage.release_scratch(spark)
