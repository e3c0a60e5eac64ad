"""Command-line interface. Each job is a subcommand, with its keyword arguments exposed as options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from meterflow.errors import MeterflowError
from meterflow.plans.catalog import all_jobs
from meterflow.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterflow", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"type": arg_type, "required": True}
    return {
        "type": arg_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> int:
    """Run the job named in ``argv``, save its result or show the first rows, and return the exit code.

    ``jobs`` holds the available jobs and defaults to all meter jobs.
    """
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("meterflow").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except MeterflowError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
    return 0
