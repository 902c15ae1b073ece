"""Command-line interface: ``python -m gridtally <job> --data-dir <folder> --out-dir <folder> [options]``.

Options are generated from each job's keyword-only parameters, which keeps the CLI in sync with the library.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.catalog import JOBS, Job, get_job_summary
from gridtally.errors import DataError, SchemaError
from gridtally.session import build_session
from gridtally.sinks.store import Store

logger = logging.getLogger("gridtally")


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job and return the exit code: 1 if its input or output directory fails validation, otherwise 0."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = run_job(
            build_session(f"gridtally {job_name}"), jobs[job_name], **options
        )
    except (SchemaError, DataError, FileNotFoundError, FileExistsError) as error:
        logger.error("%s", error)
        return 1
    if rows_to_show:
        result.show(rows_to_show, truncate=False)
    return 0


def run_job(
    spark: SparkSession, job: Job, out_dir: str, **options: object
) -> DataFrame:
    """Run a job and write its result under ``out_dir``. Query-only jobs get the same output layout as the others."""
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, out_dir=out_dir, **options)
    return Store(spark, out_dir, job.__name__).publish(job(spark, **options))


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridtally", description="Energy statistics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job).replace("``", "`"),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parameters = inspect.signature(job).parameters
        if "data_dir" in parameters:
            subparser.add_argument(
                "--data-dir",
                default=".",
                help="folder with the input tables (default: .)",
            )
        subparser.add_argument(
            "--out-dir",
            required=True,
            help="folder below which the job keeps its tables",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print so many rows of the result",
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


class _Pairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if typing.get_origin(param_type) in (typing.Union, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        argument_kwargs = {"action": "store_true"}
    elif param_type in (int, float, str):
        argument_kwargs = {"type": param_type}
    elif typing.get_origin(param_type) is Sequence:
        argument_kwargs = {"type": typing.get_args(param_type)[0], "nargs": "*"}
    elif typing.get_origin(param_type) is Mapping:
        argument_kwargs = {"action": _Pairs, "nargs": "+", "metavar": "KEY=VALUE"}
    else:
        return
    required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}",
        **argument_kwargs,
    )
