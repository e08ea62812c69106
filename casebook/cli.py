"""Command-line interface to list jobs, run a job, or analyse a directory of CSV files."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casebook.catalog import JOBS, MODULES, Job, discover_jobs, get_job_options
from casebook.plans.full_analysis import AnalysisPipeline
from casebook.session import build_session
from casebook.sources.outputs import JobOutputs


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument(
        "output_dir", help="where the job's tables and its result are written"
    )
    for name, default in get_job_options(job).items():
        is_bool = isinstance(default, bool)
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if is_bool
            else {"type": type(default)}
        )
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casebook", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting, such as spark.driver.memory=8g",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job on a folder of tables")
    jobs = run.add_subparsers(
        dest="job", required=True, metavar="job", help="a name from the list"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            jobs.add_parser(name, description=_get_docstring_summary(job)), job
        )
    analyse = commands.add_parser("analyse", help="run the whole analysis on CSV files")
    analyse.add_argument("input_dir", help="the folder that holds the CSV files")
    analyse.add_argument(
        "output_dir", help="where everything is written; reuse it to restart"
    )
    return parser


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _format_job_list() -> str:
    width, lines = max(map(len, JOBS)), []
    for module in MODULES:
        lines.append(f"\n{_get_docstring_summary(module)}\n")
        lines += [
            f"  {name:{width}}  {_get_docstring_summary(job)}\n"
            for name, job in discover_jobs(module).items()
        ]
    return "".join(lines)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    return JobOutputs(spark, args.output_dir).write("result", job(spark, **job_kwargs))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        sys.stdout.write(_format_job_list())
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("casebook").setLevel(logging.INFO)
    spark = build_session(args.local_cores, dict(args.conf))
    if args.command == "analyse":
        AnalysisPipeline(spark, args.input_dir, args.output_dir).run().show()
    else:
        _run_job(spark, args).show()
