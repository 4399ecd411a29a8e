"""Command-line interface: ``python -m gazette JOB --input DIR [--output DIR]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from gazette.functions.values import PORTAL_TIMEZONE
from gazette.jobs import JOBS
from gazette.session import build_session
from gazette.sources.raw import RAW_INPUTS, with_catalog, with_raw_input
from gazette.sources.tables import Tables
from gazette.sources.vote_files import ECH_NAMESPACES, NAMESPACES
from gazette.streaming.runner import StreamOptions
from gazette.workspace import temporary_staging

logger = logging.getLogger(__name__)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the CLI options that correspond to the job's parameters."""
    job_params = inspect.signature(job).parameters
    if "output_dir" in job_params:
        parser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="the folder that the job writes to",
        )
    if "release_id" in job_params:
        parser.add_argument(
            "--release-id", help="give the same id again to complete a stopped run"
        )
    if "publish" in job_params:
        parser.add_argument(
            "--publish", action="store_true", help="publish; the default is a preview"
        )
    if "topics" in job_params:
        parser.add_argument("--topics", nargs="+", help="export only these topics")
    if "run_date" in job_params:
        today = datetime.now(ZoneInfo(PORTAL_TIMEZONE)).date()
        parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=today,
            help="YYYY-MM-DD, by default today",
        )
    if "pace" in job_params:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="take at most this many new files at a time",
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for input this often, such as '30 seconds'",
        )


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        default=".",
        help="the folder with the input tables, by default the current one",
    )
    raw_group = parser.add_argument_group("raw input, in place of a table")
    for option, source in RAW_INPUTS.items():
        raw_group.add_argument(
            f"--{option.replace('_', '-')}", metavar="PATH", help=source.meaning
        )
    raw_group.add_argument(
        "--no-catalog", action="store_true", help="declare that there is no catalog yet"
    )
    raw_group.add_argument(
        "--ech", action="store_true", help="result files use the namespaces of eCH-0252"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gazette", description="Check, convert and publish open-data deliveries."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_input_options(command)
        _add_job_options(command, job)
        command.add_argument(
            "--result",
            help="write the job's result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--fail-if",
            metavar="CONDITION",
            help="exit with 1 if a result row meets this SQL",
        )
    return parser


def _tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    raw_paths = {
        option: path for option in RAW_INPUTS if (path := getattr(args, option))
    }
    tables = with_raw_input(
        Tables(spark, args.input, ECH_NAMESPACES if args.ech else NAMESPACES),
        **raw_paths,
    )
    if tables.input_findings is not None:
        for table, rule, count in (
            tables.input_findings.groupBy("table", "rule").count().collect()
        ):
            logger.warning(
                "The raw files for %s break the rule %s (%d findings)",
                table,
                rule,
                count,
            )
    return with_catalog(tables, None) if args.no_catalog else tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    if "pace" in job_params:
        job_kwargs["pace"] = StreamOptions(args.files_per_batch, args.interval)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gazette").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_staging(spark):
        result = job(spark, _tables(spark, args), **job_kwargs)
        if args.result:
            result.write.parquet(args.result)
        else:
            result.show(truncate=40)
        return 1 if args.fail_if and not result.filter(args.fail_if).isEmpty() else 0
