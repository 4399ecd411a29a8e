"""Command-line interface: ``python -m gazette.llm JOB --input DIR --result DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gazette.llm.jobs import JOBS
from gazette.session import build_session
from gazette.workspace import temporary_staging


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="gazette.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="the folder with the input tables",
        )
        command.add_argument(
            "--result", required=True, help="a new Parquet folder for the job's result"
        )
        if "output_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="a new folder for the job's files",
            )
    job_kwargs = vars(parser.parse_args(argv))
    job = job_kwargs.pop("job")
    result_path = job_kwargs.pop("result")
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_staging(spark):
        job(spark, **job_kwargs).write.parquet(result_path)


if __name__ == "__main__":
    main()
