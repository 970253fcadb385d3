"""Commands that run the built-in jobs on a data directory."""

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from gaugelake.cli.commands import add_command
from gaugelake.plans import catalog


def add_commands(subparsers) -> None:
    """Register the ``run`` subcommand, listing the available jobs in its help."""
    jobs = catalog.get_jobs()
    parser = add_command(
        subparsers, "run", _run, data_dir="a folder of <table>.parquet tables"
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--output", help="write the result to this new path instead of showing it"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in jobs.items()
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a report, an analysis or a model."""
    result = catalog.get_jobs()[options.job](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
