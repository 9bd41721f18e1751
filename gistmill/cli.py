"""Command-line interface for the dump processing job."""

import argparse
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException

from gistmill.plans.dump_run import run_dump
from gistmill.plans.settings import Settings, SettingsError
from gistmill.session import build_session
from gistmill.sources.tables import SchemaMismatchError

# Errors in settings, paths or tables, reported as a message instead of a stack trace.
USER_ERRORS = (
    SettingsError,
    SchemaMismatchError,
    FileExistsError,
    FileNotFoundError,
    AnalysisException,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job configured by a properties file, print progress, and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="gistmill", description="Turn wiki dumps into a summarization data set."
    )
    parser.add_argument(
        "settings",
        nargs="?",
        help="properties file, on the local disk or a Hadoop file system",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep finished outputs and complete the others",
    )
    args = parser.parse_args(argv)
    if args.settings is None:
        parser.print_help(sys.stderr)
        return 1

    try:
        settings = Settings.load(args.settings)
        spark = build_session(settings.master, settings.spark_options)
        run_dump(
            spark, settings, resume=args.resume, listener=partial(print, flush=True)
        )
    except USER_ERRORS as error:
        return report_error(parser, error)
    return 0


def report_error(parser: argparse.ArgumentParser, error: Exception) -> int:
    """Print the error to stderr and return the failure exit code."""
    print(f"{parser.prog}: {error}", file=sys.stderr)
    return 1
