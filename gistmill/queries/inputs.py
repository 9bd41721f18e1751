"""Helpers shared by the query modules."""

import sys

from pyspark.sql import SparkSession

from gistmill.operators.lexicon import Lexicon
from gistmill.plans.reports import OutputReport, ProgressEvent
from gistmill.sources.tables import read_table


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read the lemma dictionary and stop words from ``data_dir``."""
    return Lexicon(
        read_table(spark, data_dir, "lemma_forms"),
        read_table(spark, data_dir, "stop_words"),
    )


def show_report(report: ProgressEvent | OutputReport) -> None:
    """Print a job report to stderr, keeping stdout free for the caller."""
    print(report, file=sys.stderr)
