"""Queries on the raw page records of the ``dump_pages`` table."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.operators import dump_audit, extraction
from gistmill.plans.publishing import triage_records
from gistmill.sources.scratch import scratch_path
from gistmill.sources.tables import read_table


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID, title, summary (cleaned lead), cleaned body and plain links from each article record."""
    return extraction.extract_articles(_records(spark, data_dir).select("page_xml"))


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ID, namespace, title, redirect target, revision timestamp and wikitext of each record."""
    return extraction.parse_page_fields(_records(spark, data_dir).drop("dump_file"))


def clean_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full wikitext of each record to plain text."""
    return extraction.clean_pages(_records(spark, data_dir).drop("dump_file"))


def lead_body_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record that has a heading into its raw lead and body."""
    return extraction.split_at_first_heading(
        _records(spark, data_dir).drop("dump_file")
    )


def body_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each cleaned body to its prose lines and count the lines removed by each rule."""
    return dump_audit.body_line_counts(_records(spark, data_dir))


def page_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record as an article or with a rejection reason, writing rejected records to a quarantine folder."""
    return triage_records(_records(spark, data_dir), scratch_path(spark, "triage"))


def dump_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, articles and characters per dump file and in total to identify files with low output."""
    return dump_audit.summarize_dump_files(_records(spark, data_dir))


def markup_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markup remaining in summaries and bodies after cleaning."""
    return dump_audit.count_residual_markup(extract_articles(spark, data_dir))


def section_heading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count section headings in the dump to show where leads end and which footers the cleaning misses."""
    return dump_audit.heading_counts(_records(spark, data_dir))


def newest_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each page, with record and version counts across overlapping dump files."""
    return dump_audit.get_latest_records(_records(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_pages", spread=True)
