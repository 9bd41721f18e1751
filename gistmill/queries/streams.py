"""Queries that run a streaming job on one table until all available files are processed."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.queries.inputs import read_lexicon
from gistmill.sources.scratch import scratch_path
from gistmill.sources.tables import stream_table
from gistmill.streaming import jobs


def stream_extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract articles from a stream of raw records and return the appended rows."""
    job = jobs.ArticleExtraction(spark, scratch_path(spark, "extraction"))
    return job.catch_up(stream_table(spark, data_dir, "dump_pages", spread=True))


def stream_lemmatize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize a stream of articles and return the appended rows."""
    job = jobs.ArticleLemmatization(
        spark, scratch_path(spark, "lemmatization"), read_lexicon(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "articles", spread=True))


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over a stream of tokenized pages and return the final vocabulary."""
    job = jobs.RunningVocabulary(spark, scratch_path(spark, "vocabulary"))
    return job.catch_up(stream_table(spark, data_dir, "token_pages", spread=True))


def stream_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate length statistics over a stream of articles and return the latest published report."""
    job = jobs.LengthReport(spark, scratch_path(spark, "lengths"))
    return job.catch_up(stream_table(spark, data_dir, "articles"))


def stream_upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current article for each page in the edit stream, handling late events, duplicates and deletes."""
    job = jobs.CurrentArticlesJob(spark, scratch_path(spark, "current-articles"))
    return job.catch_up(stream_table(spark, data_dir, "page_edits"))


def stream_daily_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of edits by day and return the latest published report."""
    job = jobs.DailyEditReport(spark, scratch_path(spark, "daily-edits"))
    return job.catch_up(stream_table(spark, data_dir, "page_edits", spread=True))
