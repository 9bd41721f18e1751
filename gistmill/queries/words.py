"""Queries on the token arrays of the ``token_pages`` table."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.functions.lengths import token_count_metrics
from gistmill.operators import sketches, statistics, vocabulary, word_statistics
from gistmill.operators.preprocessing import join_tokens
from gistmill.plans.publishing import write_lemmatized
from gistmill.queries.inputs import show_report
from gistmill.sources.scratch import scratch_path
from gistmill.sources.tables import read_table


def export_token_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as space-separated text and return those rows with their token counts."""
    pages = _token_pages(spark, data_dir)
    show_report(write_lemmatized(pages, scratch_path(spark, "lemmatized")))
    return join_tokens(pages.withColumns(token_count_metrics()))


def token_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of the token counts."""
    return statistics.describe(
        read_table(spark, data_dir, "token_pages"), token_count_metrics()
    )


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across summaries and bodies."""
    return vocabulary.word_counts(_token_pages(spark, data_dir))


def vocabulary_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrence and page counts, separately for summaries and bodies."""
    return vocabulary.word_counts_by_field(_token_pages(spark, data_dir))


def vocabulary_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute the cumulative token coverage at each rank."""
    return vocabulary.rank_words(vocabulary_counts(spark, data_dir))


def summary_body_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how extractive each summary is: the fraction of its unigrams and bigrams also found in the body."""
    return word_statistics.summary_overlap(_token_pages(spark, data_dir))


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top ten keywords by TF-IDF."""
    return word_statistics.top_keywords(_token_pages(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams and their lift, as candidates for multi-word vocabulary entries."""
    return word_statistics.collocations(_token_pages(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams, bigrams and trigrams."""
    return sketches.estimate_distinct_ngrams(_token_pages(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for at least 0.1% of all tokens, as stop word candidates."""
    return sketches.frequent_words(_token_pages(spark, data_dir))


def _token_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "token_pages", spread=True)
