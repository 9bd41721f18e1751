"""Queries on the ``page_edits`` change feed and its effect on ``articles``."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.operators.edits import classify_changes, build_summary_history
from gistmill.plans.updates import ArticleStore, VocabularyStore
from gistmill.queries.inputs import read_lexicon
from gistmill.sources.scratch import scratch_path
from gistmill.sources.tables import read_table


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all edits to the article dataset, then write and return the new version."""
    article_store = ArticleStore(
        spark, scratch_path(spark, "articles"), read_table(spark, data_dir, "articles")
    )
    article_store.upsert(read_table(spark, data_dir, "page_edits"))
    return article_store.read()


def article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the change to each edited page's article and flag the fields that changed."""
    return classify_changes(
        read_table(spark, data_dir, "articles"),
        read_table(spark, data_dir, "page_edits"),
    )


def vocabulary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored vocabulary from the edited pages and return the old and new counts."""
    articles = read_table(spark, data_dir, "articles", spread=True)
    vocab_store = VocabularyStore(
        spark,
        scratch_path(spark, "vocabulary"),
        articles,
        read_lexicon(spark, data_dir),
    )
    old_counts = vocab_store.read().withColumnRenamed("count", "old_count")
    vocab_store.refresh(read_table(spark, data_dir, "page_edits"))
    new_counts = vocab_store.read().withColumnRenamed("count", "new_count")
    return old_counts.join(new_counts, "word", "full").fillna(0)


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each edited page's summary for point-in-time reconstruction."""
    return build_summary_history(read_table(spark, data_dir, "page_edits", spread=True))
