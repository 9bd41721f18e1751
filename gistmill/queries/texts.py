"""Queries on the plain text in the ``articles`` and ``documents`` tables."""

from pyspark.sql import DataFrame, SparkSession

from gistmill import schemas
from gistmill.functions.lengths import text_length_metrics
from gistmill.operators import preprocessing, statistics, summarizers
from gistmill.operators.english import english_lexicon, english_stop_words
from gistmill.operators.extraction import replace_newlines
from gistmill.operators.validation import find_rule_violations
from gistmill.operators.vocabulary import word_counts_by_language
from gistmill.queries.inputs import read_lexicon
from gistmill.schemas import TEXT_FIELDS
from gistmill.sources.tables import read_validated_parquet, read_table, table_path


def newline_replacement(
    spark: SparkSession, data_dir: str, marker: str = "$NL$"
) -> DataFrame:
    """Replace newlines in summaries and bodies with ``marker``."""
    return replace_newlines(
        read_table(spark, data_dir, "articles").drop("internal_links"), marker
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase summaries and bodies and strip accents and possessives."""
    return preprocessing.normalize_fields(
        _articles(spark, data_dir).select("id", *TEXT_FIELDS)
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split summaries and bodies into word and number tokens, without lemmatization or filtering."""
    tokenized = preprocessing.tokenize_fields(
        _articles(spark, data_dir).select("id", *TEXT_FIELDS)
    )
    return tokenized.withColumnsRenamed(
        {field: f"{field}_tokens" for field in TEXT_FIELDS}
    )


def preprocess_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert summaries and bodies to lemma arrays, removing stop words and short words and masking numbers."""
    return preprocessing.preprocess(
        _articles(spark, data_dir), read_lexicon(spark, data_dir)
    )


def english_token_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess articles using only the built-in English stop words and lemmas validated against the corpus."""
    articles = _articles(spark, data_dir)
    return preprocessing.preprocess(
        articles, english_lexicon(articles, english_stop_words(spark))
    )


def corpus_lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a lemma for each distinct token, along with its source, to help extend the dictionary."""
    return preprocessing.propose_lemmas(
        _articles(spark, data_dir), read_table(spark, data_dir, "lemma_forms")
    )


def token_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that preprocessing keeps, masks or drops, grouped by reason."""
    return preprocessing.count_token_outcomes(
        _articles(spark, data_dir), read_lexicon(spark, data_dir)
    )


def document_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language in a plain-text corpus, using the article preprocessing so results are comparable."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    return word_counts_by_language(documents, read_lexicon(spark, data_dir))


def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations in the stored articles. Raise if a column is missing or has the wrong type."""
    return find_rule_violations(
        read_validated_parquet(
            spark, table_path(data_dir, "articles"), schemas.ARTICLES
        )
    )


def article_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters and sentences in each summary and body."""
    metrics = text_length_metrics()
    return (
        read_table(spark, data_dir, "articles")
        .withColumns(metrics)
        .select("id", *metrics)
    )


def article_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of the article lengths."""
    return statistics.describe(
        read_table(spark, data_dir, "articles"), text_length_metrics()
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of article lengths, which the mean and standard deviation do not show."""
    return statistics.length_quantiles(read_table(spark, data_dir, "articles"))


def compression_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how summary length varies across body length buckets."""
    return statistics.compression_by_band(read_table(spark, data_dir, "articles"))


def extractive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top three sentences of each body by centrality, as a readable summarization baseline."""
    return summarizers.select_central_sentences(
        _articles(spark, data_dir), read_lexicon(spark, data_dir)
    )


def summarizer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE scores for the lead, centrality and oracle summarizers against each reference summary."""
    return summarizers.evaluate_summarizers(
        _articles(spark, data_dir), read_lexicon(spark, data_dir)
    )


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles", spread=True)
