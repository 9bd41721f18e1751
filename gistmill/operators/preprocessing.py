"""Tokenization and lemmatization of article text, with token-level reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions import text
from gistmill.operators.lexicon import Lexicon, one_lemma_per_form
from gistmill.schemas import TEXT_FIELDS


def normalize_fields(df: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Replace each text column with its normalized form."""
    return df.withColumns({field: text.normalize(F.col(field)) for field in fields})


def tokenize_fields(df: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Replace each text column with its tokens, without lemmatization or filtering."""
    return df.withColumns({field: text.tokenize(F.col(field)) for field in fields})


def lemmatize_fields(
    df: DataFrame, lexicon: Lexicon, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Replace each text column with its filtered lemmas, preserving order and masking numbers."""
    return lexicon.keep_words(tokenize_fields(df, fields), fields)


def preprocess(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Convert articles to token pages: ``id`` and ``title`` unchanged, ``summary`` and ``body`` as word lists."""
    return lemmatize_fields(articles.select("id", "title", *TEXT_FIELDS), lexicon)


def join_tokens(token_pages: DataFrame) -> DataFrame:
    """Concatenate the word lists of token pages into space-separated text, the published output format."""
    return token_pages.withColumns(
        {field: F.concat_ws(" ", field) for field in TEXT_FIELDS}
    )


def count_chunks(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split text into chunks on spaces and newlines, and return ``(*by, chunk, occurrences)``.

    Normalization and tokenization never cross whitespace, so a job that only needs counts can process
    each distinct chunk once instead of every text. ``by`` may include ``field``.
    """
    id_cols = [name for name in by if name != "field"]
    texts = articles.unpivot(id_cols, list(TEXT_FIELDS), "field", "text")
    chunks = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")
    return (
        texts.select(*by, F.explode(chunks).alias("chunk"))
        .groupBy(*by, "chunk")
        .agg(F.count("*").alias("occurrences"))
    )


def count_tokens(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, token, occurrences)`` over summaries and bodies, without lemmatization or filtering."""
    return (
        tokenize_fields(count_chunks(articles, by), ["chunk"])
        .select(*by, F.explode("chunk").alias("token"), "occurrences")
        .groupBy(*by, "token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def propose_lemmas(articles: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Look up a lemma for each distinct token, falling back to the plural rules and then to the token itself."""
    source = F.when(F.col("lemma").isNotNull(), "dictionary").when(
        F.col("singular").isNotNull(), "suffix"
    )
    return (
        count_tokens(articles)
        .join(one_lemma_per_form(lemma_forms), "token", "left")
        .withColumn("singular", text.singular(F.col("token")))
        .select(
            "token",
            F.coalesce("lemma", "singular", "token").alias("lemma"),
            source.otherwise("unchanged").alias("lemma_source"),
            "occurrences",
        )
    )


def count_token_outcomes(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count tokens and distinct lemmas per field and outcome: kept, masked, or the reason they were dropped."""
    outcome = text.classify_lemma(F.col("lemma"), F.col("is_stop_word"))
    return (
        lexicon.annotate(count_tokens(articles, by=["field"]))
        .groupBy("field", outcome.alias("outcome"))
        .agg(
            F.sum("occurrences").alias("token_count"),
            F.count_distinct("lemma").alias("distinct_lemmas"),
        )
    )
