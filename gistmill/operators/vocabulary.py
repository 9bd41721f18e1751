"""Word counts over tokenized pages, articles and plain-text documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.token_lists import page_tokens
from gistmill.operators.counting import count_elements
from gistmill.operators.lexicon import Lexicon
from gistmill.operators.ordering import add_range_slices
from gistmill.operators.preprocessing import count_chunks, lemmatize_fields
from gistmill.schemas import TEXT_FIELDS
from gistmill.sources.scratch import store
from gistmill.sources.tables import create_small_table


def explode_words(token_pages: DataFrame) -> DataFrame:
    """Return one ``word`` row for each non-null summary or body token."""
    token_arrays = token_pages.select(F.explode(F.array(*TEXT_FIELDS)).alias("tokens"))
    return token_arrays.select(F.explode("tokens").alias("word")).filter(
        F.col("word").isNotNull()
    )


def word_counts(token_pages: DataFrame) -> DataFrame:
    """Return the vocabulary of tokenized pages as ``(word, count)``."""
    return explode_words(token_pages).groupBy("word").count()


def joined_word_counts(lemmatized_pages: DataFrame) -> DataFrame:
    """Return the vocabulary of pages whose tokens are stored as space-separated text."""
    chunks = count_chunks(lemmatized_pages).filter(F.col("chunk") != "")
    return chunks.select(
        F.col("chunk").alias("word"), F.col("occurrences").alias("count")
    )


def article_word_counts(
    articles: DataFrame, lexicon: Lexicon, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return the preprocessed vocabulary as ``(*by, word, count)``, without building the tokenized pages."""
    return (
        lemmatize_fields(count_chunks(articles, by), lexicon, ["chunk"])
        .select(*by, F.explode("chunk").alias("word"), "occurrences")
        .groupBy(*by, "word")
        .agg(F.sum("occurrences").alias("count"))
    )


def word_and_page_counts(token_pages: DataFrame) -> DataFrame:
    """Return each word's total count and document frequency as ``(word, count, page_count)``."""
    pages = token_pages.select(page_tokens().alias("tokens"))
    return count_elements(
        pages, {"count": F.col("tokens"), "page_count": F.array_distinct("tokens")}
    )


def word_counts_by_field(token_pages: DataFrame) -> DataFrame:
    """Count each word's occurrences and pages for summaries and for bodies, plus the pages that have it in both."""
    array_columns = {
        "summary_count": F.col("summary"),
        "body_count": F.col("body"),
        "summary_pages": F.array_distinct("summary"),
        "body_pages": F.array_distinct("body"),
        "both_pages": F.array_intersect("body", "summary"),
    }
    return count_elements(token_pages, array_columns)


def word_counts_by_language(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(lang, word, count, document_count)`` for a plain-text corpus with ``lang`` and ``text`` columns."""
    lemmatized = lemmatize_fields(documents.select("lang", "text"), lexicon, ["text"])
    array_columns = {"count": F.col("text"), "document_count": F.array_distinct("text")}
    return count_elements(lemmatized, array_columns, by=["lang"])


def rank_words(counts: DataFrame) -> DataFrame:
    """Add ``word_rank`` by descending count, and ``coverage``, the cumulative share of all tokens up to that rank.

    Words are ranked in parallel within range slices, one per shuffle partition. The totals of the preceding
    slices are then added as offsets to turn the local ranks and running sums into global ones.
    """
    order = (F.desc("count"), F.asc("word"))
    sliced = store(add_range_slices(counts, *order), "ranked-words").frame
    slice_totals = sorted(
        sliced.groupBy("slice").agg(F.count("*"), F.sum("count")).collect()
    )

    offsets, total_words, total_tokens = [], 0, 0
    for slice_id, slice_words, slice_tokens in slice_totals:
        offsets.append((slice_id, total_words, total_tokens))
        total_words = total_words + slice_words
        total_tokens = total_tokens + slice_tokens
    offsets_df = create_small_table(
        counts.sparkSession,
        offsets,
        "slice INT, earlier_words BIGINT, earlier_tokens BIGINT",
    )

    window = (
        Window.partitionBy("slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced.join(F.broadcast(offsets_df), "slice").select(
        "word",
        "count",
        (F.col("earlier_words") + F.row_number().over(window)).alias("word_rank"),
        ((F.col("earlier_tokens") + F.sum("count").over(window)) / total_tokens).alias(
            "coverage"
        ),
    )
