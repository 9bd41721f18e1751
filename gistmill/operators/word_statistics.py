"""Word statistics for tokenized pages: TF-IDF keywords, collocations and summary n-gram overlap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.token_lists import (
    ngram_keys,
    ngrams,
    page_tokens,
    paired_token_counts,
    present,
    tally,
)
from gistmill.operators.joins import lookup_join, lookup_join_by_frequency
from gistmill.operators.ordering import top_per_group
from gistmill.schemas import TEXT_FIELDS
from gistmill.session import default_settings
from gistmill.sources.scratch import Stored, store

# Round scores to this many decimals when ranking, so ties do not depend on floating-point error in the logarithm.
_SCORE_DECIMALS = 9


def store_page_term_counts(token_pages: DataFrame) -> DataFrame:
    """Materialize per-page term counts as ``(id, tally)`` for jobs that would otherwise rescan the pages.

    ``term_counts`` and ``compute_idf`` accept this table instead of the pages when called with ``tallied=True``.
    """
    return store(
        token_pages.select("id", tally(page_tokens()).alias("tally")), "page-tallies"
    ).frame


def term_counts(token_pages: DataFrame, *, tallied: bool = False) -> DataFrame:
    """Return ``(id, word, term_count)`` over the summary and body of each page, without a shuffle."""
    counts = F.col("tally") if tallied else tally(page_tokens())
    return token_pages.select("id", F.explode(counts).alias("word", "term_count"))


def compute_idf(token_pages: DataFrame, *, tallied: bool = False) -> Stored:
    """Compute each word's document frequency and smoothed inverse document frequency as ``(word, pages, rarity)``."""
    page_count = token_pages.agg(F.count("*")).scalar()
    words = F.map_keys("tally") if tallied else F.array_distinct(page_tokens())
    doc_freqs = (
        token_pages.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("pages"))
    )
    return store(
        doc_freqs.withColumn("rarity", F.ln((page_count + 1) / (F.col("pages") + 1))),
        "word-rarities",
    )


def top_keywords(token_pages: DataFrame, limit: int = 10) -> DataFrame:
    """Return each page's top words by TF-IDF. The pages are read and their terms counted only once."""
    page_terms = store_page_term_counts(token_pages)
    idf = compute_idf(page_terms, tallied=True)
    weighted = lookup_join_by_frequency(
        term_counts(page_terms, tallied=True), idf, "word", "pages"
    )
    scored = weighted.select(
        "id",
        "word",
        F.col("term_count").cast("bigint"),
        (F.col("term_count") * F.col("rarity")).alias("score"),
    )
    order = [F.rint(F.col("score") * 10**_SCORE_DECIMALS).desc(), F.asc("word")]
    ranked = top_per_group(scored, "id", order, limit, "keyword_rank")
    # Term counts are smaller than pages. Use one task per file so no task sorts more pages than a counting task read.
    min_partitions = max(len(page_terms.inputFiles()), 1)
    with default_settings(
        page_terms.sparkSession,
        {"spark.sql.files.minPartitionNum": str(min_partitions)},
    ):
        return store(
            ranked.select("id", "keyword_rank", "word", "term_count", "score"),
            "keywords",
        ).frame


def collocations(token_pages: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams that occur at least ``min_count`` times, with their ``lift`` (observed / expected count).

    Expected counts are based on all bigrams, including those below ``min_count``.
    """
    token_arrays = token_pages.select(
        F.explode(F.array(*map(present, TEXT_FIELDS))).alias("tokens")
    )
    bigrams = token_arrays.select(
        F.inline(ngrams(F.col("tokens"), 2)).alias("first_word", "second_word")
    )
    pair_counts = store(_count_pairs(bigrams), "word-pairs", total=F.sum("pair_count"))

    marginals = store(_word_totals(pair_counts.frame, min_count), "word-totals")
    frequent_pairs = pair_counts.frame.filter(F.col("pair_count") >= min_count)
    for key in ("first_word", "second_word"):
        # A lookup join may read its input twice. Materialize it to avoid repeating the full scan or the previous join.
        materialized = store(frequent_pairs, "frequent-pairs").frame
        frequent_pairs = lookup_join(
            materialized,
            marginals.narrowed(F.col("word").alias(key), f"{key}_total"),
            key,
        )
    marginal_product = F.col("first_word_total") * F.col("second_word_total")
    lift = (
        F.col("pair_count")
        * float(pair_counts.metrics["total"] or 0)
        / marginal_product
    )
    return frequent_pairs.select(
        "first_word", "second_word", "pair_count", lift.alias("lift")
    )


def summary_overlap(token_pages: DataFrame, sizes: Sequence[int] = (1, 2)) -> DataFrame:
    """Compute the share of summary n-grams found in the body, per page and n-gram size, without a shuffle.

    ``matched_grams`` clips each n-gram to its count in the body, as ROUGE does; ``novel_grams`` counts those
    that never appear in the body.
    """

    def count_ngrams(size: int) -> Column:
        counts = F.map_values(
            paired_token_counts(
                **{field: ngram_keys(F.col(field), size) for field in TEXT_FIELDS}
            )
        )
        summary_grams = F.filter(counts, lambda gram: gram["summary"] > 0)
        return F.struct(F.lit(size).alias("gram_size"), summary_grams.alias("grams"))

    def sum_grams(count_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "grams", F.lit(0).cast("bigint"), lambda acc, gram: acc + count_fn(gram)
        )

    return (
        token_pages.select(
            "id", *(present(field).alias(field) for field in TEXT_FIELDS)
        )
        .select("id", F.inline(F.array(*map(count_ngrams, sizes))))
        .select(
            "id",
            "gram_size",
            sum_grams(lambda gram: gram["summary"]).alias("summary_grams"),
            sum_grams(lambda gram: F.least(gram["summary"], gram["body"])).alias(
                "matched_grams"
            ),
            sum_grams(
                lambda gram: F.when(gram["body"] == 0, gram["summary"]).otherwise(0)
            ).alias("novel_grams"),
        )
        .withColumn("overlap", F.try_divide("matched_grams", "summary_grams"))
    )


def _count_pairs(bigrams: DataFrame) -> DataFrame:
    """Count bigrams, returning ``(first_word, second_word, pair_count)``.

    Most pairs are rare, so map-side aggregation removes few rows. Each pair is shuffled as one string, which
    compresses better than two. Tokens may contain spaces, so the first token's space count marks the split point.
    """
    space = F.lit(" ")
    space_count = F.octet_length("first_word") - F.octet_length(
        F.replace("first_word", space)
    )
    phrases = bigrams.select(
        space_count.alias("spaces"),
        F.concat("first_word", space, "second_word").alias("phrase"),
    )
    phrase_counts = phrases.groupBy("spaces", "phrase").agg(
        F.count("*").alias("pair_count")
    )
    first = F.call_function(
        "substring_index", F.col("phrase"), space, F.col("spaces") + 1
    )
    # Splitting by byte offset is exact even if a token ends partway through a multi-byte character.
    second = F.substr(F.col("phrase").cast("binary"), F.octet_length(first) + 2).cast(
        "string"
    )
    return phrase_counts.select(
        first.alias("first_word"), second.alias("second_word"), "pair_count"
    )


def _word_totals(pair_counts: DataFrame, min_count: int) -> DataFrame:
    """Return the marginals ``(word, first_word_total, second_word_total)`` over all pairs, for words in frequent ones."""
    words = pair_counts.select(
        "pair_count",
        F.posexplode(F.array("first_word", "second_word")).alias("place", "word"),
    )
    count = F.col("pair_count")
    position = F.col("place")
    marginals = words.groupBy("word").agg(
        F.bool_or(count >= min_count).alias("is_needed"),
        F.sum(F.when(position == 0, count).otherwise(0))
        .cast("double")
        .alias("first_word_total"),
        F.sum(F.when(position == 1, count).otherwise(0))
        .cast("double")
        .alias("second_word_total"),
    )
    return marginals.filter("is_needed").drop("is_needed")
