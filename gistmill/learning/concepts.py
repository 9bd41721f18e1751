"""Latent semantic analysis (LSA) of token pages, and topic clustering in the LSA space."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.token_lists import page_tokens
from gistmill.learning.sparse_matrix import project_rows, l2_normalize
from gistmill.operators.joins import lookup_join, lookup_join_by_frequency
from gistmill.operators.ordering import top_per_group
from gistmill.operators.word_statistics import (
    store_page_term_counts,
    term_counts,
    compute_idf,
)
from gistmill.sources.scratch import Stored, store

# Relative residual tolerances for the SVD. Clustering needs only a rough approximation of the leading subspace.
_CONCEPT_TOLERANCE = 0.07
_TOPIC_TOLERANCE = 0.15


def compute_page_coordinates(token_pages: DataFrame, dimensions: int = 10) -> DataFrame:
    """Project L2-normalized TF-IDF vectors onto the leading singular vectors.

    Returns ``(id, distinct_words, coordinates)``.
    """
    page_term_counts = store_page_term_counts(token_pages)
    pages = page_term_counts.select(
        "id", F.size("tally").cast("bigint").alias("distinct_words")
    )
    entries = _tfidf_entries(
        page_term_counts, compute_idf(page_term_counts, tallied=True)
    )
    projected = project_rows(entries, dimensions, _CONCEPT_TOLERANCE, unit_rows=True)
    return _with_coordinates(pages, projected, dimensions)


def assign_topics(
    token_pages: DataFrame, topics: int = 10, words_per_topic: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster non-empty pages with k-means in the LSA space and return ``(id, token_count, topic, topic_words)``."""
    page_term_counts = store_page_term_counts(token_pages)
    idf = compute_idf(page_term_counts, tallied=True)
    pages = token_pages.select(
        "id", F.size(page_tokens()).cast("bigint").alias("token_count")
    ).filter("token_count > 0")
    # The first component captures what all pages have in common, so use one more component than there are topics.
    projected = project_rows(
        _tfidf_entries(page_term_counts, idf),
        topics + 1,
        _TOPIC_TOLERANCE,
        unit_rows=True,
        seed=seed,
    )
    points = store(_with_coordinates(pages, projected, topics + 1), "page-directions")

    topic_sizes = F.array(
        *(F.count_if(F.col("topic") == topic) for topic in range(topics))
    )
    assignments = store(
        _cluster_pages(points, topics, seed).select("id", "token_count", "topic"),
        "page-topics",
        sizes=topic_sizes,
    )
    labels = _top_topic_words(page_term_counts, assignments, idf.frame, words_per_topic)
    return lookup_join(assignments.frame, labels, "topic").select(
        "id", "token_count", "topic", "topic_words"
    )


def _tfidf_entries(page_term_counts: DataFrame, idf: Stored) -> DataFrame:
    """Return the non-zero entries of the page-by-word TF-IDF matrix as ``(row, column, weight)``."""
    tfidf = F.col("term_count") * F.col("rarity")
    with_idf = lookup_join_by_frequency(
        term_counts(page_term_counts, tallied=True), idf, "word", "pages"
    ).filter("rarity > 0")
    return with_idf.select(
        F.col("id").alias("row"), F.col("word").alias("column"), tfidf.alias("weight")
    )


def _with_coordinates(
    pages: DataFrame, projected: DataFrame, dimensions: int
) -> DataFrame:
    joined = pages.join(projected.withColumnRenamed("row", "id"), "id", "left")
    return joined.withColumn(
        "coordinates", F.coalesce("coordinates", F.array_repeat(F.lit(0.0), dimensions))
    )


def _cluster_pages(points: Stored, topics: int, seed: int) -> DataFrame:
    if not points.rows:
        return points.frame.withColumn("topic", F.lit(0))
    features = points.frame.withColumn(
        "features", array_to_vector(l2_normalize("coordinates"))
    )
    # The default solver fails when all points are identical.
    k_means = KMeans(
        k=topics, seed=seed, maxIter=15, tol=0.01, solver="row", predictionCol="topic"
    )
    return k_means.fit(features).transform(features)


def _top_topic_words(
    page_term_counts: DataFrame, assignments: Stored, idf: DataFrame, limit: int
) -> DataFrame:
    """Return ``(topic, topic_words)``: words with a high document frequency in the topic relative to the corpus."""
    topic_sizes = assignments.metrics["sizes"]
    topic_freq = F.col("topic_pages") / F.lit(topic_sizes)[F.col("topic")]
    corpus_freq = F.col("pages") / assignments.rows
    scored = (
        page_term_counts.select("id", F.map_keys("tally").alias("words"))
        .join(assignments.frame, "id")
        .select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .agg(F.count("*").alias("topic_pages"))
        .join(idf, "word")
        .select(
            "topic",
            "word",
            (topic_freq * F.ln(topic_freq / corpus_freq)).alias("score"),
        )
    )
    # Pad topics that have too few words with the most frequent corpus words, whose null scores rank last.
    fallbacks = idf.orderBy(F.desc("pages"), "word").limit(limit)
    all_topics = F.explode(F.sequence(F.lit(0), F.lit(len(topic_sizes) - 1)))
    candidates = scored.unionByName(
        fallbacks.select(all_topics.alias("topic"), "word"), allowMissingColumns=True
    )
    deduplicated = candidates.groupBy("topic", "word").agg(
        F.max("score").alias("score")
    )
    return (
        top_per_group(
            deduplicated, "topic", [F.desc_nulls_last("score"), "word"], limit, "place"
        )
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "topic_words"
            )
        )
    )
