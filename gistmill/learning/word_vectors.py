"""Word vectors from co-occurrence counts (Levy, Goldberg and Dagan, 2015).

Unlike a trained embedding table, no vocabulary-sized structure has to fit on one machine:
Spark counts the co-occurrences, and each word has its own row and column in a distributed matrix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.token_lists import present
from gistmill.learning.sparse_matrix import project_rows, l2_normalize
from gistmill.operators.joins import lookup_join_by_frequency
from gistmill.operators.vocabulary import word_counts
from gistmill.schemas import TEXT_FIELDS
from gistmill.sources.scratch import store

# Raising context counts to this power keeps rare contexts from dominating the mutual information.
_CONTEXT_SMOOTHING = 0.75
# Similarities depend on the leading subspace as a whole, so individual singular vectors need not fully converge.
_TOLERANCE = 0.25


def train_word_vectors(
    token_pages: DataFrame, dimensions: int = 32, window: int = 3
) -> DataFrame:
    """Return ``(word, count, vector)`` for every word. Vectors are unit length, or zero if no context is informative.

    A word's row holds its positive pointwise mutual information (PPMI) with the words up to ``window`` tokens away.
    The vector is that row's projection onto the leading singular vectors.
    """
    smoothed_count = F.pow("count", _CONTEXT_SMOOTHING)
    words = store(
        word_counts(token_pages), "word-counts", smoothed_total=F.sum(smoothed_count)
    )
    context_prob = (smoothed_count / words.metrics["smoothed_total"]).alias("chance")
    contexts = words.narrowed(F.col("word").alias("context"), context_prob)

    with_probs = lookup_join_by_frequency(
        _count_cooccurrences(token_pages, window), contexts, "context", "chance"
    )
    pairs = lookup_join_by_frequency(with_probs, words, "word", "count")
    pmi = F.ln(F.col("together") / (2 * window * F.col("count") * F.col("chance")))
    entries = (
        pairs.filter(pmi > 0)
        .select("word", "context", pmi)
        .toDF("row", "column", "weight")
    )
    projected = project_rows(
        entries, dimensions, _TOLERANCE, power=0.5
    ).withColumnRenamed("row", "word")
    vector = F.coalesce(
        l2_normalize("coordinates"), F.array_repeat(F.lit(0.0), dimensions)
    )
    return words.frame.join(projected, "word", "left").select(
        "word", "count", vector.alias("vector")
    )


def _count_cooccurrences(token_pages: DataFrame, window: int) -> DataFrame:
    """Return ``(word, context, together)`` counts. Unordered pairs are counted, then mirrored, to halve the shuffle."""
    left, right = F.col("one"), F.col("other")
    pair_counts = (
        token_pages.select(
            F.explode(F.array(*map(present, TEXT_FIELDS))).alias("tokens")
        )
        .select("tokens", F.posexplode("tokens").alias("position", "one"))
        .select(
            left,
            F.explode(F.slice("tokens", F.col("position") + 2, window)).alias("other"),
        )
        .filter(left != right)
        .groupBy(
            F.least(left, right).alias("one"), F.greatest(left, right).alias("other")
        )
        .agg(F.count("*").alias("together"))
    )
    orderings = ((left, right), (right, left))
    mirrored = F.array(
        *(
            F.struct(word.alias("word"), context.alias("context"))
            for word, context in orderings
        )
    )
    return pair_counts.select(F.inline(mirrored), "together")
