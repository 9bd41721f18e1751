"""Sketch-based vocabulary estimates, computed in a single pass with fixed memory and without shuffling words."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.token_lists import present
from gistmill.operators.counting import frequent_values, sketch_merge_key
from gistmill.operators.vocabulary import explode_words
from gistmill.schemas import TEXT_FIELDS

# 2^14 registers give a standard error of 0.8%; small sets are counted exactly.
_HLL_PRECISION = 14

# For a frequent-items sketch that tracks n items, the count error is below this factor * stream length / n.
_ERROR_PER_TRACKED_ITEM = 3.5


def estimate_distinct_ngrams(
    token_pages: DataFrame, sizes: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return exact total and approximate distinct n-gram counts for summaries, bodies and ``both``."""
    spark = token_pages.sparkSession
    # Add a blank page so every field and size gets an output row, even for empty input.
    blank = spark.range(1, numPartitions=1).select(
        *(F.array().cast("array<string>").alias(f) for f in TEXT_FIELDS)
    )
    unpivoted = (
        token_pages.select(*TEXT_FIELDS)
        .unionByName(blank)
        .unpivot([], list(TEXT_FIELDS), "field", "tokens")
    )
    hashed = unpivoted.select(
        "field",
        F.transform(present("tokens"), lambda token: F.xxhash64(token)).alias("hashes"),
    )
    positions = hashed.select(
        "*", F.posexplode_outer("hashes").alias("position", "first")
    )

    def hash_ngram(size: int) -> Column:
        token_hashes = [
            F.get("hashes", F.col("position") + offset) for offset in range(size)
        ]
        return F.when(token_hashes[-1].isNotNull(), F.xxhash64(*token_hashes))

    def build_sketch(size: int) -> Column:
        ngram = F.col(f"gram_{size}")
        return F.struct(
            F.lit(size).alias("gram_size"),
            F.count(ngram).alias("grams"),
            F.hll_sketch_agg(ngram, _HLL_PRECISION).alias("sketch"),
        )

    return (
        positions.select(
            "field", *(hash_ngram(size).alias(f"gram_{size}") for size in sizes)
        )
        .groupBy("field", sketch_merge_key())
        .agg(F.array(*map(build_sketch, sizes)).alias("sketches"))
        .select("field", F.inline("sketches"))
        .withColumn("field", F.explode(F.array("field", F.lit("both"))))
        .groupBy("field", "gram_size")
        .agg(
            F.sum("grams").alias("total_grams"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_grams"),
        )
    )


def frequent_words(
    token_pages: DataFrame, min_share: float = 0.001, tolerance: float = 0.0001
) -> DataFrame:
    """Return every word that accounts for at least ``min_share`` of all tokens, with its estimated count.

    The error is at most ``tolerance`` times the total token count, so no reported word has a share below
    ``min_share - 2 * tolerance``.
    """
    share_threshold = min_share - tolerance
    max_items_tracked = math.ceil(_ERROR_PER_TRACKED_ITEM / tolerance)
    max_results = math.ceil(1 / (share_threshold - tolerance))
    return (
        frequent_values(
            explode_words(token_pages), F.col("word"), max_results, max_items_tracked
        )
        .filter(F.col("estimate") >= share_threshold * F.col("total"))
        .toDF("word", "estimated_count", "total_tokens")
    )
