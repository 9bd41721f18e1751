"""Baseline models that predict a summary's length and which body words appear in it."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.lengths import token_count_metrics
from gistmill.functions.token_lists import paired_token_counts, present
from gistmill.operators.joins import lookup_join_by_frequency
from gistmill.operators.ordering import top_per_group
from gistmill.schemas import TEXT_FIELDS
from gistmill.sources.scratch import store

_FOLDS = 5

# Pseudocounts that smooth a word's hit rate. A hit is a body word that also appears in the summary.
_PRIOR_HITS, _PRIOR_MISSES = 0.5, 10.0

# Bin width for the log-scale features. Training rows in the same bin are aggregated to keep the training set small.
_FEATURE_STEP = 0.25
_BASE_FEATURES = ("repeats", "length", "spread", "burstiness", "track_record")

_NEWTON_STEPS = 6
_RIDGE_PENALTY = 1.0


def predict_summary_lengths(token_pages: DataFrame) -> DataFrame:
    """Return each page's token counts and the summary length predicted by a least-squares power-law fit."""
    count_columns = (
        metric.alias(name) for name, metric in token_count_metrics().items()
    )
    log_summary = F.ln("summary_tokens")
    log_body = F.ln("body_tokens")
    # ln(0) is null, which excludes pages with an empty summary or body from the fit.
    training_log_body = F.when(log_summary.isNotNull(), log_body)
    lengths = store(
        token_pages.select("id", *count_columns),
        "token-counts",
        slope=F.regr_slope(log_summary, log_body),
        intercept=F.regr_intercept(log_summary, log_body),
        is_determined=F.min(training_log_body) < F.max(training_log_body),
    )
    fit = lengths.metrics
    prediction = (
        F.exp(fit["intercept"] + fit["slope"] * log_body)
        if fit["is_determined"]
        else F.lit(None)
    )
    return lengths.frame.withColumn("expected_tokens", prediction.cast("double"))


def predict_summary_words(token_pages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the body words most likely to appear in each page's summary, with the probability as ``score``.

    Uses logistic regression on the word's page-level and corpus-level statistics and its hit rate in other summaries.
    Pages are split into folds to prevent target leakage from a summary into its own page's scores: each fold is
    scored with the next fold's weights, and hit rates exclude both the page's fold and the previous one.
    """
    body_words = store(_extract_body_words(token_pages), "body-words").frame
    word_stats = store(_aggregate_word_stats(body_words), "word-profiles")
    features_df = lookup_join_by_frequency(
        body_words, word_stats, "word", "spread"
    ).withColumns(
        {
            "repeats": F.ln("term_count"),
            "length": F.ln("body_tokens"),
            "track_record": F.col("track_records")[F.col("fold")],
        }
    )
    binned = features_df.groupBy(
        "fold",
        *(
            (F.rint(F.col(name) / _FEATURE_STEP) * _FEATURE_STEP).alias(name)
            for name in _BASE_FEATURES
        )
    ).agg(F.count("*").alias("words"), F.count_if("is_hit").alias("hits"))
    weights = _fit_per_fold(store(binned, "summary-word-examples").frame)

    scored = features_df.select(
        "id",
        "word",
        _predict_probability(np.roll(weights, -1, axis=0), _feature_columns()).alias(
            "score"
        ),
    )
    ranked = top_per_group(scored, "id", [F.desc("score"), "word"], limit, "word_rank")
    return ranked.select("id", "word_rank", "word", "score")


def _extract_body_words(token_pages: DataFrame) -> DataFrame:
    counts = paired_token_counts(body=F.col("body"), summary=F.col("summary"))
    return (
        token_pages.select(
            "id", *(present(field).alias(field) for field in TEXT_FIELDS)
        )
        .withColumn("body_tokens", F.size("body"))
        .select("id", "body_tokens", F.explode(counts).alias("word", "counts"))
        .filter(F.col("counts.body") > 0)
        .select(
            "id",
            F.pmod(F.xxhash64("id"), _FOLDS).cast("int").alias("fold"),
            "body_tokens",
            "word",
            F.col("counts.body").alias("term_count"),
            (F.col("counts.summary") > 0).alias("is_hit"),
        )
    )


def _aggregate_word_stats(body_words: DataFrame) -> DataFrame:
    def out_of_fold_log_odds(fold: int) -> Column:
        is_out_of_fold = ~F.col("fold").isin(fold, (fold - 1) % _FOLDS)
        hits = F.count_if(is_out_of_fold & F.col("is_hit"))
        misses = F.count_if(is_out_of_fold & ~F.col("is_hit"))
        return F.ln((hits + _PRIOR_HITS) / (misses + _PRIOR_MISSES))

    return body_words.groupBy("word").agg(
        F.ln(F.count("*")).alias("spread"),
        F.ln(F.avg("term_count")).alias("burstiness"),
        F.array(*map(out_of_fold_log_odds, range(_FOLDS))).alias("track_records"),
    )


def _feature_columns() -> list[Column]:
    log_doc_freq = F.col("spread")
    return [
        F.lit(1.0),
        *map(F.col, _BASE_FEATURES),
        log_doc_freq * log_doc_freq,
        log_doc_freq * F.col("repeats"),
    ]


def _predict_probability(
    weights_by_fold: np.ndarray, features: Sequence[Column]
) -> Column:
    log_odds = sum(
        F.lit(weights)[F.col("fold")] * feature
        for weights, feature in zip(weights_by_fold.T, features)
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_per_fold(examples: DataFrame) -> np.ndarray:
    """Fit a ridge logistic regression per fold with Newton's method. One aggregation per step covers all folds."""
    features = _feature_columns()
    num_features = len(features)
    rows, columns = np.triu_indices(num_features)
    probability = F.col("chance")
    residual = F.col("hits") - F.col("words") * probability
    variance = F.col("words") * probability * (1 - probability)
    gradient_agg = F.array(*(F.sum(residual * feature) for feature in features))
    hessian_agg = F.array(
        *(
            F.sum(variance * features[row] * features[column])
            for row, column in zip(rows, columns)
        )
    )

    weights = np.zeros((_FOLDS, num_features))
    for _ in range(_NEWTON_STEPS):
        fold_sums = (
            examples.withColumn("chance", _predict_probability(weights, features))
            .groupBy("fold")
            .agg(gradient_agg, hessian_agg)
        )
        for fold, gradient, upper_triangle in fold_sums.collect():
            hessian = np.zeros((num_features, num_features))
            hessian[rows, columns] = hessian[columns, rows] = upper_triangle
            weights[fold] += np.linalg.solve(
                hessian + _RIDGE_PENALTY * np.eye(num_features),
                gradient - _RIDGE_PENALTY * weights[fold],
            )
    return weights
