"""Per-word weights for document quality, estimated from labelled documents.

A word's weight is its log-count ratio between good and bad documents (Wang and Manning, 2012). Texts are assigned to
folds by hashing their words, and each text is scored with out-of-fold counts only. This prevents label leakage from a
text or its duplicates into its features, so a classifier can be trained on the same documents that were counted.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.llm.rows import iter_utf8_bytes
from gistmill.llm.words import Words

# Feature hashing keeps the table at two megabytes regardless of vocabulary size.
_NUM_FOLDS = 4
_NUM_HASH_BUCKETS = 1 << 17

# Additive smoothing with class-neutral pseudocounts: extra documents per word and extra words per text.
# This shrinks the scores of rare words and short texts towards zero.
_SMOOTHING_DOCUMENTS = 10
_SMOOTHING_WORDS = 50


@dataclass(frozen=True)
class WordLogLikelihoodRatios:
    """Log-likelihood ratios of words in good versus bad texts, indexed by fold and hash bucket."""

    table: np.ndarray

    @classmethod
    def learn(cls, labelled: DataFrame) -> Self:
        """Fit on the distinct words of each ``(text, is_good)`` row. Duplicates with the same label count once."""
        is_good, cell, count = (
            column.to_numpy() for column in count_cells(labelled).toArrow().columns
        )
        counts = np.zeros((2, _NUM_FOLDS, _NUM_HASH_BUCKETS), np.float32)
        counts[is_good, cell // _NUM_HASH_BUCKETS, cell % _NUM_HASH_BUCKETS] = count

        out_of_fold_counts = counts.sum(axis=1, keepdims=True) - counts
        totals = out_of_fold_counts.sum(axis=2, keepdims=True) + 1
        log_bad, log_good = np.log(
            out_of_fold_counts * totals.sum(axis=0) / totals + _SMOOTHING_DOCUMENTS
        )
        return cls(log_good - log_bad)

    def weigh(self, word_hashes: np.ndarray) -> float:
        """Return the smoothed mean weight of a text's words. Positive means good; unknown words are neutral."""
        weights = self.table[_assign_fold(word_hashes)][word_hashes % _NUM_HASH_BUCKETS]
        return float(weights.sum()) / (len(weights) + _SMOOTHING_WORDS)


def count_cells(labelled: DataFrame) -> DataFrame:
    """Return ``(is_good, cell, count)``: the number of distinct texts per class with a word in each table cell."""
    texts = labelled.select(
        "is_good", F.arrow_udf(_cells, "array<int>")("text").alias("cells")
    ).distinct()
    # With a plain explode, Spark infers a filter and pushes it below the label join, evaluating it on the whole corpus.
    exploded = texts.select(
        F.col("is_good").cast("int"), F.explode_outer("cells").alias("cell")
    )
    return exploded.filter(F.isnotnull("cell")).groupBy("is_good", "cell").count()


def _assign_fold(word_hashes: np.ndarray) -> int:
    return int(word_hashes.sum()) % _NUM_FOLDS


def _cells(texts: pa.Array) -> pa.Array:
    """Return the indices of each text's distinct words in the flattened table."""
    hashed = (
        words.hashes(np.arange(len(words)), 1)
        for words in map(Words, iter_utf8_bytes(texts))
    )
    cells = [
        np.unique((hashes % _NUM_HASH_BUCKETS).astype(np.int32))
        + _assign_fold(hashes) * _NUM_HASH_BUCKETS
        for hashes in hashed
    ]
    return pa.array(cells, pa.list_(pa.int32()))
