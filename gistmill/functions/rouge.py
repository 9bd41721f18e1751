"""ROUGE F-measures between a candidate and a reference, each a token array without nulls."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.token_lists import ngram_keys, paired_token_counts


def rouge_n(candidate: Column, reference: Column, n: int) -> Column:
    """Compute ROUGE-N from n-gram overlap, clipping each n-gram to the smaller of its two counts."""
    counts = F.map_values(
        paired_token_counts(
            ours=ngram_keys(candidate, n), theirs=ngram_keys(reference, n)
        )
    )
    overlap = F.aggregate(
        counts,
        F.lit(0.0),
        lambda acc, pair: acc + F.least(pair["ours"], pair["theirs"]),
    )
    return _f_measure(
        overlap,
        sum(
            F.greatest(F.size(tokens) - n + 1, F.lit(0))
            for tokens in (candidate, reference)
        ),
    )


def rouge_l(candidate: Column, reference: Column) -> Column:
    """Compute ROUGE-L from the longest common subsequence (LCS)."""

    @F.arrow_udf("INT")
    def compute_lcs_lengths(candidates: pa.Array, references: pa.Array) -> pa.Array:
        lengths = [
            _lcs_length(cand.as_py(), ref.as_py())
            for cand, ref in zip(candidates, references)
        ]
        return pa.array(lengths, pa.int32())

    return _f_measure(
        compute_lcs_lengths(candidate, reference), F.size(candidate) + F.size(reference)
    )


def _f_measure(overlap: Column, total_count: Column) -> Column:
    return F.coalesce(F.try_divide(2 * overlap, total_count), F.lit(0.0))


def _lcs_length(candidate: list[str], reference: list[str]) -> int:
    """Compute bit-parallel LCS length (Hyyrö, 2004). Each DP row is an integer whose zero bits mark length increments."""
    position_masks = defaultdict(int)
    for position, token in enumerate(reference):
        position_masks[token] |= 1 << position
    row = full_mask = (1 << len(reference)) - 1
    for token in candidate:
        matches = row & position_masks[token]
        row = (row + matches | row - matches) & full_mask
    return len(reference) - row.bit_count()
