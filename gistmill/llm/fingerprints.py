"""Bottom-k sketches of a text's word shingles, as column expressions.

A sketch is the ``k`` smallest distinct shingle hashes, in ascending order: a uniform sample of the shingles that is
consistent across texts. Merging sketches gives the sketch of their union. Two sketches estimate Jaccard similarity and
containment, and one estimates the number of distinct shingles. All three are exact below ``k`` shingles.
Pass the same ``k`` to every function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.strings import let, quoted_col
from gistmill.llm.rows import unwrap_columns, wrap_columns
from gistmill.llm.words import collapse_whitespace
from gistmill.operators.ordering import top_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Hashes use 63 bits so that they sort identically as signed integers, unsigned integers and hex strings.
_HASH_RANGE = float(1 << 63)


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the ``sketch`` of each row's ``text`` and its ``distinct_shingles`` estimate, without a shuffle.

    Each text column ``x`` in ``compare_with``, such as another revision, adds ``x_sketch``, the Jaccard similarity
    ``near_x`` and the containment ``contained_in_x``. Null text is treated as empty. All rows, including duplicates,
    and all other columns are preserved; an added column overwrites any existing column of the same name.
    """
    text_cols = {
        "sketch": "text",
        **{f"{name.lower()}_sketch": name for name in compare_with},
    }
    sketched = wrap_columns(
        docs,
        **{
            alias: compute_sketch(quoted_col(name), k, shingle_words)
            for alias, name in text_cols.items()
        },
    )
    doc_sketch = F.col("sketch")
    estimates = {"distinct_shingles": distinct_shingles(doc_sketch, k)}
    for name in map(str.lower, compare_with):
        estimates[f"near_{name}"] = estimate_jaccard(
            doc_sketch, F.col(f"{name}_sketch"), k
        )
        estimates[f"contained_in_{name}"] = estimate_containment(
            doc_sketch, F.col(f"{name}_sketch"), k
        )
    return unwrap_columns(sketched.withColumns(estimates), docs, *text_cols, *estimates)


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of ``text``. Text shorter than a shingle is one shingle; blank or null text gives ``[]``."""

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(*(F.get(words, start + i) for i in range(shingle_words))), 1
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.array_size(words) - shingle_words, F.lit(0))
        )
        return F.when(words[0] != "", F.transform(starts, hash_at)).otherwise(F.array())

    return _bottom_k(
        let(F.split(F.trim(collapse_whitespace(text)), " "), hash_shingles), k
    )


def merge_sketches(*sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge sketches into the sketch of the union of their shingles.

    Merging chunks that overlap by ``shingle_words - 1`` words gives the sketch of the full text.
    """
    return _bottom_k(F.concat(*sketches), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty sketches have similarity 1."""
    union_sketch = merge_sketches(left, right, k=k)
    return let(
        union_sketch,
        lambda hashes: _overlap_fraction(hashes, F.array_intersect(left, right)),
    )


def estimate_containment(query: Column, target: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``target``, or 1 if ``query`` is empty.

    When ``target`` holds ``k`` hashes, only hashes up to its maximum are comparable. Return null if a non-empty
    ``query`` has none in that range.
    """
    comparable = let(
        F.get(target, k - 1),
        lambda last: F.filter(query, lambda value: last.isNull() | (value <= last)),
    )

    def compute_fraction(hashes: Column) -> Column:
        return F.when(
            (F.array_size(hashes) > 0) | (F.array_size(query) == 0),
            _overlap_fraction(hashes, target),
        )

    return let(comparable, compute_fraction)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about ``1 / sqrt(k)``."""
    kmv_estimate = (k - 1) * _HASH_RANGE / (F.get(hashes, k - 1) + 1.0)
    return F.coalesce(kmv_estimate, F.array_size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Parse a sketch serialized by ``sketch_to_hex``."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit("(.{16})"))
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def merge_sketches_by_group(
    df: DataFrame, group_col: str, hashes: Column, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group, such as all documents from a source, into a ``(<group_col>, sketch)`` row.

    Each task emits at most ``k`` hashes per group, regardless of group size. Null keys form their own group.
    """
    distinct_hashes = df.select(
        F.col(group_col).alias("group"), F.explode_outer(hashes).alias("hash")
    ).distinct()
    bottom_k = top_per_group(
        distinct_hashes, "group", [F.asc_nulls_last("hash")], k, "rank"
    )
    return bottom_k.groupBy(F.col("group").alias(group_col)).agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _overlap_fraction(sample: Column, hashes: Column) -> Column:
    overlap_count = F.array_size(F.array_intersect(sample, hashes))
    return F.coalesce(F.try_divide(overlap_count, F.array_size(sample)), F.lit(1.0))
