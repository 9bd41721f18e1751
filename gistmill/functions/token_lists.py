"""Operations on a page's token arrays, computed within each row to avoid a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.strings import let


def present(tokens: Column | str) -> Column:
    """Drop null elements, treating a null array as empty."""
    return F.coalesce(F.array_compact(tokens), F.array())


def token_count(tokens: Column | str) -> Column:
    """Count the non-null elements."""
    return F.size(present(tokens))


def page_tokens() -> Column:
    """Concatenate a page's summary and body tokens, in that order."""
    return F.concat(present("summary"), present("body"))


def ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``n`` consecutive tokens, as structs with fields ``0``, ``1`` and so on."""
    ngram_count = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    return F.arrays_zip(
        *(F.slice(tokens, offset + 1, ngram_count) for offset in range(n))
    )


def ngram_keys(tokens: Column, n: int) -> Column:
    """Encode each n-gram as a string key. Length prefixes prevent collisions regardless of token content."""
    if n == 1:
        return tokens

    def build_key(ngram: Column) -> Column:
        words = [ngram[str(offset)] for offset in range(n)]
        return F.concat_ws(
            " ", *(F.octet_length(word).cast("string") for word in words[:-1]), *words
        )

    return F.transform(ngrams(tokens, n), build_key)


def tally(tokens: Column) -> Column:
    """Return a map from each distinct token to its count. The array must not contain nulls."""

    def count_sorted_tokens(sorted_tokens: Column) -> Column:
        distinct_tokens = F.array_distinct(sorted_tokens)
        run_ends = F.transform(
            sorted_tokens,
            lambda token, i: F.when(
                ~token.eqNullSafe(F.get(sorted_tokens, i + 1)), i + 1
            ),
        )
        return F.map_from_arrays(
            distinct_tokens, let(F.array_compact(run_ends), _adjacent_differences)
        )

    return let(F.sort_array(tokens), count_sorted_tokens)


def paired_token_counts(**token_arrays: Column) -> Column:
    """Map each token in either of two arrays to a struct of both counts, with fields named after the keyword arguments."""

    def merge_counts(_: Column, left_count: Column, right_count: Column) -> Column:
        named_counts = zip(token_arrays, (left_count, right_count))
        return F.struct(
            *(
                F.coalesce(count, F.lit(0)).cast("bigint").alias(name)
                for name, count in named_counts
            )
        )

    return F.map_zip_with(*map(tally, token_arrays.values()), merge_counts)


def _adjacent_differences(totals: Column) -> Column:
    return F.transform(
        totals, lambda total, i: total - F.coalesce(F.get(totals, i - 1), F.lit(0))
    )
