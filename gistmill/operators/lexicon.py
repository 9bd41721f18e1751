"""Dictionary-based lemmatization and stop word filtering."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gistmill import schemas
from gistmill.functions.strings import lower_case
from gistmill.functions.text import NUMBER_PATTERN, NUMBER_TOKEN, WORD_PATTERN
from gistmill.operators.joins import lookup_join
from gistmill.operators.row_lookup import RowLookup
from gistmill.sources.tables import create_small_table


def one_lemma_per_form(lemma_forms: DataFrame) -> DataFrame:
    """Deduplicate to one ``(token, lemma)`` row per form, keeping the smallest lowercased lemma regardless of tag."""
    candidates = lemma_forms.dropna(subset=["form", "lemma"]).withColumn(
        "lemma", lower_case("lemma")
    )
    return candidates.groupBy(F.col("form").alias("token")).agg(
        F.min("lemma").alias("lemma")
    )


class Lexicon:
    """Lemmatizes tokens, removes stop words and masks numbers.

    A token missing from the dictionary is its own lemma. Dictionaries of up to about two million forms are broadcast,
    so pages are lemmatized without a shuffle. Larger dictionaries are joined with the distinct tokens of each page.
    """

    def __init__(self, lemma_forms: DataFrame, stop_words: DataFrame):
        word = F.col("word")
        stop_list = stop_words.filter(word.isNotNull()).select(word).distinct()
        # Every token whose lemma is a stop word has an entry, so unmatched tokens need no separate stop word lookup.
        self._entries = (
            one_lemma_per_form(lemma_forms)
            .join(stop_list.select(word.alias("token")), "token", "full")
            .select("token", F.coalesce("lemma", "token").alias("lemma"))
            .join(stop_list, F.col("lemma") == word, "left")
            .select("token", "lemma", word.isNotNull().alias("is_stop_word"))
        )

    @classmethod
    def without_dictionary(cls, stop_words: DataFrame) -> "Lexicon":
        """Create a lexicon with an empty dictionary, for filtering tokens that are already lemmatized."""
        return cls(
            create_small_table(stop_words.sparkSession, [], schemas.DICTIONARY),
            stop_words,
        )

    def annotate(self, tokens: DataFrame) -> DataFrame:
        """Add ``lemma`` and ``is_stop_word`` to a DataFrame with a ``token`` column."""
        return lookup_join(tokens, self._table.stored, "token", "left").withColumns(
            {
                "lemma": F.coalesce("lemma", "token"),
                "is_stop_word": F.coalesce("is_stop_word", F.lit(False)),
            }
        )

    def keep_words(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Lemmatize and filter the tokens in ``fields``, which must be all arrays or all arrays of arrays."""
        find_entries = self._table.finder()
        list_type = df.schema[fields[0]].dataType.toNullable()

        @F.arrow_udf(list_type)
        def lemmatize(token_lists: pa.Array, entries: pa.Array) -> pa.Array:
            return _map_tokens(
                token_lists,
                lambda tokens: _tokens_to_words(tokens, find_entries(entries, tokens)),
            )

        is_nested = isinstance(list_type.elementType, ArrayType)
        all_tokens = F.concat(*fields)
        with_entries = self._table.attach(
            df, F.flatten(all_tokens) if is_nested else all_tokens, "_entries"
        )
        return with_entries.withColumns(
            {field: lemmatize(field, "_entries") for field in fields}
        ).drop("_entries")

    @cached_property
    def _table(self) -> RowLookup:
        return RowLookup(self._entries, "token")


def _map_tokens(
    token_lists: pa.Array, transform: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``transform`` to the tokens in each list, once per distinct token, and drop null results."""
    offsets = np.append(0, np.cumsum(token_lists.value_lengths().fill_null(0)))
    elements = token_lists.flatten()
    if pa.types.is_list(elements.type):
        return pa.ListArray.from_arrays(offsets, _map_tokens(elements, transform))
    tokens = elements.dictionary_encode()
    words = transform(tokens.dictionary).take(tokens.indices)
    cumulative_valid_counts = np.append(
        0, np.cumsum(words.is_valid().to_numpy(zero_copy_only=False))
    )
    return pa.ListArray.from_arrays(cumulative_valid_counts[offsets], words.drop_null())


def _tokens_to_words(tokens: pa.Array, entries: pa.Table) -> pa.Array:
    """Map each token to its lemma, the number token, or null if it is filtered out."""
    lemmas = pc.coalesce(entries["lemma"].combine_chunks(), tokens)
    is_stop_word = entries["is_stop_word"].combine_chunks().fill_null(False)
    is_word = pc.and_not(
        pc.match_substring_regex(lemmas, rf"\A(?:{WORD_PATTERN})\z"), is_stop_word
    )
    is_number = pc.match_substring_regex(lemmas, rf"\A(?:{NUMBER_PATTERN})\z")
    return pc.if_else(is_word, lemmas, pc.if_else(is_number, NUMBER_TOKEN, None))
