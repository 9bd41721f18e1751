"""A hidden Markov model part-of-speech tagger with suffix features for unknown words (after Brants, 2000).

Training aggregates counts in Spark. At inference, each task runs Viterbi decoding on the sentences in its partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.token_lists import present
from gistmill.learning.clues import FeatureTable, feature_names, weighted_features
from gistmill.learning.lemmatizer import LemmaSelector, Lemmatizer

MAX_TAGS = 512

# Weights for suffixes of 0, 1, 2 and 3 characters, relative to a weight of 1 per occurrence of the full form.
_SUFFIX_WEIGHTS = (0.001, 0.01, 0.05, 0.2)
# Pseudocount added to a suffix's support, to down-weight suffixes seen in only a few forms.
_SUFFIX_SMOOTHING = 3.0

_UNSEEN_TRANSITION = 0.1
_UNSEEN_EMISSION = 1e-12
_CELLS_PER_DECODING_STEP = 1 << 18


@dataclass(frozen=True)
class Tagger:
    """An HMM part-of-speech tagger.

    ``clues`` holds tag weights per form or suffix. ``transitions`` holds tag bigram counts, where null marks a
    sentence boundary.
    """

    clues: DataFrame
    transitions: DataFrame

    @classmethod
    def train(cls, sentences: DataFrame) -> "Tagger":
        """Train on a ``tokens`` column of ``(form, pos_tag)`` structs, skipping tokens where either field is null."""
        labelled = F.filter(
            "tokens",
            lambda token: token["form"].isNotNull() & token["pos_tag"].isNotNull(),
        )
        examples = sentences.select(labelled.alias("tokens"))

        tags = F.col("tokens.pos_tag")
        boundary = F.array(F.lit(None).cast("string"))
        bigrams = F.arrays_zip(F.concat(boundary, tags), F.concat(tags, boundary))
        transitions = examples.select(
            F.inline(bigrams).alias("previous", "following")
        ).groupBy("previous", "following")

        form_features = (
            examples.select(F.inline("tokens"))
            .groupBy("form", "pos_tag")
            .count()
            .groupBy("form")
            .agg(
                F.sum("count").alias("sightings"),
                F.collect_list(F.struct("pos_tag", "count")).alias("readings"),
            )
            .select("form", "sightings", F.inline("readings"))
            .select("*", F.inline(weighted_features(F.col("form"), _SUFFIX_WEIGHTS)))
        )
        # Weight all forms equally in the suffix statistics, since unknown words resemble the long tail of rare words.
        is_suffix = F.col("trust").isNotNull()
        weighted_count = F.when(
            is_suffix, F.col("count") / F.col("sightings")
        ).otherwise(F.col("count"))
        scale = F.coalesce(
            F.col("trust") / (F.col("support") + _SUFFIX_SMOOTHING), F.lit(1.0)
        )
        feature_weights = (
            form_features.groupBy("clue", "trust", "pos_tag")
            .agg(F.sum(weighted_count).alias("votes"))
            .groupBy("clue", "trust")
            .agg(
                F.sum("votes").alias("support"),
                F.collect_list(F.struct("pos_tag", "votes")).alias("readings"),
            )
            .select("clue", "trust", "support", F.inline("readings"))
            .select("clue", "pos_tag", (F.col("votes") * scale).alias("weight"))
        )
        return cls(feature_weights, transitions.count())

    def tag(self, sentences: DataFrame) -> DataFrame:
        """Explode the ``forms`` array into one ``(token_index, form, predicted_tag)`` row per non-null form."""
        return self.label_tokens(sentences, "predicted_tag")

    def label_tokens(
        self, sentences: DataFrame, label_col: str, lemmatizer: Lemmatizer | None = None
    ) -> DataFrame:
        """Explode the ``forms`` array into one ``(token_index, form, <label_col>)`` row per non-null form."""
        other_cols = sentences.drop("forms").columns
        indexes = present(
            F.transform("forms", lambda form, index: F.when(form.isNotNull(), index))
        )
        indexed = sentences.select(
            *other_cols, indexes.alias("token_index"), present("forms").alias("form")
        )
        labelled = self.label_texts(
            indexed.withColumn(label_col, F.array("form")), [label_col], lemmatizer
        )
        return labelled.select(
            *other_cols, F.inline(F.arrays_zip("token_index", "form", label_col))
        )

    def label_texts(
        self, df: DataFrame, fields: Sequence[str], lemmatizer: Lemmatizer | None = None
    ) -> DataFrame:
        """Replace each column in ``fields``, an array of tokenized sentences, with a flat array of one tag per token.

        Tags are null if the training data had none. With a ``lemmatizer``, the array holds each token's lemma for its
        predicted tag instead.
        """
        tags, counts = self._transition_counts()
        log_transitions = np.log(counts / counts.sum(axis=1, keepdims=True))
        log_tag_counts = np.log(counts.sum(axis=0)[:-1, None])
        tables = {"_tag_clues": FeatureTable(self.clues, len(_SUFFIX_WEIGHTS))}
        if lemmatizer:
            tables["_lemma_rules"] = lemmatizer.table()
        readers = [table.reader() for table in tables.values()]

        @F.arrow_udf("ARRAY<STRING>")
        def predict_labels(texts: pa.Array, attached: pa.Array) -> pa.Array:
            sentences = texts.flatten()
            lengths = sentences.value_lengths().to_numpy()
            tokens = sentences.flatten().dictionary_encode()
            forms = tokens.dictionary.to_pylist()
            form_ids = tokens.indices.to_numpy().astype(np.int64)
            features, *rules = (
                read(entries, forms)
                for read, entries in zip(readers, attached.flatten())
            )

            log_emissions = (
                np.log(_sum_feature_weights(forms, tags, features)) - log_tag_counts
            )
            tag_ids = viterbi_decode(form_ids, lengths, log_emissions, log_transitions)

            get_label = LemmaSelector(*rules).lemma_of if rules else lambda _, tag: tag
            pair_ids, inverse = np.unique(
                form_ids * len(tags) + tag_ids, return_inverse=True
            )
            labels = [
                get_label(forms[form], tags[tag])
                for form, tag in zip(*np.divmod(pair_ids, len(tags)))
            ]
            text_offsets = _offsets(lengths)[_offsets(texts.value_lengths().to_numpy())]
            return pa.ListArray.from_arrays(
                text_offsets, pa.array(labels, pa.string()).take(inverse)
            )

        for name, table in tables.items():
            df = table.attach(df, F.array_distinct(F.flatten(F.concat(*fields))), name)
        return df.withColumns(
            {field: predict_labels(field, F.struct(*tables)) for field in fields}
        ).drop(*tables)

    def _transition_counts(self) -> tuple[list[str | None], np.ndarray]:
        """Return the tags and smoothed transition counts. The last row and column are the sentence boundary."""
        rows = self.transitions.take((MAX_TAGS + 1) ** 2 + 1)
        tags = sorted({tag for row in rows for tag in row[:2]} - {None}) or [None]
        if len(tags) > MAX_TAGS:
            raise ValueError(f"a tag set may have at most {MAX_TAGS} tags")
        tag_to_id = {tag: tag_id for tag_id, tag in enumerate([*tags, None])}
        counts = np.full((len(tags) + 1, len(tags) + 1), _UNSEEN_TRANSITION)
        for prev_tag, next_tag, count in rows:
            counts[tag_to_id[prev_tag], tag_to_id[next_tag]] += count
        return tags, counts


def _sum_feature_weights(
    forms: Sequence[str], tags: Sequence[str | None], features: Mapping[str, list]
) -> np.ndarray:
    """Return a tag-by-form matrix of summed feature weights."""
    tag_to_id = {tag: tag_id for tag_id, tag in enumerate(tags)}
    weight_matrix = np.empty((len(tags), len(forms)))
    for column, form in enumerate(forms):
        weights = [_UNSEEN_EMISSION] * len(tags)
        for feature in feature_names(form, len(_SUFFIX_WEIGHTS)):
            for row in features.get(feature, ()):
                weights[tag_to_id[row["pos_tag"]]] += row["weight"]
        weight_matrix[:, column] = weights
    return weight_matrix


def viterbi_decode(
    form_ids: np.ndarray,
    lengths: np.ndarray,
    log_emissions: np.ndarray,
    log_transitions: np.ndarray,
) -> np.ndarray:
    """Return each token's tag id on the Viterbi path, decoding sentences of similar length in batches."""
    sentence_end = len(log_transitions) - 1
    log_tag_to_tag = log_transitions[:-1, :-1, None]
    log_start = log_transitions[-1, :-1, None]
    path = np.empty(len(form_ids), dtype=np.int64)
    starts = _offsets(lengths)
    longest_first = np.argsort(-lengths)
    batch_size = max(_CELLS_PER_DECODING_STEP // log_transitions.size, 1)
    for batch_start in range(0, len(lengths), batch_size):
        batch = longest_first[batch_start : batch_start + batch_size]
        indexes_by_step = [
            starts[batch[lengths[batch] > step]] + step
            for step in range(lengths[batch[0]])
        ]

        scores = []
        for indexes in indexes_by_step:
            best_incoming = (
                (scores[-1][:, None, : len(indexes)] + log_tag_to_tag).max(axis=0)
                if scores
                else log_start
            )
            scores.append(best_incoming + log_emissions.take(form_ids[indexes], axis=1))

        next_tags = np.full(len(batch), sentence_end)
        for indexes, score in zip(reversed(indexes_by_step), reversed(scores)):
            path[indexes] = (
                score + log_transitions[:-1, next_tags[: len(indexes)]]
            ).argmax(axis=0)
            next_tags[: len(indexes)] = path[indexes]
    return path


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)
