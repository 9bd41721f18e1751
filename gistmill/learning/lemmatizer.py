"""A lemmatizer that learns suffix rewrite rules for each part of speech.

Each training example yields a rule that strips one suffix and appends another. A tagged form's lemma is chosen by
weighted voting over the rules for its whole-form and suffix features. Suffix features handle out-of-vocabulary
forms and outweigh a single mislabelled example.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.strings import lower_case, null_to_empty
from gistmill.learning.clues import (
    FeatureTable,
    feature_columns,
    feature_names,
    weighted_features,
)

# Vote weights are relative to one occurrence of the form with the same tag. Suffix weights cover lengths 0 to 4.
_DICTIONARY_VOTES = 2
_ANY_TAG_VOTES = 0.5
_SUFFIX_VOTES = (0.1, 0.2, 0.4, 0.6, 0.6)

# Pseudocount added to a feature's support, which down-weights features seen in only a few forms.
_VOTE_SMOOTHING = 1.0


@dataclass(frozen=True)
class Lemmatizer:
    """Lemmatization model based on suffix rewrite rules.

    ``rules`` holds every ``(cut, add, votes)`` rewrite seen for a feature (``clue``) and a ``pos_tag``.
    A null ``pos_tag`` matches any tag.
    """

    rules: DataFrame

    @classmethod
    def train(cls, sentences: DataFrame, lemma_forms: DataFrame) -> "Lemmatizer":
        """Train on a ``tokens`` column of ``(form, lemma, pos_tag)`` structs and a lemma dictionary."""
        corpus_tokens = sentences.select(
            F.inline("tokens"), F.lit(1).alias("sightings")
        )
        dictionary_entries = (
            lemma_forms.dropna(subset="lemma")
            .withColumn("lemma", lower_case("lemma"))
            .distinct()
        )
        form, lemma = F.col("form"), F.col("lemma")
        common_prefix_lengths = F.filter(
            F.sequence(F.lit(0), F.least(F.length(form), F.length(lemma))),
            lambda length: F.left(form, length) == F.left(lemma, length),
        )
        examples = (
            corpus_tokens.unionByName(
                dictionary_entries.withColumn("sightings", F.lit(_DICTIONARY_VOTES))
            )
            .filter(form.isNotNull() & lemma.isNotNull())
            .groupBy(form, null_to_empty("pos_tag").alias("pos_tag"), lemma)
            .agg(F.sum("sightings").alias("sightings"))
            .withColumn("first_change", F.size(common_prefix_lengths))
            .withColumns(
                {
                    "cut": F.substr(form, "first_change"),
                    "add": F.substr(lemma, "first_change"),
                }
            )
        )

        with_tag = examples.select(
            "pos_tag",
            "cut",
            "add",
            "sightings",
            F.inline(weighted_features(form, _SUFFIX_VOTES)),
        )
        any_tag = {"clue": feature_columns(form, 0)[0], "trust": F.lit(_ANY_TAG_VOTES)}
        rule_counts = (
            with_tag.unionByName(
                examples.withColumns(any_tag).select("cut", "add", *any_tag),
                allowMissingColumns=True,
            )
            .groupBy("clue", "pos_tag", "trust", "cut", "add")
            .agg(
                F.sum(F.when(F.isnull("trust"), F.col("sightings")).otherwise(1)).alias(
                    "votes"
                )
            )
        )
        support = F.sum("votes").over(Window.partitionBy("clue", "pos_tag"))
        weighted_votes = F.col("votes") * F.coalesce(
            F.col("trust") / (support + _VOTE_SMOOTHING), F.lit(1.0)
        )
        return cls(
            rule_counts.select(
                "clue", "pos_tag", "cut", "add", weighted_votes.alias("votes")
            )
        )

    def table(self) -> FeatureTable:
        """Return the rules as a lookup table that tasks can read."""
        return FeatureTable(self.rules, len(_SUFFIX_VOTES))


class LemmaSelector:
    """Selects lemmas using the rules loaded for a batch of forms."""

    def __init__(self, rules: Mapping[str, list[dict]]):
        self._rewrites = defaultdict(list)
        for feature, rows in rules.items():
            for row in rows:
                self._rewrites[feature, row["pos_tag"], row["cut"]].append(
                    (row["add"], row["votes"])
                )
        self._cuts = {suffix for _, _, suffix in self._rewrites}
        self._longest_cut = max(map(len, self._cuts), default=0)

    def lemma_of(self, form: str, tag: str | None) -> str:
        """Return the lemma with the most votes from the form's features, falling back to the form itself."""
        features = feature_names(form, len(_SUFFIX_VOTES))
        rule_keys = [
            (features[0], None),
            *((feature, tag or "") for feature in features),
        ]
        votes = defaultdict(float)
        for stem_length in range(max(len(form) - self._longest_cut, 0), len(form) + 1):
            if (suffix := form[stem_length:]) in self._cuts:
                for rule_key in rule_keys:
                    for replacement, weight in self._rewrites.get(
                        (*rule_key, suffix), ()
                    ):
                        votes[form[:stem_length] + replacement] += weight
        return min(
            filter(None, votes), key=lambda lemma: (-votes[lemma], lemma), default=form
        )
