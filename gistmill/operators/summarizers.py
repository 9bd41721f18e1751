"""Extractive summarizers and their evaluation against each article's reference summary.

All processing is per row, so there is no shuffle, and the cost is linear in the length of the body.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import rouge, text
from gistmill.functions.strings import null_to_empty, trim_controls
from gistmill.operators.lexicon import Lexicon
from gistmill.operators.preprocessing import lemmatize_fields

SUMMARY_SENTENCES = 3

_SENTENCE_BREAK = r"\n|(?<=[.?!]) "
_ITERATIONS = 20
_DAMPING = 0.85
# Round scores to this many decimals when ranking, so ties do not depend on floating-point summation order.
_SCORE_DECIMALS = 6


def select_central_sentences(
    articles: DataFrame, lexicon: Lexicon, limit: int = SUMMARY_SENTENCES
) -> DataFrame:
    """Return ``(id, sentence_no, sentence, score)`` for the top sentences of each body by TextRank score."""
    top = _with_scored_sentences(articles.select("id", "body"), lexicon).select(
        "id", F.inline(_top_sentences(limit))
    )
    return top.select("id", "sentence_no", "scored.*")


def evaluate_summarizers(
    articles: DataFrame, lexicon: Lexicon, limit: int = SUMMARY_SENTENCES
) -> DataFrame:
    """Return the selected sentences and their ROUGE scores against the reference summary, per article and method.

    ``lead`` selects the first sentences and ``central`` the top ones by TextRank. ``oracle`` has access to the
    reference summary, so it estimates an upper bound for extractive summarization.
    """
    references = lemmatize_fields(
        articles.select("id", "summary", "body"), lexicon, ["summary"]
    )
    oracle_udf = F.arrow_udf(
        lambda words, summaries: _greedy_select_batch(words, summaries, limit),
        "ARRAY<INT>",
    )
    selections = {
        "lead": F.transform(F.slice("words", 1, limit), lambda _, index: index + 1),
        "central": F.sort_array(_top_sentences(limit)["sentence_no"]),
        "oracle": oracle_udf("words", "summary"),
    }

    def build_candidate(method: str) -> Column:
        candidate_words = F.flatten(
            F.transform(method, lambda sentence_no: F.element_at("words", sentence_no))
        )
        sentence_nos = F.col(method).alias("sentence_nos")
        return F.struct(
            F.lit(method).alias("method_name"),
            sentence_nos,
            candidate_words.alias("words"),
        )

    selected = _with_scored_sentences(references, lexicon).withColumns(selections)
    candidates = selected.select(
        "id", "summary", F.inline(F.array(*map(build_candidate, selections)))
    )
    pair = F.col("words"), F.col("summary")
    scores = {
        "rouge_1": rouge.rouge_n(*pair, 1),
        "rouge_2": rouge.rouge_n(*pair, 2),
        "rouge_l": rouge.rouge_l(*pair),
    }
    return candidates.withColumns(scores).drop("summary", "words")


def _with_scored_sentences(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``body`` with the arrays ``sentence``, ``words`` and ``score``, dropping sentences with no words."""
    segmented = articles.withColumn(
        "body", F.split(null_to_empty("body"), _SENTENCE_BREAK)
    )
    lines = F.split(text.normalize_untrimmed(F.array_join("body", "\n")), "\n")
    tokens = F.transform(
        lines, lambda line: F.regexp_extract_all(line, F.lit(text.TOKEN_PATTERN), 0)
    )
    lemmatized = lexicon.keep_words(segmented.withColumn("words", tokens), ["words"])
    filtered = lemmatized.withColumn(
        "body",
        F.filter(F.arrays_zip("body", "words"), lambda x: F.size(x["words"]) > 0),
    )
    sentences = filtered.withColumns(
        {
            "sentence": F.transform("body.body", trim_controls),
            "words": F.col("body.words"),
        }
    )
    return sentences.drop("body").withColumn(
        "score", F.arrow_udf(_textrank_scores, "ARRAY<DOUBLE>")("words")
    )


def _top_sentences(limit: int) -> Column:
    def add_sort_key(scored: Column, index: Column) -> Column:
        sort_key = -F.round(scored["score"], _SCORE_DECIMALS)
        sentence_no = (index + 1).alias("sentence_no")
        return F.struct(sort_key.alias("order"), sentence_no, scored.alias("scored"))

    return F.slice(
        F.sort_array(F.transform(F.arrays_zip("sentence", "score"), add_sort_key)),
        1,
        limit,
    )


def _textrank_scores(bodies: pa.Array) -> pa.Array:
    """Compute TextRank scores, weighting edges by the cosine similarity of the sentences' word sets.

    Cosine similarity is a sum over shared words, so scores can be propagated from sentences to words and back
    without materializing sentence pairs.
    """
    sentences = bodies.flatten()
    tokens = sentences.flatten().dictionary_encode()
    token_to_sentence = sentences.value_parent_indices()
    table = pa.table({"sentence": token_to_sentence, "word": tokens.indices})
    edges = table.group_by(table.column_names, use_threads=False).aggregate([])
    sentence_ids = edges["sentence"].to_numpy()
    body_ids = bodies.value_parent_indices().to_numpy()
    word_ids = np.unique(
        body_ids[sentence_ids] * len(tokens.dictionary) + edges["word"].to_numpy(),
        return_inverse=True,
    )[1]
    weights = 1 / np.sqrt(np.bincount(sentence_ids)[sentence_ids])

    def propagate(values: np.ndarray) -> np.ndarray:
        contribs = weights * values[sentence_ids]
        return np.bincount(
            sentence_ids,
            weights * (np.bincount(word_ids, contribs)[word_ids] - contribs),
            len(sentences),
        )

    scores = np.ones(len(sentences))
    weighted_degrees = propagate(scores)
    for _ in range(_ITERATIONS):
        scores = (
            1
            - _DAMPING
            + _DAMPING
            * propagate(scores / np.where(weighted_degrees > 0, weighted_degrees, 1))
        )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(bodies.value_lengths())), scores
    )


def _greedy_select_batch(bodies: pa.Array, summaries: pa.Array, limit: int) -> pa.Array:
    selections = [
        _greedy_select_sentences(body.as_py(), summary.as_py(), limit)
        for body, summary in zip(bodies, summaries)
    ]
    return pa.array(selections, pa.list_(pa.int32()))


def _greedy_select_sentences(
    sentences: list[list[str]], summary: list[str], limit: int
) -> list[int]:
    """Greedily select the sentences that improve ROUGE-1 the most and return their 1-based positions."""
    candidates = {
        sentence_no: Counter(words)
        for sentence_no, words in enumerate(sentences, start=1)
    }
    unmatched, overlap, length, selected = Counter(summary), 0, len(summary), []
    while candidates and len(selected) < limit and summary:
        half_f1 = {
            n: (overlap + (counts & unmatched).total()) / (length + counts.total())
            for n, counts in candidates.items()
        }
        best = max(half_f1, key=half_f1.get)
        if half_f1[best] <= overlap / length:
            break
        words = candidates.pop(best)
        unmatched, overlap, length = (
            unmatched - words,
            overlap + (words & unmatched).total(),
            length + words.total(),
        )
        selected.append(best)
    return sorted(selected)
