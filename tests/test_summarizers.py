"""Tests for extractive summaries and their scores against a naive reference that compares all sentence pairs."""

import re
from collections import Counter, defaultdict
from itertools import chain, pairwise

import numpy as np
import pytest

from gistmill.queries import texts, texts_sql
from tests.comparison import run_sql
from tests.samples import read_rows, sorted_rows, write_tables


def load_sentences_and_summaries(
    data_dir: str, work_dir
) -> tuple[dict[int, list[tuple]], dict[int, list[str]]]:
    """Return (sentence, tokens) pairs and summary tokens by article ID, preprocessed with the reference SQL."""
    segments = []
    for row in read_rows(data_dir, "articles"):
        raw_sentences = re.split(r"\n|(?<=[.?!])(?= )", row["body"] or "")
        segments += [(row["id"], "summary", row["summary"], None, None)]
        segments += [
            (row["id"], "body", text.strip(bytes(range(33)).decode()), None, None)
            for text in raw_sentences
        ]
    lexicon = {
        name: [[*row.values()] for row in read_rows(data_dir, name)]
        for name in ("lemma_forms", "stop_words")
    }
    write_tables(
        work_dir,
        articles=[(i, *segment[1:]) for i, segment in enumerate(segments)],
        **lexicon,
    )
    token_lists = (
        run_sql(texts_sql.PREPROCESS_ARTICLES, work_dir)
        .sort_by("id")["summary"]
        .to_pylist()
    )
    sentences, summaries = defaultdict(list), {}
    for (article_id, field, text, *_), tokens in zip(segments, token_lists):
        if field == "summary":
            summaries[article_id] = tokens
        elif tokens:
            sentences[article_id].append((text, tokens))
    return sentences, summaries


def top_sentences_by_centrality(sentences: list[tuple]) -> dict[int, float]:
    word_sets = [set(words) for _, words in sentences]
    weights = np.reshape(
        [len(a & b) / (len(a) * len(b)) ** 0.5 for a in word_sets for b in word_sets],
        (len(word_sets), len(word_sets)),
    )
    np.fill_diagonal(weights, 0)
    scores = np.ones(len(word_sets))
    for _ in range(20):
        scores = 0.15 + 0.85 * weights @ (scores / weights.sum(axis=1).clip(1e-99))
    top_indices = sorted(range(len(word_sets)), key=lambda i: -round(scores[i], 6))[:3]
    return {i + 1: scores[i] for i in sorted(top_indices)}


def rouge_n_f1(candidate: list, reference: list) -> float:
    return (
        2
        * (Counter(candidate) & Counter(reference)).total()
        / max(len(candidate) + len(reference), 1)
    )


def rouge_l_f1(candidate: list, reference: list) -> float:
    row = [0] * (len(reference) + 1)
    for word in candidate:
        prev_row, row = row, [0]
        for i, reference_word in enumerate(reference):
            row.append(
                prev_row[i] + 1
                if word == reference_word
                else max(row[-1], prev_row[i + 1])
            )
    return 2 * row[-1] / max(len(candidate) + len(reference), 1)


def get_sentence_words(sentences: list[tuple], positions: list[int]) -> list[str]:
    return list(chain.from_iterable(sentences[pos - 1][1] for pos in positions))


def greedy_oracle(sentences: list[tuple], summary: list[str]) -> list[int]:
    selected = []
    for _ in range(3):
        candidates = (
            sorted([*selected, pos])
            for pos in range(1, len(sentences) + 1)
            if pos not in selected
        )
        selected = max(
            [selected, *candidates],
            key=lambda positions: rouge_n_f1(
                get_sentence_words(sentences, positions), summary
            ),
        )
    return selected


def test_summaries_and_scores_match_reference_implementation(spark, any_dir, tmp_path):
    sentences_by_article, summaries = load_sentences_and_summaries(any_dir, tmp_path)
    expected_summaries, expected_scores = [], []
    for article_id, summary in sorted(summaries.items()):
        sentences = sentences_by_article[article_id]
        central, lead = (
            top_sentences_by_centrality(sentences),
            [1, 2, 3][: len(sentences)],
        )
        expected_summaries += [
            (article_id, pos, sentences[pos - 1][0], pytest.approx(score))
            for pos, score in central.items()
        ]
        for method, positions in (
            ("central", [*central]),
            ("lead", lead),
            ("oracle", greedy_oracle(sentences, summary)),
        ):
            pair = get_sentence_words(sentences, positions), summary
            scores = (
                rouge_n_f1(*pair),
                rouge_n_f1(*(list(pairwise(words)) for words in pair)),
                rouge_l_f1(*pair),
            )
            expected_scores.append((article_id, method, positions, *scores))
    assert sorted_rows(texts.extractive_summaries(spark, any_dir)) == expected_summaries
    assert sorted_rows(texts.summarizer_evaluation(spark, any_dir)) == expected_scores


def test_scales_to_100k_sentences_sharing_a_word(spark, tmp_path, no_broadcasts):
    body = " ".join(
        ["Cats purr loudly."] * 50_000 + ["Cats."] + ["Cats hunt mice."] * 50_000
    )
    data_dir = write_tables(tmp_path, articles=[(1, "", "Cats hunt.", body, None)])
    rows = sorted_rows(texts.extractive_summaries(spark, data_dir))
    assert [row[1:3] for row in rows] == [
        (pos, "Cats purr loudly.") for pos in (1, 2, 3)
    ]
    selections = [
        row[1:3] for row in sorted_rows(texts.summarizer_evaluation(spark, data_dir))
    ]
    assert selections == [
        ("central", [1, 2, 3]),
        ("lead", [1, 2, 3]),
        ("oracle", [50_002]),
    ]
