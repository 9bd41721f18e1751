"""Tests for substring deduplication using difference-cover anchors."""

import random

import pytest
from pyspark.sql import functions as F

from gistmill.llm import phrase_matching, queries, queries_sql
from gistmill.llm.substring_dedup import DifferenceCover, remove_repeated_passages
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    edge_case_texts,
    generate_prose,
    collect_row_counts,
    with_conflicting_columns,
    words_of,
)


def deduplicate_by_brute_force(texts: list[str], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
        seen.update(ngrams)
    return deduplicated


def collect_deduplicated_words(docs, *settings) -> list[list[str]]:
    return [
        words_of(row.text)
        for row in sorted(remove_repeated_passages(docs, *settings).collect())
    ]


def test_matches_reference_sql(spark, any_corpus):
    assert_matches_sql(
        queries.repeated_passages(spark, any_corpus),
        queries_sql.REPEATED_PASSAGES,
        any_corpus,
    )


def test_detects_window_length_duplicate_at_every_offset_pair(spark):
    texts = []
    for pair_id in range(31 * 31):
        passage = [
            f"p{pair_id}w{pos}" for pos in range(49 if pair_id % 97 == 96 else 50)
        ]
        texts += [
            " ".join([*[f"{side}{pair_id}"] * offset, *passage])
            for side, offset in zip("ab", divmod(pair_id, 31))
        ]
    assert collect_deduplicated_words(
        create_documents_df(spark, enumerate(texts))
    ) == deduplicate_by_brute_force(texts, 50)


@pytest.mark.parametrize(
    "window, cover",
    [(7, DifferenceCover(7, (0, 1, 3))), (11, DifferenceCover(3, (0, 1)))],
)
def test_overlapping_duplicates_match_brute_force(spark, monkeypatch, window, cover):
    monkeypatch.setattr(phrase_matching, "_OCCURRENCES_AT_A_TIME", 150)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", [6, 3, 1], k=rng.randrange(90))) for _ in range(200)
    ]
    assert collect_deduplicated_words(
        create_documents_df(spark, enumerate(texts)), window, cover
    ) == deduplicate_by_brute_force(texts, window)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    passage = generate_prose(1, 60)
    docs = create_documents_df(
        spark, [(1, passage), (2, f"Title\n\nIntro:  {passage}\nThe\tend. {passage}\n")]
    )
    first, second = sorted(remove_repeated_passages(docs).collect())
    assert (first.text, first.removed_spans) == (passage, [])
    assert (second.text, second.removed_spans) == (
        "Title\n\nIntro:  The\tend.",
        [(2, 62), (64, 124)],
    )


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, edge_case_texts()))
    deduplicated = remove_repeated_passages(docs.withColumn("N_Removed", F.lit("old")))
    assert deduplicated.columns == [
        *docs.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert collect_row_counts(
        deduplicated.filter("n_removed = 0").drop(
            "n_words", "n_removed", "removed_spans"
        )
    ) < collect_row_counts(docs)


def test_scans_and_shuffles_texts_once(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    result.collect()
    final_plan = get_physical_plan(result).split("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
    assert (
        final_plan.count("ENSURE_REQUIREMENTS") == 2
    ), "only the two tables of marks are shuffled for the joins"


def test_rejects_settings_that_would_miss_matches(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="shorter than"):
        remove_repeated_passages(create_documents_df(spark, []), window=30)
