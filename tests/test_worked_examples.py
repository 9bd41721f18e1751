"""Tests against hand-computed results on small inputs, validating both the queries and their reference SQL."""

from math import log

import pytest

from gistmill.queries import edits, links, texts, words
from tests.samples import make_edit_row, sorted_rows, write_tables


def make_linked_articles(**links_by_title: list[str]) -> list[tuple]:
    return [
        (page_id, title, "", "", targets)
        for page_id, (title, targets) in enumerate(links_by_title.items(), start=1)
    ]


def test_pagerank(spark, tmp_path):
    # B is a dangling node, so each iteration sets A to 0.075 + 0.425 * (1 - A), which converges to 20/57.
    scores = sorted_rows(
        links.link_pagerank(
            spark, write_tables(tmp_path, articles=make_linked_articles(A=["B"], B=[]))
        )
    )
    expected_score_a = 20 / 57 + (0.5 - 20 / 57) * 0.425**20
    assert scores == [
        (1, pytest.approx(expected_score_a, abs=1e-14)),
        (2, pytest.approx(1 - expected_score_a, abs=1e-14)),
    ]


def test_degrees(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        articles=make_linked_articles(
            A=["B", "b", "C", "A", "Nowhere"], B=["A"], C=["B"], D=[]
        ),
    )
    assert sorted_rows(links.link_degrees(spark, data_dir)) == [
        (1, 2, 1, 1),
        (2, 1, 2, 1),
        (3, 1, 1, 0),
        (4, 0, 0, 0),
    ]


def test_compression_profile(spark, tmp_path):
    lengths = [(1, 4), (2, 5), (4, 7), (9, 4), (3, 0), (2, 8)]
    articles = [
        (page_id, "", "s" * summary_len, "b" * body_len, None)
        for page_id, (summary_len, body_len) in enumerate(lengths)
    ]
    assert sorted_rows(
        texts.compression_profile(spark, write_tables(tmp_path, articles=articles))
    ) == [
        (0, 1, 3.0, 3.0, None, 1),
        (4, 4, 4.0, 3.0, 0.8, 1),
        (8, 1, 2.0, 2.0, 0.25, 0),
    ]


def test_keywords(spark, tmp_path):
    pages = [
        (1, "", ["cat"], ["cat", "the", "ant"]),
        (2, "", None, ["the", "ant"]),
        (3, "", ["the"], [None]),
    ]
    assert sorted_rows(
        words.page_keywords(spark, write_tables(tmp_path, token_pages=pages))
    ) == [
        (1, 1, "cat", 2, pytest.approx(2 * log(2))),
        (1, 2, "ant", 1, pytest.approx(log(4 / 3))),
        (1, 3, "the", 1, 0.0),
        (2, 1, "ant", 1, pytest.approx(log(4 / 3))),
        (2, 2, "the", 1, 0.0),
        (3, 1, "the", 1, 0.0),
    ]


def test_collocations(spark, tmp_path):
    # There are 11 bigrams. Six start with "new", and six end with "york".
    pages = [
        (1, "", ["new", "car"], ["new", None, "york"] * 5),
        (2, "", ["old", "york"], None),
    ]
    actual = sorted_rows(
        words.word_collocations(spark, write_tables(tmp_path, token_pages=pages))
    )
    assert actual == [("new", "york", 5, pytest.approx(5 * 11 / 36))]


def test_article_changes(spark, tmp_path):
    articles = [
        (page_id, f"Page {page_id}", "Old", "Body.", [None]) for page_id in (1, 2, 3)
    ]
    page_edits = [
        make_edit_row(i, i, 0, summary)
        for i, summary in enumerate(["Old", "New", None, "New", None], start=1)
    ]
    assert sorted_rows(
        edits.article_changes(
            spark, write_tables(tmp_path, articles=articles, page_edits=page_edits)
        )
    ) == [
        (1, "unchanged", False, False, False, False),
        (2, "changed", False, True, False, False),
        (3, "removed", None, None, None, None),
        (4, "added", None, None, None, None),
        (5, "ignored", None, None, None, None),
    ]
