"""Tests for applying edits to the article and vocabulary stores."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gistmill import schemas
from gistmill.operators.lexicon import Lexicon
from gistmill.plans.updates import ArticleStore, VocabularyStore
from gistmill.queries import edits, edits_sql
from tests.comparison import assert_matches_sql
from tests.samples import (
    make_edit_row,
    get_file_stats,
    frame,
    sorted_rows,
    write_tables,
)

STORED_ARTICLES = [
    (1, "Page 1", "apple pear", "plum.", None),
    (2, "Page 2", "apple", None, []),
    (3, "Page 3", "fig", "", []),
]
EDITS = [
    make_edit_row(11, 1, 2, "apple lime"),
    make_edit_row(10, 1, 1, "superseded"),
    make_edit_row(12, 3, 1, None),
    make_edit_row(13, 4, 1, "lime"),
]


def feed(spark, rows):
    return frame(spark, rows, schemas.PAGE_EDITS)


@pytest.fixture
def articles(spark, tmp_path) -> ArticleStore:
    return ArticleStore(
        spark, str(tmp_path), frame(spark, STORED_ARTICLES, schemas.ARTICLES)
    )


@pytest.fixture
def vocabulary(spark, tmp_path) -> VocabularyStore:
    lexicon = Lexicon.without_dictionary(frame(spark, [("body",)], schemas.STOP_WORDS))
    return VocabularyStore(
        spark, str(tmp_path), frame(spark, STORED_ARTICLES, schemas.ARTICLES), lexicon
    )


def test_repeated_upsert_writes_no_files(spark, articles, tmp_path):
    expected = [
        (1, "Page 1", "apple lime", "Body.", []),
        STORED_ARTICLES[1],
        (4, "Page 4", "lime", "Body.", []),
    ]
    articles.upsert(feed(spark, EDITS))
    stats_before = get_file_stats(tmp_path)
    articles.upsert(feed(spark, EDITS))
    assert (
        sorted_rows(articles.read()) == expected
        and get_file_stats(tmp_path) == stats_before
    )


def test_failed_upsert_preserves_existing_articles(spark, articles):
    articles.upsert(feed(spark, EDITS))
    rows_before = sorted_rows(articles.read())
    deletion_df = feed(spark, [make_edit_row(20, 2, 9, None)])
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        articles.upsert(
            deletion_df.repartition(2).withColumn(
                "is_deleted", F.raise_error("unreadable").cast("boolean")
            )
        )
    assert sorted_rows(articles.read()) == rows_before
    articles.upsert(deletion_df)
    assert sorted_rows(articles.read().select("id")) == [(1,), (4,)]


def test_refresh_updates_counts_and_drops_zero_count_words(spark, vocabulary, tmp_path):
    assert sorted_rows(vocabulary.read()) == [
        ("apple", 2),
        ("fig", 1),
        ("pear", 1),
        ("plum", 1),
    ]
    vocabulary.refresh(feed(spark, EDITS))
    assert sorted_rows(vocabulary.read()) == [("apple", 2), ("lime", 2)]

    stats_before = get_file_stats(tmp_path)
    vocabulary.refresh(feed(spark, EDITS))
    assert get_file_stats(tmp_path) == stats_before

    vocabulary.refresh(
        feed(
            spark, [make_edit_row(9, 3, 0, "too late"), make_edit_row(14, 4, 5, "fig")]
        )
    )
    assert sorted_rows(vocabulary.read()) == [("apple", 2), ("fig", 1), ("lime", 1)]


def test_summary_history_merges_runs_across_partitions_for_skewed_page(
    spark, tmp_path, configure
):
    summaries = (
        ["a"] * 90 + ["b", None, "b"] + [None] * 50 + ["a", "b"] * 20 + ["a"] * 60
    )
    page_edits = [
        make_edit_row(i, 1, i // 3, summary) for i, summary in enumerate(summaries)
    ]
    data_dir = write_tables(tmp_path, page_edits=page_edits)
    configure("spark.sql.shuffle.partitions", 17)
    assert_matches_sql(
        edits.summary_history(spark, data_dir), edits_sql.SUMMARY_HISTORY, data_dir
    )
