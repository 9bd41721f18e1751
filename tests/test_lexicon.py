"""Tests for dictionary lookup and stop word filtering with small and large lexicons."""

from pathlib import Path

import pytest

from gistmill import schemas
from gistmill.operators.lexicon import Lexicon
from gistmill.operators.preprocessing import lemmatize_fields, preprocess
from gistmill.queries import texts_sql
from gistmill.queries.inputs import read_lexicon
from gistmill.sources.tables import read_table
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.samples import get_file_stats, frame


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["shared", "joined"])
def test_filters_apply_after_lemmatization(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    forms = [
        ("was", "be"),
        ("saw", "see"),
        ("saw", "Saw"),
        ("went", None),
        ("oxen", "ox"),
        ("one", "1"),
    ]
    stop_words = frame(
        spark, [("be",), ("other",), ("does",), (None,)], schemas.STOP_WORDS
    )
    lexicon = Lexicon(frame(spark, forms, schemas.DICTIONARY), stop_words)
    df = frame(spark, [("One was, saw, went: 12 other oxen, cats",)], "text STRING")
    assert (
        lemmatize_fields(df, lexicon, ["text"]).first().text
        == "<NUMBER> saw went <NUMBER> cats".split()
    )


def test_lexicon_join_preserves_duplicate_pages(spark, odd_dir, no_broadcasts):
    articles = read_table(spark, odd_dir, "articles")
    expected_sql = (
        f"({texts_sql.PREPROCESS_ARTICLES}) UNION ALL ({texts_sql.PREPROCESS_ARTICLES})"
    )
    assert_matches_sql(
        preprocess(articles.union(articles), read_lexicon(spark, odd_dir)),
        expected_sql,
        odd_dir,
    )


def test_lexicon_join_does_not_materialize_pages(spark, odd_dir, no_broadcasts):
    articles = read_table(spark, odd_dir, "articles")
    lexicon = read_lexicon(spark, odd_dir)
    preprocess(articles, lexicon)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    file_stats_before = get_file_stats(checkpoint_dir)
    preprocess(articles, lexicon).collect()
    assert get_file_stats(checkpoint_dir) == file_stats_before


def test_large_lexicon_avoids_shuffle_and_plan_literals(spark, sample_dir):
    # Tokens never contain underscores, so these forms do not affect the output.
    unused_forms = spark.range(1_000_000).selectExpr(
        "concat('form_', id) AS form", "concat('lemma_', id) AS lemma"
    )
    forms = read_table(spark, sample_dir, "lemma_forms").unionByName(
        unused_forms, allowMissingColumns=True
    )
    lexicon = Lexicon(forms, read_table(spark, sample_dir, "stop_words"))
    pages = preprocess(read_table(spark, sample_dir, "articles"), lexicon)
    assert "Exchange" not in get_physical_plan(
        pages
    ) and "form_1" not in get_physical_plan(pages)
    assert_matches_sql(pages, texts_sql.PREPROCESS_ARTICLES, sample_dir)
