"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from gistmill.operators import extraction, preprocessing, vocabulary, word_statistics
from gistmill.operators.edits import latest_page_states
from gistmill.queries import links, texts, words
from gistmill.queries.inputs import read_lexicon
from gistmill.sources.dump_files import read_dump
from gistmill.sources.tables import read_table
from tests.comparison import get_physical_plan
from tests.samples import make_dump_xml


def test_extraction_and_preprocessing_use_one_arrow_step_and_no_shuffle(
    spark, sample_dir
):
    articles_df = extraction.extract_articles(
        read_table(spark, sample_dir, "dump_pages")
    )
    plan = get_physical_plan(
        preprocessing.preprocess(articles_df, read_lexicon(spark, sample_dir))
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and re.findall(r"\w*Python\b", plan) == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    ("columns", "cleanings"), [(["summary", "body"], 2), (["id", "internal_links"], 1)]
)
def test_lead_and_body_are_cleaned_once_and_only_if_needed(
    spark, sample_dir, columns, cleanings
):
    articles_df = extraction.extract_articles(
        read_table(spark, sample_dir, "dump_pages")
    )
    assert (
        get_physical_plan(articles_df.select(*columns)).count("Further reading")
        == cleanings
    )


def test_dump_scan_does_not_shuffle_pages_or_send_them_to_python(spark, tmp_path):
    (tmp_path / "dump.xml").write_text(make_dump_xml([]))
    plan = get_physical_plan(read_dump(spark, str(tmp_path)))
    (python_node,) = re.findall("ArrowEvalPython.*", plan)
    assert "Exchange" not in plan and "value#" not in python_node


@pytest.mark.parametrize(
    "count", [vocabulary.word_counts, vocabulary.word_counts_by_field]
)
def test_word_counts_use_partial_aggregation_with_one_scan_and_one_shuffle(
    spark, sample_dir, count
):
    nodes = re.findall(
        "HashAggregate|Exchange|FileScan",
        get_physical_plan(count(read_table(spark, sample_dir, "token_pages"))),
    )
    assert nodes == ["HashAggregate", "Exchange", "HashAggregate", "FileScan"]


def test_summary_overlap_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        word_statistics.summary_overlap(read_table(spark, sample_dir, "token_pages"))
    )


def test_superseded_edits_are_discarded_before_shuffle(spark, sample_dir):
    after_shuffle, before_shuffle = get_physical_plan(
        latest_page_states(read_table(spark, sample_dir, "page_edits"))
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert "regexp_replace" in after_shuffle and "regexp_replace" not in before_shuffle


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (links.missing_link_targets, "body"),
        (texts.article_lengths, "title"),
        (words.vocabulary_counts, "title"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, query, unread):
    read_schemas = re.findall(
        "ReadSchema: .*", get_physical_plan(query(spark, sample_dir))
    )
    assert read_schemas and not any(unread in schema for schema in read_schemas)


def test_vocabulary_ranking_avoids_single_partition(spark, sample_dir):
    assert "SinglePartition" not in get_physical_plan(
        words.vocabulary_rank_coverage(spark, sample_dir)
    )
