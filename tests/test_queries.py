"""Tests that compare every exact query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from gistmill.queries import (
    dumps,
    dumps_sql,
    edits,
    edits_sql,
    links,
    links_sql,
    models,
    models_sql,
    pages,
    pages_sql,
    streams,
    streams_sql,
    texts,
    texts_sql,
    words,
    words_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    dumps.dump_scan: dumps_sql.DUMP_SCAN,
    dumps.full_dump_run: dumps_sql.FULL_DUMP_RUN,
    dumps.regular_dataset_job: dumps_sql.REGULAR_DATASET,
    dumps.summaries_only_job: dumps_sql.SUMMARIES_ONLY_DATASET,
    dumps.lemmatized_dataset_job: dumps_sql.LEMMATIZED_DATASET,
    dumps.vocabulary_job: dumps_sql.DUMP_VOCABULARY,
    pages.extract_articles: pages_sql.EXTRACT_ARTICLES,
    pages.page_fields: pages_sql.PAGE_FIELDS,
    pages.clean_markup: pages_sql.CLEAN_MARKUP,
    pages.lead_body_split: pages_sql.LEAD_BODY_SPLIT,
    pages.body_line_filter: pages_sql.BODY_LINE_FILTER,
    pages.page_triage: pages_sql.PAGE_TRIAGE,
    pages.dump_file_report: pages_sql.DUMP_FILE_REPORT,
    pages.markup_residue: pages_sql.MARKUP_RESIDUE,
    pages.section_heading_counts: pages_sql.SECTION_HEADING_COUNTS,
    pages.newest_page_records: pages_sql.NEWEST_PAGE_RECORDS,
    texts.newline_replacement: texts_sql.NEWLINE_REPLACEMENT,
    texts.normalize_text: texts_sql.NORMALIZE_TEXT,
    texts.tokenize_text: texts_sql.TOKENIZE_TEXT,
    texts.preprocess_articles: texts_sql.PREPROCESS_ARTICLES,
    texts.corpus_lemma_table: texts_sql.CORPUS_LEMMA_TABLE,
    texts.token_filter_report: texts_sql.TOKEN_FILTER_REPORT,
    texts.document_vocabulary: texts_sql.DOCUMENT_VOCABULARY,
    texts.validate_articles: texts_sql.VALIDATE_ARTICLES,
    texts.article_lengths: texts_sql.ARTICLE_LENGTHS,
    texts.article_length_summary: texts_sql.ARTICLE_LENGTH_SUMMARY,
    texts.compression_profile: texts_sql.COMPRESSION_PROFILE,
    words.export_token_pages: words_sql.EXPORT_TOKEN_PAGES,
    words.token_length_summary: words_sql.TOKEN_LENGTH_SUMMARY,
    words.vocabulary_counts: words_sql.VOCABULARY_COUNTS,
    words.vocabulary_by_field: words_sql.VOCABULARY_BY_FIELD,
    words.vocabulary_rank_coverage: words_sql.VOCABULARY_RANK_COVERAGE,
    words.summary_body_overlap: words_sql.SUMMARY_BODY_OVERLAP,
    words.page_keywords: words_sql.PAGE_KEYWORDS,
    words.word_collocations: words_sql.WORD_COLLOCATIONS,
    edits.upsert_articles: edits_sql.UPSERT_ARTICLES,
    edits.article_changes: edits_sql.ARTICLE_CHANGES,
    edits.vocabulary_refresh: edits_sql.VOCABULARY_REFRESH,
    edits.summary_history: edits_sql.SUMMARY_HISTORY,
    links.internal_links: links_sql.INTERNAL_LINKS,
    links.link_targets: links_sql.LINK_TARGETS,
    links.redirect_resolution: links_sql.REDIRECT_RESOLUTION,
    links.dump_link_graph: links_sql.DUMP_LINK_GRAPH,
    links.link_edges: links_sql.LINK_EDGES,
    links.missing_link_targets: links_sql.MISSING_LINK_TARGETS,
    links.link_degrees: links_sql.LINK_DEGREES,
    links.related_articles: links_sql.RELATED_ARTICLES,
    links.link_pagerank: links_sql.LINK_PAGERANK,
    links.link_components: links_sql.LINK_COMPONENTS,
    links.link_hops: links_sql.LINK_HOPS,
    streams.stream_extract_articles: streams_sql.ARTICLES_BY_RECORD,
    streams.stream_lemmatize_articles: streams_sql.LEMMATIZED_ARTICLES,
    streams.stream_vocabulary: streams_sql.WORD_AND_PAGE_COUNTS,
    streams.stream_length_summary: streams_sql.LENGTH_REPORT,
    streams.stream_upsert_articles: streams_sql.CURRENT_ARTICLES,
    streams.stream_daily_edits: streams_sql.DAILY_EDIT_REPORT,
    models.summary_length_model: models_sql.SUMMARY_LENGTH_MODEL,
}

# These queries join a table that grows with the data, and switch join strategy once it is too large to broadcast.
SIZE_DEPENDENT_QUERIES = (
    texts.token_filter_report,
    texts.validate_articles,
    words.page_keywords,
    words.word_collocations,
    links.dump_link_graph,
    links.link_components,
    links.link_hops,
)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), REFERENCE_SQL[query], any_dir)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_matches_reference_sql_without_broadcast_joins(
    spark, odd_dir, no_broadcasts, query
):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)


@pytest.mark.parametrize(
    "query", [pages.page_fields, edits.summary_history, streams.stream_daily_edits]
)
def test_matches_reference_sql_in_non_utc_time_zone(spark, odd_dir, configure, query):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)
