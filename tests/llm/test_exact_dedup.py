"""Tests for Grace hash deduplication."""

import pytest

from gistmill.llm import exact_dedup, queries, queries_sql
from gistmill.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    create_documents_df,
    edge_case_texts,
    generate_prose,
    collect_row_counts,
    with_conflicting_columns,
)


def test_duplicate_groups_match_reference_sql(spark, any_corpus):
    assert_matches_sql(
        queries.exact_duplicates(spark, any_corpus),
        queries_sql.EXACT_DUPLICATES,
        any_corpus,
    )


@pytest.fixture
def spills(monkeypatch) -> list[int]:
    """Record the bytes spilled from each partitioning level to the next."""
    spill_sizes = []
    original_store = exact_dedup.store

    def store_spy(df, label, **metrics):
        table = original_store(df, label, **metrics)
        spill_sizes.extend(
            spilled_bytes or 0 for spilled_bytes in table.metrics.values()
        )
        return table

    monkeypatch.setattr(exact_dedup, "store", store_spy)
    return spill_sizes


def create_skewed_documents(spark, num_words: int):
    return create_documents_df(
        spark,
        [
            (900 - index, generate_prose(index % 400 if index % 3 else 0, num_words))
            for index in range(900)
        ],
    )


def test_overflowing_buckets_are_repartitioned_with_same_result(
    spark, monkeypatch, spills, no_broadcasts
):
    docs_df = create_skewed_documents(spark, 30)
    in_buckets = exact_dedup._in_buckets
    expected = collect_row_counts(exact_duplicate_groups(docs_df))
    spills.clear()
    monkeypatch.setattr(
        exact_dedup,
        "_in_buckets",
        lambda rows, n, seed: in_buckets(rows, n if seed else 1, seed),
    )
    assert (
        collect_row_counts(exact_duplicate_groups(docs_df, table_bytes=12_000))
        == expected
    )
    assert len(spills) > 1


def test_spill_size_decreases_at_each_level_for_oversized_texts(spark, spills):
    docs_df = create_skewed_documents(spark, 300)
    expected = collect_row_counts(drop_exact_duplicates(docs_df))
    spills.clear()
    assert (
        collect_row_counts(drop_exact_duplicates(docs_df, table_bytes=1_000))
        == expected
    )
    assert len(spills) > 2 and spills == sorted(set(spills), reverse=True)


def test_shuffles_once_with_multiple_hash_tables_per_task(spark, spills):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_prose(doc_id % 3000, 30)) for doc_id in range(4000)]
    )
    deduplicated_df = drop_exact_duplicates(docs_df, table_bytes=24_000)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(3000))
    assert spills == [0]


def test_hash_collisions_do_not_merge_groups():
    table = ContentHashTable(10_000)
    first, second, duplicate = (
        table._group_of(content, 7) for content in (b"one", b"two", b"one")
    )
    assert first is duplicate and first is not second


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 8_000])
def test_keeps_one_complete_row_per_group(spark, table_bytes):
    docs_df = with_conflicting_columns(create_documents_df(spark, edge_case_texts()))
    deduplicated_df = drop_exact_duplicates(docs_df, table_bytes)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df) <= collect_row_counts(docs_df)
    expected_ids = [-(2**63), 0, 2, 4, 5, 6, 7, 8, *range(10, 18), None]
    assert (
        sorted(
            (row.doc_id for row in deduplicated_df.collect()), key=expected_ids.index
        )
        == expected_ids
    )
