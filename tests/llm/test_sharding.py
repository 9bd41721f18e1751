"""Tests for best-fit-decreasing sharding, which never splits a group across shards."""

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gistmill.llm import queries
from gistmill.llm.sharding import assign_shards, write_shards
from gistmill.sources.tables import create_small_table
from tests.llm.corpora import read_rows, collect_row_counts, with_conflicting_columns

ITEMS_SCHEMA = "doc_id BIGINT, family STRING, size BIGINT"


def validate_and_get_shard_sizes(rows: list) -> list[int]:
    """Assert that shard and slot numbers are contiguous from zero, then return the size of each shard."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size or 0 for row in rows_by_shard[shard_id])
        for shard_id in sorted(rows_by_shard)
    ]


def test_assigns_each_document_once_and_colocates_identical_texts(spark, any_corpus):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    rows = queries.document_shards(spark, any_corpus).collect()
    expected = Counter(
        (doc_id, len(text) + 16, crc32(text), "bytes") for doc_id, text in texts
    )
    assert Counter(row[:4] for row in rows) == expected
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {text for _, text in texts}
    )
    assert len(validate_and_get_shard_sizes(rows)) == min(
        40, len({text for _, text in texts})
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark, no_broadcasts):
    items = [
        (doc_id, str(doc_id) if doc_id % 3 else None, 100 + doc_id % 7 * 3_000)
        for doc_id in range(6_000)
    ]
    rows = assign_shards(
        create_small_table(spark, items, ITEMS_SCHEMA),
        F.col("family"),
        F.col("size"),
        shards=10,
    ).collect()
    skewed_size, *other_sizes = validate_and_get_shard_sizes(rows)
    assert skewed_size == sum(size for _, family, size in items if family is None)
    assert len(other_sizes) == 9 and max(other_sizes) < 1.005 * min(other_sizes)


def test_best_fit_respects_capacity_without_extra_shards(spark):
    sizes = [
        ("a", 3),
        ("a", 3),
        ("b", 5),
        ("c", 5),
        ("d", 4),
        ("e", 7),
        ("f", 2),
        ("g", None),
    ]
    docs = with_conflicting_columns(
        create_small_table(spark, [(None, *item) for item in sizes], ITEMS_SCHEMA)
    )
    sharded = assign_shards(docs, F.col("family"), F.col("size"), capacity=10)
    assert validate_and_get_shard_sizes(sharded.collect()) == [9, 10, 10]
    assert collect_row_counts(sharded.drop("shard", "slot")) == collect_row_counts(docs)


def test_shard_files_contain_sorted_contiguous_slot_ranges(spark, tmp_path):
    docs = create_small_table(
        spark, [(doc_id, str(doc_id), 1) for doc_id in range(20)], ITEMS_SCHEMA
    )
    write_shards(
        assign_shards(docs, F.col("family"), F.col("size"), shards=2),
        str(tmp_path / "out"),
        rows_per_file=6,
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        [0, 1, 2, 3, 4, 5],
        [6, 7, 8, 9],
    ]


@pytest.mark.parametrize("target", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_positive_capacity_or_shard_count(spark, target):
    with pytest.raises(ValueError, match="either"):
        assign_shards(
            create_small_table(spark, [], ITEMS_SCHEMA),
            F.col("family"),
            F.col("size"),
            **target,
        )
