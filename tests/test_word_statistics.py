"""Tests for keyword and collocation scans, shuffles and edge cases. All pages are synthetic."""

from collections import Counter
from itertools import pairwise, product
from math import log

import pytest

from gistmill import schemas
from gistmill.operators.word_statistics import collocations, top_keywords
from tests.comparison import get_physical_plan
from tests.samples import frame, sorted_rows


# These thresholds cover full, partial and no broadcast of the vocabulary.
@pytest.fixture(params=["1m", "2k", "-1"])
def any_broadcast_limit(request, configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)


def test_keywords_read_each_page_once(spark, any_broadcast_limit):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    pages_df = frame(
        spark, [(i, "", ["the"], [f"word{i}"]) for i in range(100)], schemas.TOKEN_PAGES
    )
    assert (
        len(top_keywords(pages_df.mapInArrow(count_rows, pages_df.schema)).collect())
        == 200
    )
    assert rows_read.value == 100


def test_keyword_ranking_preserves_input_parallelism(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_partitions = 4 * sc.defaultParallelism
    pages_df = spark.range(0, 10 * num_partitions, 1, num_partitions).selectExpr(
        "id", "array('the') AS summary", "array('cat') AS body"
    )
    previous_job_ids = set(tracker.getJobIdsForGroup())
    top_keywords(pages_df).collect()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    # One stage counts the words in each page, and another sorts them.
    assert sum(stage.numTasks == num_partitions for stage in stages) >= 2
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_keywords_handle_null_empty_and_duplicate_pages(spark, any_broadcast_limit):
    pages = [
        (None, "", ["cat"], None),
        (1, "", ["cat", None], ["cat", "ant"]),
        (1, "", None, ["ant", ""]),
        (2, None, None, None),
        (3, "", [], [None]),
        (4, "", [], [f"word{i:02}" for i in range(100)]),
    ]
    idf_one_doc, idf_two_docs = log(7 / 2), log(7 / 3)
    assert sorted_rows(
        top_keywords(frame(spark, pages, schemas.TOKEN_PAGES), limit=4)
    ) == [
        (None, 1, "cat", 1, pytest.approx(idf_two_docs)),
        (1, 1, "cat", 2, pytest.approx(2 * idf_two_docs)),
        (1, 2, "", 1, pytest.approx(idf_one_doc)),
        (1, 3, "ant", 1, pytest.approx(idf_two_docs)),
        (1, 4, "ant", 1, pytest.approx(idf_two_docs)),
        *((4, i + 1, f"word{i:02}", 1, pytest.approx(idf_one_doc)) for i in range(4)),
    ]


def test_bigrams_are_shuffled_by_phrase_key(spark, shuffle_keys):
    collocations(
        frame(spark, [(1, "", None, ["new", "york"] * 5)], schemas.TOKEN_PAGES)
    )
    assert (
        shuffle_keys[0] == ("spaces", "phrase")
        and ("first_word", "second_word") not in shuffle_keys
    )


def test_collocations_aggregate_word_totals_in_one_shuffle_without_duplicate_joins(
    spark, no_broadcasts, shuffle_keys
):
    result_df = collocations(
        frame(spark, [(1, "", None, ["new", "york"] * 5)], schemas.TOKEN_PAGES)
    )
    assert [keys for keys in shuffle_keys if "_salt" not in keys] == [
        ("spaces", "phrase"),
        ("word",),
    ]
    assert get_physical_plan(result_df).count("SortMergeJoin") == 1


def test_collocations_handle_edge_case_tokens_and_null_empty_and_duplicate_pages(
    spark, any_broadcast_limit
):
    # The last two tokens are deliberately invalid UTF-8: one multibyte character split in two.
    tokens = [
        b"",
        b" ",
        b"a",
        b"a ",
        b" a",
        b"a b",
        b"b",
        b"b c",
        b"c",
        b"\0",
        "é 日".encode(),
        b"\xe6",
        b"\x97\xa5",
    ]
    pairs = enumerate(product(tokens, repeat=2))
    pages = [
        (1, [first, second], [first, None, second] * (i % 4))
        for i, (first, second) in pairs
    ]
    pages += [
        *pages[:20],
        (None, [b"a", b"b"], None),
        (2, None, None),
        (3, [], [None]),
        (4, [b"a"], [b"b"]),
    ]
    token_lists = [
        [token for token in field or [] if token is not None]
        for _, *fields in pages
        for field in fields
    ]
    pair_counts = Counter(pair for field in token_lists for pair in pairwise(field))
    first_counts, second_counts = map(Counter, zip(*pair_counts.elements()))

    binary_df = frame(
        spark, pages, "id BIGINT, summary ARRAY<BINARY>, body ARRAY<BINARY>"
    )
    result_df = collocations(
        binary_df.withColumns(
            {
                field: binary_df[field].cast("array<string>")
                for field in schemas.TEXT_FIELDS
            }
        )
    )
    assert sorted_rows(
        result_df.selectExpr(
            "binary(first_word)", "binary(second_word)", "pair_count", "lift"
        )
    ) == [
        (
            first,
            second,
            count,
            count * pair_counts.total() / (first_counts[first] * second_counts[second]),
        )
        for (first, second), count in sorted(pair_counts.items())
        if count >= 5
    ]
