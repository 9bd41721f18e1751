"""Tests for bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from gistmill.llm import fingerprints
from gistmill.llm.fingerprints import (
    estimate_containment,
    distinct_shingles,
    merge_sketches,
    merge_sketches_by_group,
    estimate_jaccard,
    compute_sketch,
)
from gistmill.sources.tables import create_small_table
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    edge_case_texts,
    generate_prose,
    collect_row_counts,
    with_conflicting_columns,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def estimate_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    texts_df = create_small_table(spark, pairs, "a STRING, b STRING")
    sketches_df = texts_df.select(
        compute_sketch(F.col("a")).alias("a"), compute_sketch(F.col("b")).alias("b")
    )
    left, right = F.col("a"), F.col("b")
    estimates_df = sketches_df.select(
        estimate_jaccard(left, right),
        estimate_containment(left, right),
        distinct_shingles(left),
    )
    return list(map(tuple, estimates_df.collect()))


def exact_similarity(left_text: str, right_text: str) -> tuple:
    left = shingles(left_text)
    right = shingles(right_text)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_prose(1, 50)
    pairs = [
        (text, f"{text} {generate_prose(2, 40)}"),
        (f" {text}\n", text),
        ("a b", "a b c"),
        ("la " * 99, "la " * 9),
    ]
    assert estimate_similarities(spark, pairs) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_null_and_blank_texts_are_similar_only_to_each_other(spark):
    assert estimate_similarities(
        spark, [(None, " \n"), ("", "word"), ("word", None)]
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_estimates_are_unbiased_for_long_texts(spark):
    pairs = [
        (
            f"{generate_prose(n, 1500)} {generate_prose(n + 100, 500)}",
            f"{generate_prose(n + 200, 900)} {generate_prose(n, 1500)}",
        )
        for n in range(60)
    ]
    for estimated, exact in zip(
        zip(*estimate_similarities(spark, pairs)),
        zip(*(exact_similarity(*pair) for pair in pairs)),
    ):
        assert estimated == pytest.approx(exact, rel=0.35)
        assert sum(estimated) == pytest.approx(sum(exact), rel=0.04)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = words_of(generate_prose(1, 3000))
    chunks = [" ".join(words[start : start + 1004]) for start in (0, 1000, 2000)]
    merged_column = merge_sketches(*(compute_sketch(F.lit(chunk)) for chunk in chunks))
    full_sketch, merged_sketch = (
        spark.range(1)
        .select(compute_sketch(F.lit(" ".join(words))), merged_column)
        .first()
    )
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*((1, chunk, "book") for chunk in chunks * 2), (2, None, None)]
        )
    )
    assert merged_sketch == full_sketch and len(full_sketch) == fingerprints.SKETCH_SIZE
    assert dict(
        merge_sketches_by_group(
            docs_df, "source", compute_sketch(F.col("text"))
        ).collect()
    ) == {"book": full_sketch, None: []}


def test_sketch_round_trips_through_hex(spark):
    sketches_df = create_documents_df(spark, edge_case_texts()).select(
        compute_sketch(F.col("text")).alias("hashes")
    )
    pairs = sketches_df.select(
        "hashes",
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(F.col("hashes"))),
    ).collect()
    assert all(original == decoded for original, decoded in pairs)


def test_fingerprints_all_rows_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_texts() * 2)
    )
    result_df = fingerprints.fingerprint_documents(
        docs_df.withColumn("sketch", F.lit("stale"))
    )
    assert result_df.columns == [*docs_df.columns, "sketch", "distinct_shingles"]
    assert collect_row_counts(
        result_df.drop("distinct_shingles")
    ) == collect_row_counts(docs_df.withColumn("sketch", compute_sketch(F.col("text"))))
    assert (
        fingerprints.fingerprint_documents(create_documents_df(spark, [])).collect()
        == []
    )


def test_revision_comparison_avoids_python_udfs_and_computes_each_sketch_once(spark):
    pairs = [
        (generate_prose(1, 50), f"{generate_prose(1, 50)} {generate_prose(2, 40)}"),
        (generate_prose(3, 20), None),
    ]
    revisions_df = create_small_table(
        spark, pairs, "text STRING, draft STRING"
    ).repartition(2)
    result_df = fingerprints.fingerprint_documents(revisions_df, compare_with=["draft"])
    estimates = {
        (row.near_draft, row.contained_in_draft, row.distinct_shingles)
        for row in result_df.collect()
    }
    assert estimates == {exact_similarity(*pair) for pair in pairs}
    plan = get_physical_plan(result_df.drop("text"))
    assert "Python" not in plan and plan.count("regexp_replace(") == 2
