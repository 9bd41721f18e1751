"""Tests for models trained on token pages: latent concepts, topics, word vectors and summary words."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gistmill.learning import concepts, sparse_matrix, tiling
from gistmill.learning.sparse_matrix import ConvergenceError, project_rows
from gistmill.queries import models
from gistmill.sources.scratch import Stored, store
from gistmill.sources.tables import read_table
from tests.quality import (
    mean_intra_group_similarity,
    most_frequent,
    compute_tfidf_vectors,
    singular_values,
)
from tests.samples import sorted_rows, read_tokens_by_page, write_tables


def assert_spans_leading_directions(rows: list, data_dir: str) -> None:
    vectors = compute_tfidf_vectors(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(
        (page_id, len(vector)) for page_id, vector in vectors.items()
    )
    coordinates = np.reshape([row.coordinates for row in rows], (len(rows), 10))
    norms = np.linalg.norm(coordinates, axis=0)
    assert norms == pytest.approx(
        singular_values(list(vectors.values()), 10), rel=0.05, abs=1e-6
    )
    assert coordinates.T @ coordinates == pytest.approx(np.diag(norms**2), abs=1e-6)


def generate_topic_pages(subjects: int, pages_each: int) -> list[tuple]:
    """Generate pages that each sample words from one topic's vocabulary. The topic is the page ID modulo ``subjects``."""
    rng = random.Random(0)

    def sample_words(topic: int, count: int) -> list[str]:
        return rng.choices(
            [f"{topic}-{i}" for i in range(15)] + ["<NUMBER>"] * 3, k=count
        )

    return [
        (i, "", sample_words(i % subjects, 5), sample_words(i % subjects, 40))
        for i in range(subjects * pages_each)
    ]


def nearest_neighbor_topic_accuracy(rows: list) -> float:
    vectors = np.array([row.vector for row in rows])
    labels = np.array([row.word[0] for row in rows])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    return (
        labels[(vectors @ vectors.T - 2 * np.eye(len(rows))).argmax(axis=1)] == labels
    ).mean()


def test_concepts_match_exact_svd(spark, any_dir):
    assert_spans_leading_directions(
        models.latent_concepts(spark, any_dir).collect(), any_dir
    )


@pytest.fixture(scope="module")
def rare_words_dir(spark, tmp_path_factory) -> str:
    """Write a corpus of over 100,000 distinct words. The top 40,000 are noise; the rest encode the topic (page ID modulo 10)."""
    rng = random.Random(0)
    bodies = [[] for _ in range(1000)]
    for topic, word_id in product(range(10), range(6_200)):
        for page_id in rng.sample(range(topic, 1000, 10), 3):
            bodies[page_id].append(f"{topic}-{word_id}")
    summaries = [[] for _ in bodies]
    for word_id in range(40_000):
        for page_id in rng.sample(range(1000), 4):
            summaries[page_id].append(f"any-{word_id}")
    pages = [
        (i, "", summaries[i], rng.sample(body, len(body)))
        for i, body in enumerate(bodies)
    ]
    return write_tables(tmp_path_factory.mktemp("rare-words"), token_pages=pages)


def test_concepts_match_exact_svd_for_large_vocabulary(
    spark, rare_words_dir, no_broadcasts
):
    assert_spans_leading_directions(
        models.latent_concepts(spark, rare_words_dir).collect(), rare_words_dir
    )


def test_recovers_topics_from_rare_words(spark, rare_words_dir):
    page_counts = Counter(
        (row.topic, row.id % 10)
        for row in models.page_topics(spark, rare_words_dir).collect()
    )
    assert (
        sum(
            max(page_counts[topic, label] for label in range(10)) for topic in range(10)
        )
        >= 900
    )


def test_rare_words_in_same_topic_have_similar_vectors(spark, tmp_path):
    # The 35,000 frequent words are noise. Each of the 66,000 rare words appears between two of its topic's few markers.
    rng = random.Random(0)
    noise_words = [f"any-{word_id}" for word_id in range(35_000)]
    pages = [(-i, "", None, [word] * 3) for i, word in enumerate(noise_words, start=1)]
    for i in range(66_000):
        before, after = (
            f"marker-{i % 10}-{marker_id}" for marker_id in rng.sample(range(400), 2)
        )
        pages.append((i, "", None, [before, f"{i % 10}-{i}", after]))
    rows = models.word_vectors(
        spark, write_tables(tmp_path, token_pages=pages)
    ).collect()
    rare_word_rows = rng.sample(
        sorted(row for row in rows if row.word[0].isdigit()), 2_000
    )
    assert (
        len(rows) > 100_000 and nearest_neighbor_topic_accuracy(rare_word_rows) > 0.95
    )


@pytest.fixture
def vector_copies(monkeypatch) -> list[float]:
    """Record the mean number of tiles per vector during a decomposition, alternating between rows and columns."""
    replication_factors = []

    def store_spy(df, label: str, **options) -> Stored:
        stored = store(df, label, **options)
        if "tiles" in df.columns:
            replication_factors.append(
                stored.frame.selectExpr("avg(size(tiles))").first()[0]
            )
        return stored

    monkeypatch.setattr(sparse_matrix, "store", store_spy)
    return replication_factors


def test_word_vector_replication_does_not_grow_with_shuffle_partitions(
    spark, tmp_path, configure, vector_copies
):
    data_dir = write_tables(
        tmp_path, token_pages=generate_topic_pages(subjects=2, pages_each=30)
    )
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", 4 * cores)
    assert models.word_vectors(spark, data_dir).count() == 31
    assert vector_copies[0] + vector_copies[1] <= 2 * math.ceil(math.sqrt(cores))


def test_concepts_send_each_page_vector_to_one_tile(spark, tmp_path, vector_copies):
    data_dir = write_tables(
        tmp_path, token_pages=generate_topic_pages(subjects=2, pages_each=1_000)
    )
    assert_spans_leading_directions(
        models.latent_concepts(spark, data_dir).collect(), data_dir
    )
    assert set(vector_copies[::2]) == {1}


def test_topics_send_each_page_vector_to_one_tile(spark, tmp_path, vector_copies):
    data_dir = write_tables(
        tmp_path, token_pages=generate_topic_pages(subjects=2, pages_each=1_000)
    )
    rows = models.page_topics(spark, data_dir).collect()
    topic_label_pairs = {(row.topic, row.id % 2) for row in rows}
    assert len(rows) == 2_000 and len(topic_label_pairs) == len(dict(topic_label_pairs))
    assert set(vector_copies[::2]) == {1}


def test_concepts_do_not_shuffle_matrix_entries_or_page_vectors(
    spark, tmp_path, monkeypatch, capsys
):
    shuffle_counts = defaultdict(list)

    def store_spy(df, label: str, **options) -> Stored:
        df.explain()
        needs_bucket_shuffle = bool(options.get("bucket_by")) and not options.get(
            "partitioned"
        )
        shuffle_counts[label].append(
            capsys.readouterr().out.count("Exchange hashpartitioning")
            + needs_bucket_shuffle
        )
        return store(df, label, **options)

    for module in (sparse_matrix, tiling):
        monkeypatch.setattr(module, "store", store_spy)
    data_dir = write_tables(
        tmp_path, token_pages=generate_topic_pages(subjects=2, pages_each=1_000)
    )
    rows = concepts.compute_page_coordinates(
        read_table(spark, data_dir, "token_pages")
    ).collect()
    assert_spans_leading_directions(rows, data_dir)
    # Each matrix multiplication shuffles only the word vectors, either to or from the tiles.
    initial_shuffles, *matmul_shuffles = shuffle_counts["vectors"]
    assert (shuffle_counts["entries"], initial_shuffles, set(matmul_shuffles)) == (
        [0],
        0,
        {1},
    )


def test_topics_read_page_tokens_at_most_twice(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("ARRAY<STRING>")
    def count_reads(tokens):
        read_count.add(1)
        return tokens

    data_dir = write_tables(
        tmp_path, token_pages=generate_topic_pages(subjects=2, pages_each=30)
    )
    pages_df = read_table(spark, data_dir, "token_pages").withColumn(
        "body", count_reads.asNondeterministic()("body")
    )
    rows = concepts.assign_topics(pages_df, topics=2).collect()
    assert len(rows) == 60 and all(
        word.startswith(f"{row.id % 2}-") for row in rows for word in row.topic_words
    )
    assert read_count.value <= 2 * len(rows)


def test_raises_convergence_error_after_max_passes(spark):
    entries_df = spark.range(3_000).selectExpr(
        "id % 300 AS row", "id % 211 AS column", "sin(id * id) AS weight"
    )
    with pytest.raises(ConvergenceError, match="after 2 passes"):
        project_rows(entries_df, 3, tolerance=1e-3, max_passes=2)


@pytest.mark.parametrize(
    "bodies", [["a", "a", "bc", "bc", ""], ["a"]], ids=["rank two", "rank zero"]
)
def test_concepts_beyond_matrix_rank_are_zero(spark, tmp_path, bodies):
    data_dir = write_tables(
        tmp_path,
        token_pages=[(i, "", None, list(body)) for i, body in enumerate(bodies)],
    )
    rows = models.latent_concepts(spark, data_dir).collect()
    assert_spans_leading_directions(rows, data_dir)
    assert not any(value for row in rows for value in row.coordinates[2:])


def test_topics_group_similar_pages(spark, sample_dir):
    vectors = compute_tfidf_vectors(sample_dir)
    clusters = defaultdict(list)
    for row in models.page_topics(spark, sample_dir).collect():
        clusters[row.topic].append(vectors[row.id])
    all_vectors = [vector for cluster in clusters.values() for vector in cluster]
    assert max(map(len, clusters.values())) <= len(all_vectors) / 2
    assert mean_intra_group_similarity(
        list(clusters.values())
    ) >= 2 * mean_intra_group_similarity([all_vectors])


def test_every_nonempty_page_has_topic_and_topic_words(spark, small_dir):
    tokens = {
        page_id: fields["summary"] + fields["body"]
        for page_id, fields in read_tokens_by_page(small_dir).items()
    }
    vocabulary = {word for words in tokens.values() for word in words}
    rows = sorted_rows(models.page_topics(spark, small_dir))
    assert [row[:2] for row in rows] == sorted(
        (page_id, len(words)) for page_id, words in tokens.items() if words
    )
    topic_descriptions = {(topic, tuple(words)) for _, _, topic, words in rows}
    assert len(topic_descriptions) == len(dict(topic_descriptions))
    for topic, words in topic_descriptions:
        assert 0 <= topic < 10
        assert len(words) == len(vocabulary.intersection(words)) == 10


def test_assigns_topic_in_single_page_corpus(spark, tmp_path):
    data_dir = write_tables(tmp_path, token_pages=[(1, "", ["b"], ["a", "b"])])
    assert sorted_rows(models.page_topics(spark, data_dir)) == [(1, 3, 0, ["a", "b"])]


def test_word_vector_nearest_neighbors_share_topic(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, token_pages=generate_topic_pages(subjects=8, pages_each=30)
    )
    rows = [
        row
        for row in models.word_vectors(spark, data_dir).collect()
        if row.word != "<NUMBER>"
    ]
    assert nearest_neighbor_topic_accuracy(rows) == 1


def test_every_word_gets_a_vector(spark, small_dir):
    counts = Counter(
        word
        for fields in read_tokens_by_page(small_dir).values()
        for words in fields.values()
        for word in words
    )
    rows = sorted_rows(models.word_vectors(spark, small_dir))
    assert [row[:2] for row in rows] == sorted(counts.items())
    assert all(len(vector) == 32 and np.isfinite(vector).all() for _, _, vector in rows)


def test_summary_word_model_outperforms_frequency_baseline(spark, sample_dir):
    pages = read_tokens_by_page(sample_dir)
    hits = sum(
        row.word in pages[row.id]["summary"]
        for row in models.summary_word_model(spark, sample_dir).collect()
    )
    baseline = (
        (word, page)
        for page in pages.values()
        for word in most_frequent(Counter(page["body"]), 10)
    )
    assert hits >= 1.05 * sum(word in page["summary"] for word, page in baseline)


def test_summary_words_are_ranked_body_words(spark, small_dir):
    predictions = defaultdict(list)
    for page_id, rank, word, score in sorted_rows(
        models.summary_word_model(spark, small_dir)
    ):
        predictions[page_id].append((-score, word))
        assert rank == len(predictions[page_id]) and 0 <= score <= 1
    for page_id, fields in read_tokens_by_page(small_dir).items():
        assert predictions[page_id] == sorted(predictions[page_id])
        assert (
            len(predictions[page_id])
            == len({word for _, word in predictions[page_id]})
            == min(len(set(fields["body"])), 10)
        )
        assert {word for _, word in predictions[page_id]} <= set(fields["body"])


def test_page_summary_does_not_leak_into_its_scores(spark, tmp_path_factory):
    (_, _, _, body), *other_pages = generate_topic_pages(subjects=4, pages_each=15)

    def compute_scores(summary: list[str]) -> dict[str, float]:
        data_dir = write_tables(
            tmp_path_factory.mktemp("pages"),
            token_pages=[(0, "", summary, body), *other_pages],
        )
        return dict(
            models.summary_word_model(spark, data_dir)
            .filter("id = 0")
            .select("word", "score")
            .collect()
        )

    assert compute_scores([]) == pytest.approx(compute_scores(body), rel=1e-9)
