"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gistmill.llm import queries
from gistmill.llm.quality import (
    CoTrainingSettings,
    drop_low_quality,
    score_documents,
    train_quality_model,
)
from gistmill.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from gistmill.llm.word_evidence import count_cells
from gistmill.sources.tables import create_small_table
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    generate_low_quality_text,
    edge_case_texts,
    generate_prose,
    read_rows,
    collect_row_counts,
    with_conflicting_columns,
    words_of,
)


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 2 == 0
    predictions = (
        score_documents(docs, labels.where(is_train))
        .join(labels.where(~is_train), "doc_id")
        .toPandas()
    )
    assert (predictions.kept == predictions.quality).mean() > 0.98
    assert ((predictions.quality_score - predictions.quality) ** 2).mean() < 0.02


def test_metadata_view_learns_unlabelled_sources_from_content_view(spark):
    # High- and low-quality texts have the same structure here, so the source is the metadata view's only signal.
    def make_row(doc_id: int) -> tuple:
        text = (
            generate_prose(doc_id, 60)
            if doc_id % 2
            else generate_prose(doc_id, 60).upper()
        )
        return (
            doc_id,
            text,
            f"{'old' if doc_id < 200 else 'new'}-{'press' if doc_id % 2 else 'farm'}",
        )

    docs = create_documents_df(spark, map(make_row, range(800)))
    labels = create_small_table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], CORPUS_SCHEMAS["labels"]
    )

    def compute_metadata_mae(rounds: int) -> float:
        scores = (
            score_documents(docs, labels, settings=CoTrainingSettings(rounds=rounds))
            .where("doc_id >= 200")
            .toPandas()
        )
        return np.abs(scores.metadata_score - scores.doc_id % 2).mean()

    assert compute_metadata_mae(rounds=2) < 0.1 < 0.3 < compute_metadata_mae(rounds=0)


def test_content_view_classifies_texts_by_vocabulary_alone(spark):
    # Every text has 80 distinct four-letter words. Low-quality texts draw 20% of them from a separate vocabulary.
    rng = random.Random(3)
    words = ["".join(letters) for letters in product("abcde", repeat=4)]

    def generate_text(is_good: int) -> str:
        marker_count = 0 if is_good else 16
        return " ".join(
            rng.sample(words[:60], marker_count)
            + rng.sample(words[60:], 80 - marker_count)
        )

    docs = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 2)) for doc_id in range(800)]
    )
    labels = create_small_table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)], CORPUS_SCHEMAS["labels"]
    )
    predictions = score_documents(docs, labels).where("doc_id >= 300").toPandas()
    assert (predictions.kept == predictions.doc_id % 2).mean() > 0.98


def test_does_not_overfit_uninformative_labels(spark):
    docs = create_documents_df(
        spark, [(doc_id, generate_prose(doc_id, 100)) for doc_id in range(600)]
    )
    labels = create_small_table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(600)], CORPUS_SCHEMAS["labels"]
    )
    predictions = score_documents(
        docs, labels, settings=CoTrainingSettings(rounds=0)
    ).toPandas()
    assert (predictions.kept == predictions.doc_id % 2).mean() < 0.65


def test_counts_words_only_in_labelled_documents(spark, sample_dir):
    sample = F.broadcast(
        create_small_table(spark, [(1, True)], "doc_id BIGINT, is_good BOOLEAN")
    )
    labelled = read_corpus_table(spark, sample_dir, "documents").join(sample, "doc_id")
    assert get_physical_plan(count_cells(labelled)).count("_cells(") == 1


def test_trains_on_capped_label_sample_and_filters_without_shuffle(spark):
    texts = [
        (
            doc_id,
            (
                generate_prose(doc_id, 20 + doc_id)
                if doc_id % 5
                else generate_low_quality_text(doc_id, 40)
            ),
        )
        for doc_id in range(600)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    labels = create_small_table(
        spark,
        [(doc_id, min(doc_id % 5, 1)) for doc_id in range(400)],
        CORPUS_SCHEMAS["labels"],
    )
    model = train_quality_model(
        docs, labels, CoTrainingSettings(max_labelled=250, pseudo_labels_per_round=50)
    )
    assert 0 < model.pseudo_labels["metadata"] <= 150
    filtered = drop_low_quality(docs, model)
    assert get_physical_plan(filtered).count("views(") == 1 and get_physical_plan(
        filtered
    ).count("Exchange") == get_physical_plan(docs).count("Exchange")
    assert collect_row_counts(filtered) == collect_row_counts(
        docs.where("doc_id % 5 != 0")
    )


@pytest.mark.parametrize("labels", [[], [(6, 1), (11, 1)], [(6, 0), (11, None)]])
def test_drops_only_texts_without_words_when_a_label_class_is_missing(spark, labels):
    scored = score_documents(
        create_documents_df(spark, edge_case_texts()),
        create_small_table(spark, labels, CORPUS_SCHEMAS["labels"]),
    )
    assert scored.where("kept").count() == sum(
        bool(words_of(text)) for _, text in edge_case_texts()
    )


def test_every_row_gets_a_probability(spark, any_corpus):
    scores = [
        row.quality_score for row in queries.quality_scores(spark, any_corpus).collect()
    ]
    assert len(scores) == len(read_rows(any_corpus, "documents", "doc_id")) and all(
        0 <= score <= 1 for score in scores
    )
