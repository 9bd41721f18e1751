"""Tests for the POS tagger and lemmatizer: held-out accuracy and behaviour on synthetic sentences."""

import itertools

import numpy as np
import pytest

from gistmill import schemas
from gistmill.learning.language_model import LanguageModel
from gistmill.learning.tagger import viterbi_decode
from gistmill.plans.dump_run import read_output, run_dump
from gistmill.plans.settings import VOCABULARY, Settings
from gistmill.queries import models
from tests.quality import count_errors, most_frequent_tags, split_tokens
from tests.samples import (
    make_article_xml,
    make_dump_xml,
    frame,
    read_rows,
    sorted_rows,
    write_tables,
)

TREEBANK = (
    "the/the/DET cats/cat/NOUN saw/see/VERB the/the/DET dogs/dog/NOUN ././PUNCT",
    "the/the/DET birds/bird/NOUN lifted/lift/VERB the/the/DET saw/saw/NOUN ././PUNCT",
    "the/the/DET hens/hen/NOUN wanted/want/VERB 12/12/NUM worms/worm/NOUN ././PUNCT",
)


@pytest.fixture(scope="module")
def model_folder(spark, tmp_path_factory) -> str:
    annotated = [
        [tuple(word.split("/")) for word in sentence.split()]
        for sentence in TREEBANK * 3
    ]
    sentences = [
        (sentence_id, "train", tokens) for sentence_id, tokens in enumerate(annotated)
    ]
    dictionary = frame(spark, [("mice", "Mouse", "NOUN")], schemas.LEMMA_FORMS)
    model_path = str(tmp_path_factory.mktemp("models") / "english")
    LanguageModel.train(
        frame(spark, sentences, schemas.TAGGED_SENTENCES), dictionary
    ).save(model_path)
    return model_path


def index_by_token_position(rows: list, column: str) -> dict[tuple[int, int], str]:
    return {(row.sentence_id, row.token_index): row[column] for row in rows}


def test_tagger_outperforms_most_frequent_tag_baseline(spark, sample_dir):
    training, held_out = split_tokens(sample_dir)
    predicted = index_by_token_position(
        models.pos_tagging(spark, sample_dir).collect(), "predicted_tag"
    )
    baseline = most_frequent_tags(training, held_out)
    assert (
        count_errors(predicted, held_out, "pos_tag")
        < count_errors(baseline, held_out, "pos_tag") / 2
    )


def test_context_lemmas_outperform_dictionary_baseline(spark, sample_dir):
    _, held_out = split_tokens(sample_dir)
    rows = models.context_lemmas(spark, sample_dir).collect()
    predicted = index_by_token_position(rows, "predicted_lemma")
    baseline = index_by_token_position(rows, "dictionary_lemma")
    assert (
        count_errors(predicted, held_out, "lemma")
        < count_errors(baseline, held_out, "lemma") / 2
    )


@pytest.mark.parametrize("query", [models.pos_tagging, models.context_lemmas])
def test_every_held_out_form_gets_one_label(spark, small_dir, query):
    _, held_out = split_tokens(small_dir)
    rows = sorted_rows(query(spark, small_dir))
    assert [row[:3] for row in rows] == sorted(
        (*position, token["form"]) for position, token in held_out.items()
    )
    assert not any(None in row for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tagged_sentences=[(1, "test", [None, ("cats", "cat", "NOUN")])]
    )
    assert sorted_rows(models.pos_tagging(spark, data_dir)) == [(1, 1, "cats", None)]
    assert sorted_rows(models.context_lemmas(spark, data_dir)) == [
        (1, 1, "cats", "cats", "cats")
    ]


def test_saved_model_lemmatizes_by_context_dictionary_and_suffix(
    spark, model_folder, tmp_path
):
    articles = [
        (1, "Both", "The mice saw the saw.", "The frogs painted 3,5 walls!\n\n7 toads"),
        (2, "None", None, "..."),
        (3, "Endless", "", "the cats saw " * 5000),
    ]
    data_dir = write_tables(
        tmp_path, articles=[(*row, None) for row in articles], stop_words=[("the",)]
    )
    assert sorted_rows(
        models.trained_lemmatized_dataset(spark, data_dir, model_folder)
    ) == [
        (1, "Both", "mouse see saw", "frog paint wall <NUMBER> toad"),
        (2, "None", "", ""),
        (3, "Endless", "", " ".join(["cat see"] * 5000)),
    ]


def test_model_trained_on_demand_preserves_all_articles(spark, small_dir):
    pages = models.trained_lemmatized_dataset(spark, small_dir)
    expected = sorted(
        (row["id"], row["title"]) for row in read_rows(small_dir, "articles")
    )
    assert sorted_rows(pages.dropna().select("id", "title")) == expected


def test_run_dump_lemmatizes_with_saved_model(spark, model_folder, tmp_path):
    dump_path = tmp_path / "dump.xml"
    dump_path.write_text(
        make_dump_xml([make_article_xml(1, "The mice saw the saw.", "")])
    )
    settings = Settings(
        str(dump_path),
        str(tmp_path),
        "local",
        vocabulary_name="words",
        model_path=model_folder,
    )
    run_dump(spark, settings)
    assert sorted_rows(read_output(spark, settings, VOCABULARY)) == [
        ("mouse", 1),
        ("saw", 1),
        ("see", 1),
    ]


def test_load_raises_without_complete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, str(tmp_path))


def test_join_based_predictions_match_broadcast_predictions(
    spark, sample_dir, configure
):
    broadcast_predictions = sorted_rows(models.context_lemmas(spark, sample_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        sorted_rows(models.context_lemmas(spark, sample_dir)) == broadcast_predictions
    )


def test_model_retains_long_forms_and_rare_rewrite_rules(spark, tmp_path):
    # The first five rewrite rules occur twice each. Only the sixth, which has the same features, applies to "zfings".
    forms = [
        (f"{stem}{letter}ings", stem, None) for letter in "abcde" for stem in "xy"
    ] + [("xfings", "x", None)]
    sentence = [(form, None, None) for form in ("w" * 130, "zfings")]
    tables = {
        "lemma_forms": [*forms, ("w" * 130, "long", None)],
        "tagged_sentences": [(1, "test", sentence)],
    }
    rows = sorted_rows(models.context_lemmas(spark, write_tables(tmp_path, **tables)))
    assert [row[-1] for row in rows] == ["long", "z"]


def test_viterbi_decode_matches_brute_force_search():
    rng, num_tags = np.random.default_rng(0), 3
    lengths = rng.integers(0, 6, 40)
    forms = np.arange(lengths.sum())
    emissions = rng.normal(size=(num_tags, len(forms)))
    transitions = rng.normal(size=(num_tags + 1, num_tags + 1))

    def brute_force_decode(sentence: np.ndarray) -> tuple[int, ...]:
        def score_path(path: tuple[int, ...]) -> float:
            transition_score = sum(
                transitions[pair]
                for pair in itertools.pairwise([num_tags, *path, num_tags])
            )
            return transition_score + sum(
                emissions[tag_and_form] for tag_and_form in zip(path, sentence)
            )

        return max(
            itertools.product(range(num_tags), repeat=len(sentence)), key=score_path
        )

    expected = [
        tag
        for sentence in np.split(forms, lengths.cumsum())
        for tag in brute_force_decode(sentence)
    ]
    assert viterbi_decode(forms, lengths, emissions, transitions).tolist() == expected
