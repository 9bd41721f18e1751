"""Queries that train a model on the input tables and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.learning import concepts, summary_models
from gistmill.learning.language_model import LanguageModel
from gistmill.learning.tagger import Tagger
from gistmill.learning.word_vectors import train_word_vectors
from gistmill.operators.english import add_english_lemmas
from gistmill.operators.joins import lookup_join
from gistmill.operators.lexicon import one_lemma_per_form
from gistmill.plans.publishing import read_lemmatized, write_lemmatized
from gistmill.queries.inputs import show_report
from gistmill.sources.scratch import scratch_path
from gistmill.sources.tables import read_table


def pos_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a part-of-speech tagger on the training split and tag the held-out sentences."""
    train_df, test_df = _train_test_split(spark, data_dir)
    return Tagger.train(train_df).tag(test_df)


def context_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict context-aware lemmas for the held-out sentences, alongside the dictionary lookup baseline."""
    train_df, test_df = _train_test_split(spark, data_dir)
    lemma_forms = read_table(spark, data_dir, "lemma_forms")
    tokens = LanguageModel.train(train_df, lemma_forms).lemmatize(test_df)
    dictionary = one_lemma_per_form(lemma_forms).withColumnRenamed("token", "form")
    return lookup_join(tokens, dictionary, "form", "left").select(
        "sentence_id",
        "token_index",
        "form",
        F.coalesce("lemma", "form").alias("dictionary_lemma"),
        "predicted_lemma",
    )


def builtin_english_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize every token in the annotated sentences without using a dictionary or the labels."""
    sentences = read_table(spark, data_dir, "tagged_sentences")
    tokens = sentences.select(
        "sentence_id", F.posexplode("tokens.form").alias("token_index", "form")
    )
    return add_english_lemmas(tokens.dropna(subset="form"), "form", "predicted_lemma")


def trained_lemmatized_dataset(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Write and return the dataset lemmatized by a language model trained on the input tables.

    The model is trained on the annotated sentences and the dictionary, then saved and reloaded. If
    ``model_folder`` is given, the model saved there is used instead.
    """
    if model_folder is None:
        model_folder = scratch_path(spark, "language-model")
        train_df, _ = _train_test_split(spark, data_dir)
        LanguageModel.train(train_df, read_table(spark, data_dir, "lemma_forms")).save(
            model_folder
        )
    model = LanguageModel.load(spark, model_folder)
    articles = read_table(spark, data_dir, "articles", spread=True)
    output_path = scratch_path(spark, "lemmatized")
    show_report(
        write_lemmatized(
            model.preprocess(articles, read_table(spark, data_dir, "stop_words")),
            output_path,
        )
    )
    return read_lemmatized(spark, output_path)


def page_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page to one of ten learned topics and include that topic's top terms."""
    return concepts.assign_topics(_token_pages(spark, data_dir))


def latent_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each page into a ten-dimensional latent semantic space."""
    return concepts.compute_page_coordinates(_token_pages(spark, data_dir))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train dense word embeddings, so that words used in similar contexts have similar vectors."""
    return train_word_vectors(_token_pages(spark, data_dir))


def summary_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each page's summary length from its body length."""
    return summary_models.predict_summary_lengths(
        read_table(spark, data_dir, "token_pages")
    )


def summary_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten body words most likely to appear in each page's summary, training on the other pages."""
    return summary_models.predict_summary_words(_token_pages(spark, data_dir))


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split sentences into train and test sets. Test rows keep only IDs and ``forms`` to prevent label leakage."""
    sentences = read_table(spark, data_dir, "tagged_sentences")
    is_training = F.col("split_name").eqNullSafe("train")
    test_df = sentences.filter(~is_training).select(
        "sentence_id", F.col("tokens.form").alias("forms")
    )
    return sentences.filter(is_training), test_df


def _token_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "token_pages", spread=True)
