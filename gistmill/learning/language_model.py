"""A tagger and a lemmatizer that are trained once, saved, and then applied to any number of articles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions import text
from gistmill.learning.lemmatizer import Lemmatizer
from gistmill.learning.tagger import Tagger
from gistmill.operators.lexicon import Lexicon
from gistmill.schemas import TEXT_FIELDS
from gistmill.sources import filesystem, outputs
from gistmill.sources.tables import read_validated_parquet

_SENTENCE_BREAK = r"(?<=[.!?])\s+|\n"
# Punctuation is kept for the tagger; the word filter drops it afterwards.
_TOKEN_OR_PUNCTUATION = rf"{text.TOKEN_PATTERN}|[.,:;!?()]"

_TABLES = {
    "tag_clues": "clue STRING, pos_tag STRING, weight DOUBLE",
    "tag_transitions": "previous STRING, following STRING, count BIGINT",
    "lemma_rules": "clue STRING, pos_tag STRING, cut STRING, add STRING, votes DOUBLE",
}


@dataclass(frozen=True)
class LanguageModel:
    """Context-aware lemmatization model: the same form may get one lemma as a noun and another as a verb."""

    tagger: Tagger
    lemmatizer: Lemmatizer

    @classmethod
    def train(cls, sentences: DataFrame, lemma_forms: DataFrame) -> "LanguageModel":
        """Train on annotated sentences, such as a treebank, and a ``(form, lemma, pos_tag)`` dictionary."""
        return cls(Tagger.train(sentences), Lemmatizer.train(sentences, lemma_forms))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load a saved model from ``model_dir``."""
        if not outputs.is_complete(spark, model_dir):
            raise FileNotFoundError(f"{model_dir} holds no complete language model")
        features, transitions, rules = (
            read_validated_parquet(spark, filesystem.join(model_dir, name), schema)
            for name, schema in _TABLES.items()
        )
        return cls(Tagger(features, transitions), Lemmatizer(rules))

    def save(self, model_dir: str) -> None:
        """Write the model as three Parquet tables under ``model_dir``, which must not already exist."""
        spark = self.tagger.clues.sparkSession
        outputs.require_absent(spark, model_dir)
        for name, table in zip(
            _TABLES, (self.tagger.clues, self.tagger.transitions, self.lemmatizer.rules)
        ):
            table.write.parquet(filesystem.join(model_dir, name))
        outputs.mark_complete(spark, model_dir)

    def lemmatize(self, sentences: DataFrame) -> DataFrame:
        """Explode the ``forms`` array into one ``(token_index, form, predicted_lemma)`` row per non-null form."""
        return self.tagger.label_tokens(sentences, "predicted_lemma", self.lemmatizer)

    def preprocess(self, articles: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Convert articles to token pages, using the standard tokenization and word filter with this model's lemmas."""
        pages = articles.select(
            "id",
            "title",
            *(_tokenize_sentences(F.col(field)).alias(field) for field in TEXT_FIELDS),
        )
        word_filter = Lexicon.without_dictionary(stop_words)
        return word_filter.keep_words(
            self.tagger.label_texts(pages, TEXT_FIELDS, self.lemmatizer), TEXT_FIELDS
        )


def _tokenize_sentences(plain_text: Column) -> Column:
    """Normalize the text and split it into an array of sentences, each an array of tokens."""
    sentences = F.split(text.normalize_untrimmed(plain_text), _SENTENCE_BREAK)
    return F.transform(
        sentences,
        lambda sentence: F.regexp_extract_all(
            sentence, F.lit(_TOKEN_OR_PUNCTUATION), 0
        ),
    )
