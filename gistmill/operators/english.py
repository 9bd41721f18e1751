"""Default English lemmas and stop words, used when no dictionary, model or stop list is provided.

Spelling rules generate candidate base forms for a token. A candidate is accepted only if a short built-in list or
the corpus confirms it. Tokens without a confirmed candidate are left unchanged.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gistmill import schemas
from gistmill.functions.strings import lower_case
from gistmill.operators.english_words import (
    BASE_WORDS,
    IRREGULAR_FORMS,
    UNINFLECTED_WORDS,
)
from gistmill.operators.joins import lookup_join
from gistmill.operators.lexicon import Lexicon
from gistmill.operators.preprocessing import count_tokens
from gistmill.sources.scratch import store
from gistmill.sources.tables import create_small_table

# (pattern, suffix) pairs. The pattern matches a whole inflected token; the base form is group 1 plus the suffix.
_SPELLING_RULES = (
    (r"(.+[^isu])s", ""),  # cats, caches
    (r"(.+(?:[osxz]|[cs]h))es", ""),  # buses, heroes
    (r"(.+([sz]))\2es", ""),  # quizzes
    (r"(.+)ves", "f"),  # wolves
    (r"(.+)ves", "fe"),  # knives
    (r"(.+)ie[ds]", "y"),  # cities, tried
    (r"(.)ying", "ie"),  # dying
    (
        r"(?=.*[aeiouy].*(?:ed|ing)\z)(.+)(?:ed|(?<!e)ing)",
        "e",
    ),  # located, using; not seed or thing
    (
        r"(?=.*[aeiouy].*(?:ed|ing)\z)(?![^aeiou]*[aeiou][^aeiouwxy](?:ed|ing)\z)(.+)(?:(?<!e)ed|ing)",
        "",
    ),  # not hoped
    (r"(.*[aeiou]([^aeiou]))\2(?:ed|ing)", ""),  # stopped
)
_INFLECTED = r"\A(?![^aeiou]*eed\z)\p{L}{2,40}(?:s|ed|ing)\z"
_PLAIN_S_FORM = r"[^e]s\z"
_MIN_BASE_LENGTH = 3

# A base that is much rarer than its inflected form is more likely a typo or an unrelated word.
_MAX_FORMS_PER_BASE = 100


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark ML's default English stop words as a DataFrame with a ``word`` column."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return create_small_table(spark, [(word,) for word in words], schemas.STOP_WORDS)


def english_lexicon(articles: DataFrame, stop_words: DataFrame) -> Lexicon:
    """Build a lexicon from the articles. Requires an extra scan to count their tokens."""
    return Lexicon(english_dictionary(count_tokens(articles)), stop_words)


def add_english_lemmas(tokens: DataFrame, form_col: str, lemma_col: str) -> DataFrame:
    """Add ``lemma_col`` with the lowercase lemma of ``form_col``, using the input rows as the corpus."""
    lowercased = tokens.withColumn("token", lower_case(form_col))
    dictionary = english_dictionary(
        lowercased.groupBy("token").agg(F.count("*").alias("occurrences"))
    )
    joined = lookup_join(
        lowercased, dictionary.toDF("token", lemma_col), "token", "left"
    )
    return joined.select(
        *tokens.columns, F.coalesce(lemma_col, "token").alias(lemma_col)
    )


def english_dictionary(token_counts: DataFrame) -> DataFrame:
    """Build ``(form, lemma)`` rows for irregular forms and for ``(token, occurrences)`` rows with a confirmed base.

    The corpus confirms a base if it occurs often enough, or has at least two forms of which one is unambiguous about
    its spelling ("walks" alongside "walked"). Built-in bases take precedence, followed by the most frequent base.
    """
    spark = token_counts.sparkSession
    token = F.col("token")
    irregular = {
        form: lemma
        for lemma, forms in IRREGULAR_FORMS.items()
        for form in forms.split()
    }
    counts = store(token_counts, "token-counts").frame
    inflected_tokens = counts.filter(
        token.rlike(_INFLECTED)
        & ~token.isin(*irregular, *BASE_WORDS, *UNINFLECTED_WORDS)
    )
    candidates = inflected_tokens.withColumn(
        "lemma", F.explode(_candidate_bases(token))
    )
    base_counts = counts.select(
        token.alias("lemma"), F.col("occurrences").alias("sightings")
    )
    is_built_in = F.col("lemma").isin(BASE_WORDS)
    meets_min_frequency = F.col("sightings") * _MAX_FORMS_PER_BASE >= F.col(
        "occurrences"
    )
    lemma_window = Window.partitionBy("lemma")
    has_two_forms = (F.count("*").over(lemma_window) > 1) & F.bool_or(
        token.rlike(_PLAIN_S_FORM)
    ).over(lemma_window)
    regular = (
        candidates.join(base_counts, "lemma", "left")
        .withColumn("is_confirmed", is_built_in | meets_min_frequency | has_two_forms)
        .filter("is_confirmed")
        .groupBy(token.alias("form"))
        .agg(
            F.max_by("lemma", F.struct(is_built_in, "sightings", "lemma")).alias(
                "lemma"
            )
        )
    )
    return regular.unionByName(
        create_small_table(spark, irregular.items(), schemas.DICTIONARY)
    )


def _candidate_bases(token: Column) -> Column:
    stems = (
        (F.regexp_extract(token, rf"\A{pattern}\z", 1), suffix)
        for pattern, suffix in _SPELLING_RULES
    )
    bases = F.array(*(F.concat(stem, F.lit(suffix)) for stem, suffix in stems))
    return F.filter(bases, lambda base: F.length(base) >= _MIN_BASE_LENGTH)
