"""Text normalization, tokenization, and lemma filtering rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.strings import (
    lower_case,
    is_full_match,
    replace_literals,
    trim_controls,
)

# Placeholder token that replaces every number.
NUMBER_TOKEN = "<NUMBER>"

# Applied in order after stripping accents: the possessive suffix, then characters that have no decomposition.
NORMALIZATION_REPLACEMENTS = {
    "'s": "",
    "ß": "ss",
    "ø": "o",
    "₣": "f",
    "₳": "a",
    "㎝": "cm",
    "‒": "-",
}

# A lowercase integer or decimal literal, with an optional exponent and type suffix.
NUMBER_PATTERN = r"[+-]?(?:\d+(?:e\d+)?l?|(?:\d+(?:\.\d*)?|\.\d+)(?:e\d+)?f?)"

# A word or a token with a numeric prefix. "1,000" and "3rd" are single tokens; "well-known" splits into two.
TOKEN_PATTERN = (
    r"\p{L}[\p{L}\p{N}]*|[+-]?\d[\p{L}\p{N}]*(?:[.,]\d+)*+(?:e\d+)?[lf]?|[+-]?\.\d+"
)

MIN_WORD_LENGTH = 3

# Combining marks, modifier letters and modifier symbols. Of these, only ^ and ` are ASCII, and excluding
# ASCII first avoids Unicode category lookups for most characters.
_NON_ASCII_MARK = r"[\P{ASCII}&&[\p{M}\p{Lm}\p{Sk}]]"
_ASCII_MARKS = {"^": "", "`": ""}

# Basic Multilingual Plane letters only. This pattern and NUMBER_PATTERN behave the same in Java and Arrow.
WORD_PATTERN = rf"[^\P{{L}}\x{{10000}}-\x{{10FFFF}}]{{{MIN_WORD_LENGTH},}}"


def normalize(text: Column) -> Column:
    """Trim, lowercase, strip accents and possessives, and transliterate a few characters. Null is treated as empty."""
    return normalize_untrimmed(trim_controls(text))


def normalize_untrimmed(text: Column) -> Column:
    """Apply ``normalize`` without the trim step, which does not affect tokenization."""
    unaccented = F.regexp_replace(_normalize_nfd(lower_case(text)), _NON_ASCII_MARK, "")
    return replace_literals(unaccented, _ASCII_MARKS | NORMALIZATION_REPLACEMENTS)


def tokenize(text: Column) -> Column:
    """Normalize the text and return its word and number tokens in document order."""
    return F.regexp_extract_all(normalize_untrimmed(text), F.lit(TOKEN_PATTERN), 0)


def singular(token: Column) -> Column:
    """Return the singular of an a-z token that looks like a regular English plural, otherwise null."""
    length = F.length(token)
    return (
        F.when(~token.endswith("s"), None)
        .when(
            is_full_match(token, "[a-z]{2,}ies"),
            F.concat(F.left(token, length - 3), F.lit("y")),
        )
        .when(
            is_full_match(token, "[a-z]*(?:ss|sh|ch|x|z)es"), F.left(token, length - 2)
        )
        .when(is_full_match(token, "[a-z]{3,}(?<![sui])s"), F.left(token, length - 1))
    )


def classify_lemma(lemma: Column, is_stop_word: Column) -> Column:
    """Return ``word`` or ``number`` for a lemma kept in the dataset, otherwise the first matching drop reason."""
    return (
        F.when(is_full_match(lemma, NUMBER_PATTERN), "number")
        .when(is_stop_word, "stop_word")
        .when(F.length(lemma) < MIN_WORD_LENGTH, "short")
        .when(~is_full_match(lemma, WORD_PATTERN), "not_letters")
        .otherwise("word")
    )


def _normalize_nfd(text: Column) -> Column:
    """Apply Unicode NFD normalization. Spark has no built-in for it but bundles ICU, so this runs in the JVM."""
    compatibility = F.lit(False)
    return F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, compatibility
    )
