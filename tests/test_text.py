"""Tests for normalization, tokenization, word filtering and length metrics on synthetic text."""

import time
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from gistmill.functions import lengths, strings, text, token_lists
from gistmill.operators.lexicon import Lexicon
from tests.samples import assert_column_outputs, evaluate_column_function, frame


def test_normalization(spark):
    cases = {
        None: "",
        "\tDéjà Vu's\x01": "deja vu",
        "De\N{COMBINING ACUTE ACCENT}ja": "deja",
        "Straße Ø ₣ ₳ ㎝ ‒": "strasse o f a cm -",
        "a^b`c'st ʰ": "abct ",
        "ΟΔΟΣ 中文 ﬁ": "οδος 中文 ﬁ",
        "한": "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG NIEUN}",
    }
    assert_column_outputs(spark, text.normalize, cases)


def test_lower_case_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert_column_outputs(spark, text.normalize, {"ÉDITION": "edition"})
    finally:
        locale_class.setDefault(original_locale)


def test_lower_case_follows_unicode_final_sigma_rule(spark):
    assert_column_outputs(
        spark, text.normalize, {"ΟΔΟΣ-ΑΘΗΝΑ": "οδος-αθηνα", "Α1Σ": "α1σ"}
    )
    snippets = map("".join, product("ΣΑİ1-.ʰ\N{COMBINING ACUTE ACCENT}", repeat=4))
    assert_column_outputs(
        spark, strings.lower_case, {snippet: snippet.lower() for snippet in snippets}
    )


def test_lower_case_handles_special_casing_in_linear_time(spark):
    start_time = time.monotonic()
    assert_column_outputs(
        spark,
        strings.lower_case,
        {value: value.lower() for value in ("Σ" * 200_000, "İ" * 500_000)},
    )
    assert time.monotonic() - start_time < 20


def test_tokenization(spark):
    cases = {
        "1,000 3.14 -5 10-20 .5 1.5e10 2f": [
            "1,000",
            "3.14",
            "-5",
            "10",
            "-20",
            ".5",
            "1.5e10",
            "2f",
        ],
        "Well-known U.S. abc123, 3rd cat's": [
            "well",
            "known",
            "u",
            "s",
            "abc123",
            "3rd",
            "cat",
        ],
        "... !": [],
        None: [],
    }
    assert_column_outputs(spark, text.tokenize, cases)


def test_long_token_does_not_cause_stack_overflow(spark):
    assert_column_outputs(
        spark,
        text.tokenize,
        {token: [token] for token in ("a" * 200_000, "1" + ",1" * 100_000)},
    )


def test_filter_keeps_only_words_and_numbers(spark):
    cases = {
        **{word: word for word in ("cat", "née", "中文字")},
        **dict.fromkeys(
            ["7", "+1.5", ".5", "1.", "5f", "1e3l", "1e5f"], text.NUMBER_TOKEN
        ),
        **dict.fromkeys(["the", "at", "3rd", "1,000", "a-b", "٣", "12\n", "𝒜bc"]),
    }
    lexicon = Lexicon.without_dictionary(frame(spark, [("the",)], "word STRING"))
    lemmas_df = frame(
        spark,
        [(lemma, [lemma]) for lemma in cases],
        "lemma STRING, words ARRAY<STRING>",
    )
    filtered_df = lexicon.keep_words(lemmas_df, ["words"]).select(
        "lemma", F.get("words", 0)
    )
    assert dict(filtered_df.collect()) == cases


def test_plural_rules(spark):
    cases = {
        "cities": "city",
        "ties": "tie",
        "boxes": "box",
        "glasses": "glass",
        "cats": "cat",
    }
    assert_column_outputs(
        spark,
        text.singular,
        cases
        | dict.fromkeys(["ies", "gas", "glass", "virus", "basis", "cafés", "cat"]),
    )


def test_sentence_count_splits_on_periods(spark):
    cases = {
        None: 1,
        "": 1,
        "a": 1,
        "a.": 1,
        "a.b..": 2,
        ".a": 2,
        "...": 0,
        "a..b": 3,
        "a. ": 2,
        "..\n": 3,
        "a? b": 1,
    }
    assert_column_outputs(spark, lengths.sentence_count, cases)


def test_lengths_count_code_points(spark):
    assert_column_outputs(spark, lengths.char_count, {None: 0, "é𝒜 ": 3})


def test_tally_returns_token_frequencies(spark):
    inputs = [[], [""], ["b", "a", "b", "B", "é", "b", "a"]]
    assert evaluate_column_function(
        spark, token_lists.tally, inputs, "ARRAY<STRING>"
    ) == list(map(Counter, inputs))


def test_distinct_ngrams_have_distinct_keys(spark):
    def count_distinct_bigrams(tokens):
        return F.size(F.array_distinct(token_lists.ngram_keys(tokens, 2)))

    inputs = [[], ["a"], ["a", "b", "a", "b"], ["a b", "c", "a", "b c"]]
    assert evaluate_column_function(
        spark, count_distinct_bigrams, inputs, "ARRAY<STRING>"
    ) == [0, 0, 2, 3]
