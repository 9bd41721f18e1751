"""Feature extraction for the quality classifier's two views. Both are computed from the full text."""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gistmill.llm.rows import iter_utf8_bytes
from gistmill.llm.word_evidence import WordLogLikelihoodRatios
from gistmill.llm.words import Words

VIEWS = ("content", "metadata")

# One byte class per punctuation mark, plus one each for uppercase letters, digits, control codes and non-ASCII bytes.
_BYTE_CLASSES = [
    *(mark.encode() for mark in string.punctuation),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes([*range(0x09), *range(0x0E, 0x20)]),
    bytes(range(0x80, 0x100)),
]
_IN_CLASS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.float64,
)

# Scale down the word score so that, under the L2 penalty, it only matters when other features cannot separate texts.
_EVIDENCE_SCALE = 0.02

_SOURCE_BUCKETS = 64
_LANGUAGE_BUCKETS = 16
_LOG_LENGTH_BUCKETS = 20


def document_views(word_ratios: WordLogLikelihoodRatios) -> Column:
    """Build a struct of ``has_words`` and one feature vector per view from ``text``, ``source`` and ``lang``.

    ``content`` covers character class frequencies, word and line repetition, and the word score from ``word_ratios``.
    ``metadata`` has no lexical features: it covers the page's source, language and size, and its line and word length
    statistics.
    """

    @F.arrow_udf("has_words BOOLEAN, content ARRAY<FLOAT>, metadata ARRAY<FLOAT>")
    def extract_features(
        texts: pa.Array, sources: pa.Array, languages: pa.Array
    ) -> pa.Array:
        has_words, content, metadata = [], [], []
        for text, source, language in zip(
            iter_utf8_bytes(texts), iter_utf8_bytes(sources), iter_utf8_bytes(languages)
        ):
            words = Words(text)
            has_words.append(len(words) > 0)
            content.append(_content_features(text, words, word_ratios))
            metadata.append(_metadata_features(text, words, source, language))
        vectors = (
            pa.array(rows, pa.list_(pa.float32())) for rows in (content, metadata)
        )
        return pa.StructArray.from_arrays(
            [pa.array(has_words, pa.bool_()), *vectors], ["has_words", *VIEWS]
        )

    return extract_features(
        "text", F.col("source").cast("string"), F.col("lang").cast("string")
    )


def _content_features(
    text: bytes, words: Words, word_ratios: WordLogLikelihoodRatios
) -> np.ndarray:
    byte_fractions = (
        _IN_CLASS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    hashes = words.hashes(np.arange(len(words)), 1)
    bigrams = hashes[:-1] * 3 + hashes[1:]
    trigrams = bigrams[:-1] * 3 + hashes[2:]
    duplicate_counts = [
        _count_adjacent_duplicates(hashes),
        *(
            _count_adjacent_duplicates(np.sort(ngrams))
            for ngrams in (hashes, bigrams, trigrams)
        ),
    ]
    top_word_duplicates = np.unique_counts(hashes).counts.max(initial=1) - 1
    duplicate_word_fractions = np.array([*duplicate_counts, top_word_duplicates]) / max(
        len(words), 1
    )
    lines = text.splitlines()
    duplicate_line_fraction = 1 - len(set(lines)) / max(len(lines), 1)
    features = np.sqrt(
        [*byte_fractions, *duplicate_word_fractions, duplicate_line_fraction]
    )
    return _quantize_features(
        np.append(features, _EVIDENCE_SCALE * word_ratios.weigh(hashes))
    )


def _metadata_features(
    text: bytes, words: Words, source: bytes, language: bytes
) -> np.ndarray:
    n_lines = text.count(b"\n") + 1
    word_lengths = words.lengths() if len(words) else np.zeros(1)
    numeric = np.log1p(
        [
            len(text),
            n_lines,
            len(text) / n_lines,
            len(words) / n_lines,
            word_lengths.mean(),
            word_lengths.std(),
        ]
    )
    categorical = [
        np.arange(_SOURCE_BUCKETS) == xxh3_64_intdigest(source) % _SOURCE_BUCKETS,
        np.arange(_LANGUAGE_BUCKETS) == xxh3_64_intdigest(language) % _LANGUAGE_BUCKETS,
        np.arange(_LOG_LENGTH_BUCKETS) <= math.log2(len(text) + 1),
    ]
    return _quantize_features(np.concatenate([numeric, *categorical]))


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def _quantize_features(features: np.ndarray) -> np.ndarray:
    """Round to three decimals so that Parquet can dictionary-encode every value in one or two bytes."""
    return features.round(3).astype(np.float32)
