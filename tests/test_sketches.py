"""Tests that compare sketch estimates with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import numpy as np
import pytest

from gistmill.operators.statistics import PERCENTILES
from gistmill.queries import texts, words
from gistmill.schemas import TEXT_FIELDS
from tests.samples import read_rows, sorted_rows, read_tokens_by_page, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write high-cardinality tables with more distinct words and lengths than the sketches can hold."""
    rng = np.random.default_rng(0)
    token_lists = rng.zipf(1.05, (300, 1000)).astype(str).tolist()
    lengths = rng.integers(0, 1000, (30_000, 2)).tolist()
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        token_pages=[
            (i, "", tokens[:100], tokens[100:]) for i, tokens in enumerate(token_lists)
        ],
        articles=[
            (i, "", "a" * summary_len, "a" * body_len, [])
            for i, (summary_len, body_len) in enumerate(lengths)
        ],
    )


@pytest.fixture(params=["sample", "odd", "empty", "crowded"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_ngrams(spark, data_dir):
    pages = read_tokens_by_page(data_dir).values()
    rows = sorted_rows(words.approx_vocabulary_size(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (field, size) for field in ("body", "both", "summary") for size in (1, 2, 3)
    ]
    for field, size, total, distinct in rows:
        token_lists = [
            page[name]
            for page in pages
            for name in TEXT_FIELDS
            if field in (name, "both")
        ]
        ngrams = [
            ngram
            for tokens in token_lists
            for ngram in zip(*(tokens[offset:] for offset in range(size)))
        ]
        assert total == len(ngrams)
        assert distinct == pytest.approx(len(set(ngrams)), rel=0.05)


def test_frequent_words(spark, data_dir):
    counts = Counter(
        word
        for page in read_tokens_by_page(data_dir).values()
        for tokens in page.values()
        for word in tokens
    )
    total = counts.total()
    rows = words.approx_frequent_words(spark, data_dir).collect()
    assert {row.word for row in rows} >= {
        word for word, count in counts.items() if count >= 0.001 * total
    }
    for word, estimate, total_tokens in rows:
        assert total_tokens == total
        assert counts[word] >= 0.0008 * total
        assert abs(estimate - counts[word]) <= 0.0001 * total


def test_length_quantiles(spark, data_dir):
    articles = read_rows(data_dir, "articles")
    rows = sorted_rows(texts.approx_length_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        product(TEXT_FIELDS, PERCENTILES, [len(articles)])
    )
    for field, percentile, count, length in rows:
        if not articles:
            assert length is None
            continue
        lengths = sorted(len(article[field] or "") for article in articles)
        min_rank = bisect_left(lengths, length) + 1
        max_rank = bisect_right(lengths, length)
        tolerance = 0.001 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance
