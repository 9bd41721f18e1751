"""Corpus directory fixtures for the training-data operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import edge_case_texts, write_corpus

# Synthetic URLs and HTML pages.
_EDGE_CASE_PAGES = [
    (0, None, None),
    (1, "no scheme/en/", ""),
    (2, "HTTP://WWW.Example.NET/en/a?b=/de/#c", "<p>Kept, by a rule.</p>"),
    (3, "http://example.net", "<nav>Only a menu"),
    (4, "http://example.net/EN/", '<a href="http://example.org/">link</a>'),
    (5, "http://notexample.com/de/x", "<"),
    (6, "ftp://a.example.com/de/?u=http://b.org/fr/", "plain text"),
    (7, "http://example.net:8080/x", None),
    (8, "http://ÉXAMPLE.org/fr/", None),
    (9, "http://org#/fr/", None),
    (9, "http://org#/fr/", None),
    (None, "://net/", "<p>No id.</p>"),
]


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    labels = [
        (6, 1),
        (6, 1),
        (11, 1),
        (12, 1),
        (13, 0),
        (14, 0),
        (14, None),
        (5, 0),
        (5, 1),
        (None, 0),
        (999, 0),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        edge_case_texts(),
        labels,
        _EDGE_CASE_PAGES,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
