"""Tests for streaming Viterbi against brute force, and for the codec against the sentencepiece library."""

import random
from functools import cache
from itertools import chain, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gistmill.llm import queries, sentence_pieces
from gistmill.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from gistmill.llm.viterbi import Piece, StreamingViterbi
from gistmill.sources.tables import create_small_table
from tests.llm.corpora import (
    create_documents_df,
    edge_case_texts,
    generate_prose,
    read_rows,
    collect_row_counts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.SENTENCE_PIECE_FILE)


@pytest.fixture(scope="module")
def processor(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(processor) -> PieceCodec:
    return PieceCodec(processor.serialized_model_proto())


def generate_vocab_and_text(seed: int) -> tuple[dict[str, Piece], str]:
    rng = random.Random(seed)
    ngrams = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("ab", repeat=length)
    ]
    tokens = ["a", "b", *rng.sample(ngrams, 18)]
    vocab = {
        token: Piece(piece_id, -rng.randint(1, 9))
        for piece_id, token in enumerate(tokens)
    }
    return vocab, "".join(rng.choices("ab", k=150))


@pytest.mark.parametrize("seed", range(20))
def test_unigram_search_finds_optimal_segmentation(seed):
    vocab, text = generate_vocab_and_text(seed)

    @cache
    def compute_best_score(suffix: str) -> float:
        prefixes = (prefix for prefix in vocab if suffix.startswith(prefix))
        return max(
            (
                vocab[prefix].score + compute_best_score(suffix.removeprefix(prefix))
                for prefix in prefixes
            ),
            default=0,
        )

    tokens = [
        list(vocab)[piece_id]
        for piece_id in chain(*StreamingViterbi(vocab, by_merges=False).search(text))
    ]
    assert "".join(tokens) == text and sum(
        vocab[token].score for token in tokens
    ) == compute_best_score(text)


@pytest.mark.parametrize("seed", range(20))
def test_bpe_search_matches_greedy_merging_with_tied_and_unordered_scores(seed):
    vocab, text = generate_vocab_and_text(seed)
    symbols = list(text)
    while merge_positions := [
        pos
        for pos in range(len(symbols) - 1)
        if symbols[pos] + symbols[pos + 1] in vocab
    ]:
        pos = max(
            merge_positions,
            key=lambda pos: vocab[symbols[pos] + symbols[pos + 1]].score,
        )
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    actual_ids = chain(*StreamingViterbi(vocab, by_merges=True).search(text))
    assert list(actual_ids) == [vocab[symbol].id for symbol in symbols]


@pytest.mark.parametrize("by_merges", [False, True])
def test_search_emits_ids_incrementally(by_merges):
    vocab, text = generate_vocab_and_text(0)
    assert max(map(len, StreamingViterbi(vocab, by_merges).search(text * 100))) < 64


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    | st.text("the rain\n", max_size=300)
)
def test_codec_matches_sentencepiece_and_round_trips(processor, codec, text):
    ids = codec.encode([text])
    assert (ids.to_pylist(), codec.decode(ids).to_pylist()) == (
        [processor.encode(text)],
        [text],
    )


def test_word_cache_eviction_does_not_change_ids(processor, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED_WORDS", 10)
    text = generate_prose(1, 500)
    assert PieceCodec(processor.serialized_model_proto()).encode(
        [text]
    ).to_pylist() == [processor.encode(text)]


def test_table_encoding_matches_sentencepiece(spark, any_corpus, processor):
    texts = read_rows(any_corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, ids := processor.encode(text or ""), len(ids), True)
        for doc_id, text in texts
    ]
    actual = map(tuple, queries.sentence_piece_ids(spark, any_corpus).collect())
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_decoding_restores_the_table(spark, model_file):
    docs = with_conflicting_columns(create_documents_df(spark, edge_case_texts()))
    decoded = decode_documents(encode_documents(docs, model_file), model_file)
    assert collect_row_counts(
        decoded.select(*(f"`{name}`" for name in docs.columns))
    ) == collect_row_counts(docs.fillna("", ["text"]))


def test_decoding_handles_null_special_and_invalid_ids(spark, model_file, processor):
    id_lists = [
        None,
        [],
        [1, *processor.encode("Hi"), 2],
        [None, -5, 10**6],
        [processor.piece_to_id("<0xFF>")],
    ]
    decoded = decode_documents(
        create_small_table(spark, zip(id_lists), "ids ARRAY<INT>"), model_file
    )
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        "Hi",
        processor.decode([0, 0, 0])[1:],
        "�",
    ]
