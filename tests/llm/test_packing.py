"""Tests for best-fit decreasing bin packing, its lower bounds, and sequence packing of tokenized documents."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gistmill.llm import best_fit, queries
from gistmill.llm.best_fit import best_fit_decreasing, bin_count
from gistmill.llm.packing import assemble_sequences, pack_pieces
from gistmill.llm.packing_bounds import DualFeasibleFunction
from gistmill.llm.token_pieces import TextEncoder, tokenize_into_pieces
from gistmill.sources.tables import create_small_table
from tests.llm.corpora import (
    create_documents_df,
    read_rows,
    collect_row_counts,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TextEncoder:
    return TextEncoder(tokenizer.to_str())


def reference_bin_loads(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def optimal_bin_count(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    candidates = [
        (*loads[:index], load + sizes[0], *loads[index + 1 :])
        for index, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(sizes[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def fewest_bins(sizes: list[int], capacity: int) -> int:
    return DualFeasibleFunction.tightest(
        list(Counter(sizes).items()), capacity
    ).fewest_bins(np.array(sizes))


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 320), max_size=200))
def test_tree_based_best_fit_matches_naive_reference(sizes):
    loads = Counter()
    for run in best_fit_decreasing(Counter(sizes).items(), 300):
        assert run.offset == loads[run.bin]
        loads[run.bin] += run.size * run.items
    assert sorted(loads.values()) == reference_bin_loads(sizes, 300)


def test_tree_stays_balanced_after_sorted_inserts_and_removals():
    tree = None
    for free_space in range(4096):
        tree = best_fit._insert(tree, free_space, free_space)
    assert tree.height == 13
    for free_space in range(4000):
        tree = best_fit._remove(tree, free_space)
    assert tree.height <= 9 and best_fit._find_ceiling(tree, 5).room == 4000


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_lower_bound_is_between_volume_bound_and_optimum(sizes):
    assert (
        -(-sum(sizes) // 30) <= fewest_bins(sizes, 30) <= optimal_bin_count(sizes, 30)
    )


@pytest.mark.parametrize("histogram", [{35: 100}, {70: 10, 31: 20}, {26: 99}])
def test_lower_bound_proves_optimality_when_volume_bound_cannot(histogram):
    lower_bound = fewest_bins(list(Counter(histogram).elements()), 100)
    assert lower_bound == bin_count(best_fit_decreasing(histogram.items(), 100))
    assert (
        lower_bound > sum(size * count for size, count in histogram.items()) / 100 + 1
    )


@settings(deadline=None, database=None)
@given(st.text(st.characters(max_codepoint=0x052F) | st.sampled_from("'st \n 日本𝒳😀")))
def test_fast_encoder_matches_reference_tokenizer(tokenizer, encoder, text):
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_handles_long_whitespace_runs_and_other_tokenizer_types(
    tokenizer, encoder, tokenizer_dir
):
    long_text = "a" + " " * 1_100_000 + "b"
    assert encoder.encode(long_text).tolist() == tokenizer.encode(long_text).ids
    word_bpe = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    assert (
        TextEncoder(word_bpe.to_str()).encode("A b").tolist()
        == word_bpe.encode("A b", add_special_tokens=False).ids
    )


def test_pieces_match_reference_splits_and_sequence_count(spark, any_corpus, tokenizer):
    expected = Counter()
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece, start, end - start, crc32(token_ids[start:end])
            ] += 1
    rows = queries.packed_sequences(spark, any_corpus).collect()
    assert Counter(row[:5] for row in rows) == expected
    assert validate_and_count_sequences(rows, 1024) == len(
        reference_bin_loads([row.length for row in rows], 1024)
    )


def test_exchange_rounds_close_most_of_gap_between_partitioned_and_global_packing(
    spark,
):
    lengths = random.Random(1).choices(range(1, 257), k=3000)
    pieces_df = create_small_table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    partitioned_count, exchanged_count = (
        validate_and_count_sequences(
            pack_pieces(pieces_df, 256, 200, rounds).collect(), 256
        )
        for rounds in (0, 4)
    )
    global_count = len(reference_bin_loads(lengths, 256))
    assert exchanged_count - global_count < (partitioned_count - global_count) / 2


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = with_conflicting_columns(
        create_small_table(
            spark, [(1, 0, 4), (1, 0, 4), (None, None, 8)], PIECES_SCHEMA
        )
    )
    assert collect_row_counts(
        pack_pieces(pieces_df, 8).drop("sequence_id", "offset", "certified")
    ) == collect_row_counts(pieces_df)
    with pytest.raises(ValueError, match="from 1 to 7"):
        pack_pieces(pieces_df, 7)


def test_assemble_sequences_concatenates_pieces(spark, tokenizer, tokenizer_dir):
    docs_df = create_documents_df(
        spark, [(1, "Hello"), (2, "A longer text"), (3, None)]
    )
    pieces_df = tokenize_into_pieces(
        docs_df, str(tokenizer_dir / queries.BYTE_BPE_FILE), 16, 0
    )
    (sequence,) = assemble_sequences(pack_pieces(pieces_df, 16)).collect()
    assert (
        tokenizer.decode(np.frombuffer(sequence.ids, "<u4")) == "A longer text!Hello!!"
    )
    assert (sequence.offsets, sequence.doc_ids) == ([0, 4, 6], [2, 1, 3])
