"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gistmill.llm.rows import split_batches_by_size, iter_strings
from gistmill.llm.sharing import broadcast_by_value
from gistmill.sources import filesystem

# The byte-level BPE pre-tokenization pattern, and the bytes that tokenizer files store without remapping.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken's regex engine overflows its stack on runs of a few hundred thousand characters.
_LONG_RUN_CHARS = 10_000
_LONG_RUN = re.compile(rf"\s{{{_LONG_RUN_CHARS}}}|\S{{{_LONG_RUN_CHARS}}}")

# The split pattern never matches across the end of a word, so long texts can safely be chunked there for encoding.
_CHUNK_CHARS = 100_000
_WORD_END = re.compile(r"(?<=\S) ")

_PIECE_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize into ``(doc_id, piece, start, length, ids)`` rows, where ``ids`` holds little-endian uint32 token ids.

    ``eos_id`` is appended to every document, so a null or empty text yields one token. Special token strings in the
    text are encoded as ordinary text. Only documents longer than ``max_tokens`` are split, and only the first piece
    may be shorter than that. Each row is processed independently, even if its id is null or duplicated.
    """
    encoder = broadcast_by_value(
        docs.sparkSession, TextEncoder(filesystem.read_text(tokenizer_file))
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            row_indices, pieces = [], []
            for row_index, text in enumerate(iter_strings(batch["text"])):
                ids = np.append(encoder.value.encode(text), eos_id).astype("<u4")
                ends = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
                for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                    row_indices.append(row_index)
                    pieces.append(
                        (piece_index, start, end - start, ids[start:end].tobytes())
                    )
            piece_batch = pa.RecordBatch.from_struct_array(
                pa.array(pieces, _PIECE_TYPE)
            )
            yield piece_batch.add_column(0, "doc_id", batch["doc_id"].take(row_indices))

    piece_schema = StructType.fromDDL(
        "piece INT, start BIGINT, length BIGINT, ids BINARY"
    )
    return docs.select("doc_id", "text").mapInArrow(
        tokenize_batches, StructType([docs.schema["doc_id"], *piece_schema])
    )


class TextEncoder:
    """An encoder that produces the same token ids as the ``tokenizers`` library for a given tokenizer file.

    For plain byte-level BPE it uses ``tiktoken``, which computes the same ids about six times as fast.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids, without special tokens."""
        return np.concatenate(
            [
                self._encode_chunk(chunk)
                for chunk in (_iter_chunks(text) if self._by_ranks else [text])
            ]
        )

    def _encode_chunk(self, text: str) -> np.ndarray:
        has_long_run = any(
            _LONG_RUN.match(text, start)
            for start in range(0, len(text), _LONG_RUN_CHARS)
        )
        if self._by_ranks and not has_long_run:
            return np.array(self._by_ranks.encode_ordinary(text), np.uint32)
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding | None:
        definition = json.loads(self._definition)
        if not _is_plain_byte_level_bpe(definition):
            return None
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        to_latin = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        special = {token["content"] for token in definition["added_tokens"]}
        vocab = definition["model"]["vocab"].items()
        ranks = {
            token.translate(to_latin).encode("latin-1"): rank
            for token, rank in vocab
            if token not in special
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while boundary := _WORD_END.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether token ids follow merge rank order and the standard byte-level split is the only preprocessing."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or definition["normalizer"]
    ):
        return False
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        any(options)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    ordinary_tokens = model["vocab"].keys() - {
        token["content"] for token in definition["added_tokens"]
    }
    only_special_added = all(token["special"] for token in definition["added_tokens"])
    return (
        only_special_added
        and merge_ids == sorted(set(merge_ids))
        and len(ordinary_tokens) == 256 + len(merge_ids)
    )
