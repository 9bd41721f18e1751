"""Encode documents to SentencePiece ids with a streaming Viterbi search, and decode ids back to text.

The ``sentencepiece`` package is only used to read the model file and apply its normalization rules. Rows are processed
independently, so neither encoding nor decoding needs a shuffle.
"""

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from gistmill.llm.memo import BoundedCache
from gistmill.llm.rows import (
    split_batches_by_size,
    iter_strings,
    unwrap_columns,
    wrap_columns,
)
from gistmill.llm.sharing import broadcast_by_value
from gistmill.llm.viterbi import Piece, StreamingViterbi
from gistmill.sources import filesystem

# SentencePiece's space marker. The codec uses a plain space internally, keeping most strings at one byte per character.
_SPACE_SYMBOL = "▁"
_WORD = re.compile(" *[^ ]+| +")

_REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 32


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and add ``round_trip``: whether they decode to exactly the same text.

    A null or empty text has no ids. Out-of-vocabulary characters become byte pieces, or the unknown piece if the model
    has no byte fallback. A literal U+2581 is SentencePiece's space marker, so it decodes to a space.
    All rows and other columns are preserved.
    """
    codec = broadcast_by_value(
        docs.sparkSession, PieceCodec(filesystem.read_bytes(model_file))
    )
    wrapped = wrap_columns(docs, "text")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids = codec.value.encode(iter_strings(batch["text"]))
            round_trip = pc.equal(codec.value.decode(ids), batch["text"].fill_null(""))
            yield pa.record_batch(
                {"carried": batch["carried"], "ids": ids, "round_trip": round_trip}
            )

    added_schema = StructType.fromDDL("ids ARRAY<INT>, round_trip BOOLEAN")
    encoded = wrapped.mapInArrow(
        encode, StructType([wrapped.schema["carried"], *added_schema])
    )
    return unwrap_columns(
        encoded.withColumn("text", F.lit(None)), docs, *added_schema.names
    ).drop("text")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``. All rows and other columns are preserved.

    A null or empty list decodes to an empty string. Control pieces produce no text, null and out-of-vocabulary ids
    are treated as the unknown piece, and byte pieces that form invalid UTF-8 become U+FFFD.
    """
    codec = broadcast_by_value(
        encoded.sparkSession, PieceCodec(filesystem.read_bytes(model_file))
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return encoded.withColumn("text", decode("ids")).drop("ids")


class PieceCodec:
    """Encoder and decoder for a serialized unigram or BPE model."""

    def __init__(self, model: bytes) -> None:
        self._serialized = model

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text to token ids, running the search only once per distinct word."""
        normalized = pa.array(
            [self._normalized(text) for text in texts], pa.large_string()
        )
        words, first_word_indices = self._split(normalized)
        words = words.dictionary_encode()
        encoded_words = list(
            map(self._packed_ids, words.dictionary.to_numpy(zero_copy_only=False))
        )
        offsets, packed = _get_arrow_buffers(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return pa.ListArray.from_arrays(
            offsets[first_word_indices] // 4, packed.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._model.unk_id(),
        )
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(valid_ids)),
            pa.scalar(b""),
        )
        dummy_prefix = " " if self._normalized("a").startswith(" ") else ""
        return pa.array(
            [text.removeprefix(dummy_prefix) for text in iter_strings(decoded)],
            pa.string(),
        )

    def _normalized(self, text: str) -> str:
        return self._model.normalize(text).replace(_SPACE_SYMBOL, " ")

    def _split(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts at boundaries no piece can span; return the segments and each text's first segment index."""
        text_starts, data = _get_arrow_buffers(texts)
        is_space = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1] & self._pieces_stay_within_words
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        segments = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return segments, np.searchsorted(starts, text_starts)

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _pieces(self) -> dict[str, Piece]:
        model = self._model
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        )
        pieces = (
            Piece(piece_id, model.get_score(piece_id)) for piece_id in regular_ids
        )
        return {
            model.id_to_piece(piece.id).replace(_SPACE_SYMBOL, " "): piece
            for piece in pieces
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        return list(
            filter(
                self._model.is_byte,
                self._model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]),
            )
        )

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        bytes_by_id = {piece.id: text.encode() for text, piece in self._pieces.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        bytes_by_id[self._model.unk_id()] = " ⁇ ".encode()
        return pa.array(
            [
                bytes_by_id.get(piece_id, b"")
                for piece_id in range(self._model.vocab_size())
            ]
        )

    @cached_property
    def _viterbi(self) -> StreamingViterbi:
        # BPE scores are negated merge ranks, whereas unigram scores are log probabilities.
        is_bpe = all(piece.score.is_integer() for piece in self._pieces.values())
        return StreamingViterbi(self._pieces, is_bpe)

    @cached_property
    def _unknown_runs(self) -> re.Pattern:
        return re.compile(
            f"([^{re.escape(''.join(text for text in self._pieces if len(text) == 1))}]+)"
        )

    @cached_property
    def _pieces_stay_within_words(self) -> bool:
        return all(map(_WORD.fullmatch, self._pieces))

    @cached_property
    def _packed_ids(self) -> Callable[[str], bytes]:
        return BoundedCache(
            self._search,
            _REMEMBERED_WORDS,
            lambda word: len(word) <= _MAX_CACHED_WORD_LENGTH,
        ).__getitem__

    def _search(self, word: str) -> bytes:
        ids = array("i")
        for index, run in enumerate(self._unknown_runs.split(word)):
            if index % 2:
                ids.extend(
                    map(self._byte_ids.__getitem__, run.encode())
                    if self._byte_ids
                    else [self._model.unk_id()]
                )
            else:
                for committed_ids in self._viterbi.search(run):
                    ids.fromlist(committed_ids)
        return ids.tobytes()


def _get_arrow_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a newly built (unsliced) large string or large binary array."""
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64, len(values) + 1)
    return starts, np.frombuffer(data, np.uint8, starts[-1])
