"""Substring deduplication: remove passages that also occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo a period. Whenever two documents
share a window of words, some offset smaller than one period therefore falls on a cover position in both. It is thus
enough to hash *anchors*, the phrases of ``window - period + 1`` words at cover positions (6 of every 31 by default).

1. Match anchors across the corpus.
2. Expand each shared anchor in both directions to all windows that contain it. Match only those windows, by
   128-bit digest, and mark each one that also occurs in a document with a smaller ``doc_id``.
3. Remove the words covered by marked windows.

Matching never generates document pairs. Each task first resolves what it can locally and shuffles one occurrence of
each phrase, so even a passage shared by a third of the corpus causes no bucket skew. The texts are shuffled once.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from gistmill.llm.phrase_matching import ROW_KEY, PhraseHashes, mark_repeated_phrases
from gistmill.llm.rows import (
    split_batches_by_size,
    unwrap_columns,
    iter_utf8_bytes,
    wrap_columns,
)
from gistmill.llm.words import Words, find_true_runs, find_word_offsets
from gistmill.session import shuffle_partitions

WINDOW_WORDS = 50

# Phrases are matched for this many bytes of text at a time, which bounds task memory regardless of corpus size.
_TEXT_BYTES_PER_BUCKET = 8 << 20

_ADDED_COLUMNS_SCHEMA = "n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences give every residue modulo the period."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (first - second) % self.period
            for first in self.residues
            for second in self.residues
        }
        if len(differences) != self.period or not set(self.residues) <= differences:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def positions(self, end: int) -> np.ndarray:
        """Return the cover positions below ``end``."""
        positions = (np.arange(0, end, self.period)[:, None] + self.residues).ravel()
        return positions[positions < end]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, not the deduplicated text. Every row is returned with its other
    columns, plus ``n_words``, ``n_removed`` and ``removed_spans`` (end-exclusive word positions). Whitespace in the
    remaining text is preserved, and a text with nothing to remove, including a null, is unchanged. Duplicates within
    a document or across rows with the same id are kept. Rows with a null id are excluded from matching.
    """
    if window < cover.period:
        raise ValueError(
            f"a window of {window} words is shorter than the cover's period of {cover.period}"
        )
    finder = _DuplicateSpanFinder(window, cover)
    num_partitions = shuffle_partitions(docs.sparkSession)
    doc_id = F.col("doc_id").cast("bigint")
    stats_by_id = docs.groupBy(doc_id).agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    max_rows_per_id, text_bytes = stats_by_id.agg(F.max("rows"), F.sum("bytes")).first()
    num_buckets = num_partitions * math.ceil(
        (text_bytes or 1) / (num_partitions * _TEXT_BYTES_PER_BUCKET)
    )
    # With unique ids, the version can be nearly constant, which adds almost no shuffle data. A literal would be
    # optimized out of the join keys, which would then no longer match the partitioning.
    version = F.isnull("text").cast("int") if max_rows_per_id == 1 else F.hash("text")

    # All three steps read every row and column of this DataFrame so that Spark reuses a single shuffle exchange.
    keyed_docs = wrap_columns(docs, "text", id=doc_id, version=version).repartition(
        num_partitions, *ROW_KEY
    )

    def with_marks(source: DataFrame, find: Callable, include_first: bool) -> DataFrame:
        marks = mark_repeated_phrases(
            source, partial(_iter_phrases, find=find), num_buckets, include_first
        )
        return keyed_docs.join(marks.hint("merge"), ROW_KEY, "left")

    anchored = with_marks(
        keyed_docs.withColumn("marks", F.array().cast("array<int>")),
        finder.anchors,
        include_first=True,
    )
    marked = with_marks(anchored, finder.windows_around, include_first=False)
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    schema = StructType(
        [keyed_docs.schema["text"], keyed_docs.schema["carried"], *added_schema]
    )
    return unwrap_columns(
        marked.mapInArrow(finder.cut_batches, schema), docs, *added_schema.names
    )


def _iter_marks(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    return (
        marks.values.to_numpy() if marks.is_valid else None for marks in batch["marks"]
    )


def _iter_phrases(batch: pa.RecordBatch, find: Callable) -> Iterator[PhraseHashes]:
    keys = (batch[name].to_pylist() for name in ROW_KEY)
    for doc_id, version, text, marks in zip(
        *keys, iter_utf8_bytes(batch["text"]), _iter_marks(batch)
    ):
        if doc_id is not None and marks is not None:
            yield PhraseHashes(doc_id, version, *find(Words(text), marks))


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """Per-document logic for the three steps: hash anchors, hash candidate windows and remove duplicate spans."""

    window: int
    cover: DifferenceCover

    @property
    def anchor_words(self) -> int:
        return self.window - self.cover.period + 1

    def anchors(
        self, words: Words, _marks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._anchor_starts(words)
        return starts, words.hashes(starts, self.anchor_words)

    def windows_around(
        self, words: Words, marks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        anchors = _expand_marks_to_duplicates(
            words, marks, self._anchor_starts(words), self.anchor_words
        )
        has_anchor = _coverage_mask(
            anchors - self.cover.period + 1,
            self.cover.period,
            len(words) - self.window + 1,
        )
        starts = np.flatnonzero(has_anchor)
        return starts, np.fromiter(
            map(xxh3_128_digest, words.phrases(starts, self.window)), "S16", len(starts)
        )

    def cut_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            texts, word_counts, spans = zip(
                *map(self._cut, iter_utf8_bytes(batch["text"]), _iter_marks(batch))
            )
            null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
            deduplicated = pa.array(texts, pa.large_binary(), mask=null_mask).view(
                pa.large_string()
            )
            yield pa.record_batch(
                {
                    "text": deduplicated.cast(batch["text"].type),
                    "carried": batch["carried"],
                    "n_words": pa.array(word_counts, pa.int64()),
                    "n_removed": pa.array(
                        [sum(end - start for start, end in row) for row in spans],
                        pa.int64(),
                    ),
                    "removed_spans": pa.array(spans, _SPANS_TYPE),
                }
            )

    def _anchor_starts(self, words: Words) -> np.ndarray:
        return self.cover.positions(
            len(words) - self.anchor_words + 1 if len(words) >= self.window else 0
        )

    def _cut(
        self, text: bytes, marks: np.ndarray | None
    ) -> tuple[bytes, int, list[tuple[int, int]]]:
        words = Words(text)
        if marks is None:
            return text, len(words), []
        starts = _expand_marks_to_duplicates(
            words, marks, np.arange(len(words) - self.window + 1), self.window
        )
        spans = list(
            map(
                tuple,
                find_true_runs(
                    _coverage_mask(starts, self.window, len(words))
                ).tolist(),
            )
        )
        offsets = np.append(find_word_offsets(text)[:, 0], len(text))
        bounds = [0, *offsets[list(chain.from_iterable(spans))], len(text)]
        deduplicated = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            deduplicated.rstrip() if spans[-1][1] == len(words) else deduplicated,
            len(words),
            spans,
        )


def _expand_marks_to_duplicates(
    words: Words, marks: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return all ``starts`` whose phrase equals a marked one, since matching marks each phrase only once per text."""
    if len(marks) == len(starts):
        return starts
    return starts[
        np.isin(words.hashes(starts, length), words.hashes(marks, length), kind="sort")
    ]


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a boolean mask of ``size`` positions that is true within any ``[start, start + length)`` interval."""
    opened, closed = (
        np.bincount(bounds.clip(0, size), minlength=size + 1)
        for bounds in (starts, starts + length)
    )
    return np.cumsum(opened - closed)[:size] > 0
