"""Find hashed phrases shared by multiple documents without generating document pairs.

Occurrences are shuffled in packed blocks, one per hash bucket. They are matched twice: map-side, among the documents
that a task buffers together, and then within their bucket. Only the occurrence with the smallest id goes on to the
second stage, because the others are already known duplicates. Marked positions are also shuffled in blocks, and are
unpacked into rows only once all of a document's marks are colocated.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from gistmill.session import shuffle_partitions

# ``version`` distinguishes rows that share an id.
ROW_KEY = ["id", "version"]

_OCCURRENCES_AT_A_TIME = 500_000

_OCCURRENCE_DTYPE = [("id", "<i8"), ("version", "<i4"), ("position", "<i4")]
_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "hashes": pa.binary(), "places": pa.binary()}
)


class PhraseHashes(NamedTuple):
    """The starting word positions and fixed-width hashes of the phrases in one row."""

    id: int
    version: int
    positions: np.ndarray
    hashes: np.ndarray


def mark_repeated_phrases(
    rows: DataFrame,
    find: Callable[[pa.RecordBatch], Iterable[PhraseHashes]],
    buckets: int,
    first_too: bool,
) -> DataFrame:
    """Return ``(id, version, marks)`` for each row that shares a phrase with a row that has a smaller id.

    ``find`` extracts the phrases to compare, and ``marks`` lists the first position of each shared phrase. If
    ``first_too`` is set, phrases shared with a larger id are marked as well.
    """
    # Sort so that a retried task produces exactly the same local matches and shuffle output.
    sorted_df = rows.sortWithinPartitions(*ROW_KEY)
    pack_fn = partial(_pack_blocks, find=find, buckets=buckets, first_too=first_too)
    blocks_df = sorted_df.mapInArrow(
        pack_fn, "bucket INT, hashes BINARY, places BINARY"
    )
    marked_df = _group_by_bucket(blocks_df).applyInArrow(
        lambda bucket: _match_bucket(bucket, buckets, first_too), blocks_df.schema
    )
    return _group_by_bucket(marked_df).applyInArrow(
        _group_marks_by_row, "id BIGINT, version INT, marks ARRAY<INT>"
    )


def _group_by_bucket(blocks_df: DataFrame) -> GroupedData:
    return blocks_df.repartitionById(
        shuffle_partitions(blocks_df.sparkSession), "bucket"
    ).groupBy("bucket")


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], find: Callable, buckets: int, first_too: bool
) -> Iterator[pa.RecordBatch]:
    buffer, num_occurrences = [], 0
    for phrases in chain.from_iterable(map(find, batches)):
        if len(phrases.positions) and not (buffer and buffer[-1][:2] == phrases[:2]):
            buffer.append(phrases)
            num_occurrences += len(phrases.positions)
        if num_occurrences >= _OCCURRENCES_AT_A_TIME:
            yield from _match_locally(buffer, buckets, first_too)
            buffer, num_occurrences = [], 0
    if buffer:
        yield from _match_locally(buffer, buckets, first_too)


def _match_locally(
    row_phrases: list[PhraseHashes], buckets: int, first_too: bool
) -> Iterator[pa.RecordBatch]:
    """Match phrases map-side, yielding blocks of unresolved occurrences, then blocks of marked ones without hashes."""
    ids, versions, positions, hashes = zip(*row_phrases)
    row_idx = np.repeat(np.arange(len(row_phrases)), list(map(len, positions)))
    occurrences = np.empty(len(row_idx), _OCCURRENCE_DTYPE)
    occurrences["id"], occurrences["version"] = (
        np.array(ids)[row_idx],
        np.array(versions)[row_idx],
    )
    occurrences["position"], hashes = np.concatenate(positions), np.concatenate(hashes)
    phrase_codes = _factorize_hashes(hashes.tobytes(), len(hashes))
    is_first_in_row = ~pd.Index(row_idx * len(row_idx) + phrase_codes).duplicated()
    occurrences = occurrences[is_first_in_row]
    hashes = hashes[is_first_in_row]
    is_duplicate, is_marked = _flag_duplicate_occurrences(
        phrase_codes[is_first_in_row], occurrences["id"], first_too
    )

    pending_hashes = hashes[~is_duplicate]
    yield _build_blocks(
        pending_hashes.view("<u4")[:: pending_hashes.itemsize // 4] % buckets,
        occurrences[~is_duplicate],
        pending_hashes,
    )
    yield _build_mark_blocks(occurrences[is_marked], buckets)


def _build_mark_blocks(places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Build blocks of marked occurrences without hashes, bucketed by row key."""
    return _build_blocks(
        pd.util.hash_array(places["id"] ^ places["version"]) % buckets, places
    )


def _build_blocks(
    bucket: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None
) -> pa.RecordBatch:
    indices_by_bucket = pd.Series(bucket).groupby(bucket).indices
    packed_hashes = [
        b"" if hashes is None else hashes[indices].tobytes()
        for indices in indices_by_bucket.values()
    ]
    packed_occurrences = [
        places[indices].tobytes() for indices in indices_by_bucket.values()
    ]
    return pa.record_batch(
        [list(indices_by_bucket), packed_hashes, packed_occurrences],
        schema=_BLOCK_SCHEMA,
    )


def _match_bucket(bucket: pa.Table, buckets: int, first_too: bool) -> pa.Table:
    blocks = list(zip(bucket["hashes"].to_pylist(), bucket["places"].to_pylist()))
    marked = np.frombuffer(
        b"".join(occurrences for hashes, occurrences in blocks if not hashes),
        _OCCURRENCE_DTYPE,
    )
    pending = np.frombuffer(
        b"".join(occurrences for hashes, occurrences in blocks if hashes),
        _OCCURRENCE_DTYPE,
    )
    if len(pending):
        phrase_codes = _factorize_hashes(
            b"".join(hashes for hashes, _ in blocks), len(pending)
        )
        marked = np.concatenate(
            [
                marked,
                pending[
                    _flag_duplicate_occurrences(phrase_codes, pending["id"], first_too)[
                        1
                    ]
                ],
            ]
        )
    return pa.Table.from_batches([_build_mark_blocks(marked, buckets)])


def _group_marks_by_row(bucket: pa.Table) -> pa.Table:
    marked = np.frombuffer(b"".join(bucket["places"].to_pylist()), _OCCURRENCE_DTYPE)
    grouped = pa.table({name: marked[name] for name, _ in _OCCURRENCE_DTYPE}).group_by(
        ROW_KEY, use_threads=False
    )
    return grouped.aggregate([("position", "distinct")]).rename_columns(
        {"position_distinct": "marks"}
    )


def _factorize_hashes(hashes: bytes, count: int) -> np.ndarray:
    """Dictionary-encode ``count`` packed hashes so that equal hashes get the same integer code."""
    hash_array = pa.Array.from_buffers(
        pa.binary(len(hashes) // count), count, [None, pa.py_buffer(hashes)]
    )
    return hash_array.dictionary_encode().indices.to_numpy()


def _flag_duplicate_occurrences(
    phrase_codes: np.ndarray, ids: np.ndarray, first_too: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: occurrences whose id exceeds their phrase's minimum id, and occurrences to mark."""
    min_ids = np.full(phrase_codes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, phrase_codes, ids)
    is_duplicate = ids > min_ids[phrase_codes]
    return is_duplicate, (
        np.bincount(phrase_codes, weights=is_duplicate)[phrase_codes] > 0
        if first_too
        else is_duplicate
    )
