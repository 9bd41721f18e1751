"""Exact deduplication by Grace hashing.

Records are partitioned by content hash, and each bucket streams through a bounded open-addressing hash table that
compares full contents. Records that do not fit are spilled to the shared directory and repartitioned with a new hash
seed, until every bucket fits. The bucket count scales with the measured input size, so spills are rare at any corpus
size. Map-side pre-aggregation before the first shuffle limits skew: however often a text is duplicated, its bucket
receives only one record per map-side hash table.

Texts are compared after collapsing each run of whitespace to one space. Null text is treated as empty.
A null ``doc_id`` sorts last.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gistmill.llm.rows import (
    split_batches_by_size,
    split_batch_by_key,
    unwrap_columns,
    iter_utf8_bytes,
    wrap_columns,
)
from gistmill.llm.words import collapse_whitespace, collapse_whitespace_bytes
from gistmill.operators.joins import lookup_join
from gistmill.session import shuffle_partitions
from gistmill.sources.scratch import store

TABLE_BYTES = 32 << 20

# Hash table memory overhead per group, excluding its content.
_GROUP_BYTES = 256

# Each task processes several buckets sequentially, so small hash tables do not create millions of tiny tasks.
_BUCKETS_PER_TASK = 16


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ``doc_id`` with all its columns unchanged.

    If several rows tie on that id, only one is kept. ``table_bytes`` limits the content a task holds in memory.
    """
    return unwrap_columns(
        _deduplicate_by_content(docs, F.col("text"), table_bytes), docs
    )


def exact_duplicate_groups(
    docs: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    ``keep_id`` is the smallest id among the ``group_size`` rows with the same text, and the digest of the
    whitespace-normalized text identifies the group. ``kept`` is true for every row with that id, even if it repeats.
    """
    digest = F.sha2(collapse_whitespace(F.col("text")), 256)
    groups = _deduplicate_by_content(
        docs.select("doc_id", "text"), digest, table_bytes
    ).select(
        F.col("text").alias("text_sha256"),
        F.col("doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    members = store(docs.select("doc_id", digest.alias("text_sha256")), "members").frame
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return lookup_join(members, groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def _deduplicate_by_content(
    docs: DataFrame, output_text: Column, table_bytes: int
) -> DataFrame:
    """Return each group's lowest-id record, with the group size in ``copies`` and ``output_text`` as its text."""
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    records = wrap_columns(
        docs,
        "doc_id",
        "text",
        copies=one,
        content_hash=zero,
        bucket=F.lit(0),
        spilled=F.lit(False),
    )
    record_bytes = F.coalesce(F.octet_length("text"), zero) + _GROUP_BYTES
    text = F.when(F.col("spilled"), F.col("text")).otherwise(output_text)
    pending = records.mapInArrow(
        partial(_preaggregate_duplicates, table_bytes=table_bytes), records.schema
    )
    pending_bytes = records.agg(F.sum(record_bytes)).first()[0] or 1
    levels = []
    while pending_bytes:
        bucketed = _in_buckets(
            pending, math.ceil(2 * pending_bytes / table_bytes), seed=len(levels)
        )
        probed = bucketed.mapInArrow(
            partial(_deduplicate_buckets, table_bytes=table_bytes), bucketed.schema
        )
        spilled_bytes = F.sum(F.when(F.col("spilled"), record_bytes))
        level = store(
            probed.withColumn("text", text), "grace-level", spilled_bytes=spilled_bytes
        )
        levels.append(level.frame.filter(~F.col("spilled")))
        pending = level.frame.filter("spilled")
        pending_bytes = level.metrics["spilled_bytes"]
    return reduce(DataFrame.unionByName, levels)


def _in_buckets(records: DataFrame, least_buckets: int, seed: int) -> DataFrame:
    """Hash-partition records with an equal number of buckets per task, keeping each ``bucket`` contiguous."""
    num_tasks = max(
        shuffle_partitions(records.sparkSession),
        math.ceil(least_buckets / _BUCKETS_PER_TASK),
    )
    num_buckets = num_tasks * math.ceil(least_buckets / num_tasks)
    bucket = F.pmod(F.xxhash64("content_hash", F.lit(seed)), F.lit(num_buckets)).cast(
        "int"
    )
    partitioned = records.withColumn("bucket", bucket).repartitionById(
        num_tasks, "bucket"
    )
    return (
        partitioned.sortWithinPartitions("bucket")
        if num_buckets > num_tasks
        else partitioned
    )


def _preaggregate_duplicates(
    batches: Iterable[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    table = ContentHashTable(table_bytes)
    for batch in split_batches_by_size(batches):
        yield table.absorb(batch)
        if table.is_full:
            yield from table.first_records()
            table = ContentHashTable(table_bytes)
    yield from table.first_records()


def _deduplicate_buckets(
    batches: Iterable[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each bucket. A full table rejects new content, so a group is fully aggregated or fully spilled."""
    parts = (
        part
        for batch in split_batches_by_size(batches)
        for part in split_batch_by_key(batch, batch["bucket"].to_numpy())
    )
    for _, bucket in groupby(parts, lambda part: part["bucket"][0].as_py()):
        table = ContentHashTable(table_bytes)
        yield from map(table.absorb, bucket)
        yield from table.first_records()


@dataclass(slots=True)
class _DuplicateGroup:
    content: bytes
    copies: int = 0
    rank: tuple = (math.inf, math.inf)
    record: int = -1


class ContentHashTable:
    """An open-addressing hash table with linear probing. Compares full contents, so hash collisions are safe."""

    def __init__(self, table_bytes: int) -> None:
        self._room = table_bytes
        self._slots: list[_DuplicateGroup | None] = [None] * (
            2 * (table_bytes // _GROUP_BYTES) + 3
        )
        self._groups: list[_DuplicateGroup] = []
        self._records: list[pa.RecordBatch] = []
        self._record_count = 0

    @property
    def is_full(self) -> bool:
        """Whether the table rejects new content. The first entry is always accepted, regardless of size."""
        return self._room < 0

    def absorb(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Aggregate records into their duplicate groups and return those that do not fit, marked ``spilled``."""
        hashes, candidate_indexes, spilled = [], [], []
        records = zip(
            iter_utf8_bytes(batch["text"]),
            batch["doc_id"].to_pylist(),
            batch["copies"].to_pylist(),
        )
        for index, (text, doc_id, copies) in enumerate(records):
            content = collapse_whitespace_bytes(text)
            hashes.append(xxh3_64_intdigest(content) >> 1)
            group = self._group_of(content, hashes[-1])
            spilled.append(group is None)
            if group is not None:
                group.copies += copies
                rank = (math.inf if doc_id is None else doc_id, xxh3_64_intdigest(text))
                if rank < group.rank:
                    group.rank, group.record = rank, self._record_count + len(
                        candidate_indexes
                    )
                    candidate_indexes.append(index)
        annotated = _replace_columns(batch, content_hash=hashes, spilled=spilled)
        if candidate_indexes:
            self._hold(annotated.take(candidate_indexes))
        return annotated.filter(annotated["spilled"])

    def first_records(self) -> Iterator[pa.RecordBatch]:
        """Yield batches with each group's lowest-id record, with the group size in ``copies``."""
        if self._groups:
            self._drop_outranked()
            yield from split_batches_by_size(
                [
                    _replace_columns(
                        self._records[0],
                        copies=[group.copies for group in self._groups],
                    )
                ]
            )

    def _group_of(self, content: bytes, content_hash: int) -> _DuplicateGroup | None:
        slot = content_hash % len(self._slots)
        while (group := self._slots[slot]) is not None and group.content != content:
            slot = (slot + 1) % len(self._slots)
        if group is None and not self.is_full:
            group = self._slots[slot] = _DuplicateGroup(content)
            self._groups.append(group)
            self._room -= len(content) + _GROUP_BYTES
        return group

    def _hold(self, records: pa.RecordBatch) -> None:
        self._records.append(records)
        self._record_count += records.num_rows
        if self._record_count > 2 * len(self._groups):
            self._drop_outranked()

    def _drop_outranked(self) -> None:
        self._records = [pa.concat_batches(self._records)]
        self._records = [
            self._records[0].take([group.record for group in self._groups])
        ]
        self._record_count = len(self._groups)
        for index, group in enumerate(self._groups):
            group.record = index


def _replace_columns(batch: pa.RecordBatch, **values: list) -> pa.RecordBatch:
    return pa.record_batch(
        [values.get(name, batch[name]) for name in batch.schema.names],
        schema=batch.schema,
    )
