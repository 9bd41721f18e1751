"""Partition a sparse matrix into a grid of tiles to reduce the vectors shuffled during multiplication.

A row or column vector is replicated to every tile that contains one of its entries. Tiles are therefore as large as
task memory allows, and the grid shape minimizes replication: many short rows, such as pages, are left unsplit.
Replication then grows at most linearly with the entries, whereas a square grid's replication factor keeps rising.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gistmill.functions.strings import nested_lit
from gistmill.session import shuffle_partitions
from gistmill.sources.scratch import Stored, store

# Per-task memory budget: 64 MB of entries, plus 64 MB for their row and column vectors.
ENTRIES_PER_TILE = 4_000_000
NUMBERS_PER_TILE = 8_000_000

_PACK_BATCH_SIZE = 500_000
_ENTRIES_PER_BATCH = 250_000


@dataclass(frozen=True)
class AxisStats:
    """Row or column length statistics: ``(key count, mean entries)`` per log2 length bucket, and the maximum length."""

    classes: Sequence[tuple[int, float]]
    longest: int

    @classmethod
    def of(cls, entries: DataFrame, key: str) -> Self:
        by_length = entries.groupBy(key).count().groupBy(F.floor(F.log2("count")))
        stats = by_length.agg(
            F.count("*").alias("keys"),
            F.avg("count").alias("mean"),
            F.max("count").alias("most"),
        )
        buckets = stats.collect()
        return cls(
            [(row.keys, row.mean) for row in buckets],
            max((row.most for row in buckets), default=0),
        )

    def copies(self, num_blocks: int) -> float:
        """Return the expected number of vector copies when the other axis is hashed into ``num_blocks`` blocks."""
        return sum(
            num_keys * num_blocks * (1 - (1 - 1 / num_blocks) ** length)
            for num_keys, length in self.classes
        )


def grid_shape(
    rows: AxisStats, columns: AxisStats, num_entries: int, width: int, cores: int
) -> tuple[int, int]:
    """Return the ``(row blocks, column blocks)`` that minimize vector replication while tiles fit in task memory."""

    def estimate_copies(shape: tuple[int, int]) -> float:
        return rows.copies(shape[1]) + columns.copies(shape[0])

    def fits_in_memory(shape: tuple[int, int]) -> bool:
        num_vectors = (
            estimate_copies(shape) / math.prod(shape)
            + rows.longest / shape[1]
            + columns.longest / shape[0]
        )
        return num_vectors * width <= NUMBERS_PER_TILE

    num_tiles = max(math.ceil(num_entries / ENTRIES_PER_TILE), cores)
    while True:
        tall_shapes = [
            (math.ceil(num_tiles / blocks), blocks)
            for blocks in range(1, math.isqrt(num_tiles) + 1)
        ]
        if valid_shapes := list(
            filter(fits_in_memory, tall_shapes + [shape[::-1] for shape in tall_shapes])
        ):
            return min(valid_shapes, key=estimate_copies)
        num_tiles += math.ceil(num_tiles / 4)


def store_tiles(entries: DataFrame, width: int) -> Stored:
    """Store ``(row, column, weight)`` entries as ``(tile, piece)`` rows, bucketed by tile.

    Tiles are sized for vectors of length ``width``. Entries are serialized into binary chunks before the shuffle,
    because individual rows take more than twice the space. The ``whole`` metric records, for ``row`` and ``column``,
    whether the grid keeps each key of that axis in a single tile.
    """
    spark = entries.sparkSession
    stored = store(entries.select("row", "column", "weight"), "entries")
    rows = AxisStats.of(stored.frame, "row")
    columns = AxisStats.of(stored.frame, "column")
    row_blocks, column_blocks = grid_shape(
        rows, columns, stored.rows, width, spark.sparkContext.defaultParallelism
    )
    cell = F.pmod(F.xxhash64("row"), row_blocks) * column_blocks + F.pmod(
        F.xxhash64("column"), column_blocks
    )
    tile_id = nested_lit(
        _balanced_tile_ids(spark, row_blocks * column_blocks), "ARRAY<BIGINT>"
    )[cell]
    packed = stored.frame.withColumn("tile", tile_id).mapInArrow(
        _pack_entries, "tile BIGINT, piece BINARY"
    )
    tiled = store(packed, "tiles", bucket_by=["tile"])
    stored.release()
    return replace(
        tiled, metrics={"whole": {"row": column_blocks == 1, "column": row_blocks == 1}}
    )


def unpack_tile(tile: pa.Table) -> list[pa.RecordBatch]:
    """Deserialize a tile's entries. All batches share one dictionary for ``row`` and another for ``column``."""
    chunks = (
        pa.ipc.open_stream(chunk.as_buffer()).read_all() for chunk in tile["piece"]
    )
    return pa.concat_tables(chunks).combine_chunks().to_batches(_ENTRIES_PER_BATCH)


def _balanced_tile_ids(spark: SparkSession, count: int) -> list[int]:
    """Return tile ids that hash evenly across buckets. Consecutive ids would skew the number of tiles per task."""
    bucket = F.pmod(F.hash("id"), shuffle_partitions(spark))
    candidates = spark.range(16 * count).withColumn(
        "turn", F.rank().over(Window.partitionBy(bucket).orderBy("id"))
    )
    return [row.id for row in candidates.orderBy("turn", "id").take(count)]


def _pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches, _PACK_BATCH_SIZE):
        sorted_batch = batch.sort_by("tile")
        tile_ids, starts, sizes = np.unique(
            sorted_batch["tile"].to_numpy(), return_index=True, return_counts=True
        )
        chunks = [
            _serialize_entries(sorted_batch.slice(start, size))
            for start, size in zip(starts, sizes)
        ]
        yield pa.record_batch({"tile": tile_ids, "piece": chunks})


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= size:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _serialize_entries(entries: pa.RecordBatch) -> bytes:
    keys = {axis: entries[axis].dictionary_encode() for axis in ("row", "column")}
    encoded = pa.record_batch({**keys, "weight": entries["weight"]})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, encoded.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(encoded)
    return sink.getvalue().to_pybytes()
