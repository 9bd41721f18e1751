"""Pack document pieces into training sequences using best-fit decreasing with certified repacking.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A
dual-feasible function gives a lower bound on its sequence count. All partitions use the tightest function for the whole
corpus, so their bounds are additive, and a partition that meets its bound cannot benefit from the others. Partitions
with an optimality gap reshuffle and repack their sequences with slack. A new packing is accepted only if it is no worse
than the previous one. Only lengths are shuffled during packing, not the payload columns.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.llm.best_fit import best_fit_decreasing
from gistmill.llm.packing_bounds import DualFeasibleFunction
from gistmill.llm.rows import unwrap_columns, wrap_columns
from gistmill.sources.scratch import Stored, store

PIECES_PER_PARTITION = 50_000
MAX_EXCHANGES = 4


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_exchanges: int = MAX_EXCHANGES,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``certified`` to ``(doc_id, piece, length)`` rows, keeping other columns.

    Every row is assigned exactly once, including duplicates and rows with a null id. A sequence's pieces are contiguous
    from offset 0 and total at most ``capacity``. A sequence is ``certified`` if it has no slack or its partition met
    its lower bound. Ties in length are broken by a hash of id and piece, so the grouping is deterministic.
    Raises ValueError if a length is null or not between 1 and ``capacity``.
    """
    wrapped_df = wrap_columns(
        pieces_df,
        "length",
        row=F.monotonically_increasing_id(),
        draw=F.xxhash64("doc_id", "piece"),
    )
    length = F.col("length").cast("bigint")
    stored = store(wrapped_df, "pieces", fit=F.count_if(length.between(1, capacity)))
    if stored.metrics["fit"] != stored.rows:
        raise ValueError(f"every piece must be from 1 to {capacity} tokens long")
    histogram = stored.frame.filter(length < capacity).groupBy(length).count().collect()
    bound_fn = DualFeasibleFunction.tightest(histogram, capacity)

    # Start with one sequence per piece. A sequence inherits the row id and hash (``draw``) of its first piece.
    initial_df = stored.frame.select(
        "row",
        "draw",
        length.alias("length"),
        F.col("row").alias("sequence_id"),
        F.col("draw").alias("sequence_draw"),
        F.lit(0).cast("bigint").alias("offset"),
        (length == capacity).alias("certified"),
    )
    certified_dfs, current_df = [], initial_df
    num_pending_pieces = num_pending_sequences = sum(count for _, count in histogram)
    for iteration in range(max_exchanges + 1):
        if not num_pending_pieces:
            break
        num_partitions = math.ceil(num_pending_pieces / pieces_per_partition)
        packed = _repack(
            current_df.filter(~F.col("certified")), bound_fn, num_partitions, iteration
        )
        certified_dfs.append(current_df.filter("certified"))
        current_df = packed.frame
        if num_partitions == 1 or packed.metrics["sequences"] == num_pending_sequences:
            break
        num_pending_pieces = packed.metrics["open_pieces"]
        num_pending_sequences = packed.metrics["open_sequences"]

    added_cols = ("sequence_id", "offset", "certified")
    assignments_df = reduce(DataFrame.unionByName, certified_dfs, current_df).select(
        "row", *added_cols
    )
    return unwrap_columns(
        stored.frame.join(assignments_df.hint("merge"), "row"), pieces_df, *added_cols
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, offsets, doc_ids)``: the concatenated ``ids`` with each piece's offset and doc id."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    metadata_cols = F.col("pieces.offset").alias("offsets"), F.col(
        "pieces.doc_id"
    ).alias("doc_ids")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, *metadata_cols)
    )


def _repack(
    pieces_df: DataFrame,
    bound_fn: DualFeasibleFunction,
    num_partitions: int,
    iteration: int,
) -> Stored:
    """Hash-partition whole sequences, salted by ``iteration``, and pack each partition."""
    partition_id = F.pmod(
        F.xxhash64("sequence_draw", F.lit(iteration)), F.lit(num_partitions)
    ).cast("int")
    grouped = (
        pieces_df.withColumn("partition", partition_id)
        .repartitionById(num_partitions, "partition")
        .groupBy("partition")
    )
    is_pending = ~F.col("certified")
    is_first_piece = F.col("offset") == 0
    return store(
        grouped.applyInArrow(
            lambda table: _pack_partition(table, bound_fn),
            pieces_df.schema.toNullable(),
        ),
        "packing",
        sequences=F.count_if(is_first_piece),
        open_pieces=F.count_if(is_pending),
        open_sequences=F.count_if(is_pending & is_first_piece),
    )


def _pack_partition(table: pa.Table, bound_fn: DualFeasibleFunction) -> pa.Table:
    sorted_table = table.drop_columns("partition").sort_by(
        [("length", "descending"), ("draw", "ascending")]
    )
    columns = {
        name: sorted_table[name].to_numpy() for name in sorted_table.column_names
    }
    sizes, counts = np.unique(columns["length"], return_counts=True)

    item_sizes, run_lengths, bin_ids, offsets = np.array(
        best_fit_decreasing(zip(sizes.tolist(), counts.tolist()), bound_fn.capacity)
    ).T
    if bin_ids.max() < np.count_nonzero(columns["offset"] == 0):
        run_idx = np.repeat(np.arange(len(run_lengths)), run_lengths)
        run_starts = np.cumsum(run_lengths) - run_lengths
        first_idx = run_starts[offsets == 0][bin_ids[run_idx]]
        columns["sequence_id"], columns["sequence_draw"] = (
            columns["row"][first_idx],
            columns["draw"][first_idx],
        )
        columns["offset"] = (
            offsets[run_idx]
            + (np.arange(len(run_idx)) - run_starts[run_idx]) * item_sizes[run_idx]
        )

    sequence_idx = np.unique(columns["sequence_id"], return_inverse=True)[1]
    is_full = np.bincount(sequence_idx, columns["length"]) == bound_fn.capacity
    is_tight = (
        np.bincount(sequence_idx, bound_fn.weights(columns["length"]))
        == bound_fn.bin_weight
    )
    columns["certified"] = (is_full & is_tight)[sequence_idx] | (
        len(is_full) == bound_fn.fewest_bins(columns["length"])
    )
    return pa.table(columns)
