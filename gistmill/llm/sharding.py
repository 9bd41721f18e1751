"""Assign indivisible groups of rows to fixed-capacity shards using best-fit decreasing bin packing.

Groups of equal size are interchangeable under best-fit decreasing, so a global packing can be planned from a
histogram of group sizes. Sizes are rounded up to ten significant bits (by less than 0.2%), which keeps the histogram
under 29,000 entries for any corpus. The plan specifies how many groups of each size go to each shard; Spark indexes
the groups of each size and joins them to the plan.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.best_fit import Run, best_fit_decreasing, bin_count
from gistmill.llm.rows import unwrap_columns, wrap_columns
from gistmill.operators.joins import lookup_join
from gistmill.operators.ordering import add_group_index
from gistmill.sources.scratch import store
from gistmill.sources.tables import create_small_table

ROWS_PER_FILE = 100_000

_SIGNIFICANT_BITS = 10
_GROUPS_PER_BLOCK = 256


def assign_shards(
    docs: DataFrame,
    group: Column,
    size: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add contiguous, zero-based ``shard`` and ``slot`` columns, keeping rows with the same ``group`` in one shard.

    With ``capacity``, use as few shards of that capacity as best-fit decreasing needs. With ``shards``, use the
    smallest capacity at which that many shards suffice, which makes their sizes nearly equal. In both modes, a group
    that exceeds the capacity gets its own shard. Slots are ordered by a hash of ``doc_id`` and group, which spreads
    out duplicates.

    Every row gets its own slot, including duplicate rows. Null is treated as a regular group key, a null size counts
    as 0, and the minimum group size is 1.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed = wrap_columns(
        docs, "doc_id", group=F.struct(group.alias("key")), weight=size.cast("bigint")
    )
    rows = store(keyed, "shard-rows")
    group_sizes = rows.frame.groupBy("group").agg(
        F.greatest(F.sum("weight"), F.lit(1)).alias("size")
    )
    groups = store(
        group_sizes.withColumn("size", _round_up_size("size")), "shard-groups"
    )
    histogram = [
        tuple(entry) for entry in groups.frame.groupBy("size").count().collect()
    ]
    plan = _build_shard_plan(
        docs.sparkSession,
        best_fit_decreasing(
            histogram, capacity or find_min_capacity(histogram, shards)
        ),
    )

    indexed = add_group_index(groups.frame, "size", ["group"], "number").withColumn(
        "block", _block_index("number")
    )
    in_range = F.col("number").between(F.col("first"), F.col("last"))
    assignments = store(
        indexed.join(plan.hint("merge"), ["size", "block"])
        .filter(in_range)
        .select("group", "shard"),
        "homes",
    )
    sharded = store(lookup_join(rows.frame, assignments, "group"), "sharded-rows")
    for table in (rows, groups, assignments):
        table.release()
    return unwrap_columns(
        add_group_index(sharded.frame, "shard", ["doc_id", "group"], "slot"),
        docs,
        "shard",
        "slot",
    )


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a new Parquet dataset with one ``shard=N/stretch=M`` partition per slot range, sorted by slot."""
    partitioned = sharded.withColumn(
        "stretch", F.expr(f"slot DIV {rows_per_file:d}")
    ).repartition("shard", "stretch")
    partitioned.sortWithinPartitions("shard", "stretch", "slot").write.partitionBy(
        "shard", "stretch"
    ).parquet(path)


def find_min_capacity(histogram: Sequence[tuple[int, int]], shards: int) -> int:
    """Binary search for the minimum capacity at which best-fit decreasing needs at most ``shards`` shards."""
    low = 0
    high = 2 * sum(size * count for size, count in histogram) // shards + 1
    while high - low > max(1, high >> 2 * _SIGNIFICANT_BITS):
        mid = (low + high) // 2
        if bin_count(best_fit_decreasing(histogram, mid)) <= shards:
            high = mid
        else:
            low = mid
    return high


def _round_up_size(size: str) -> Column:
    excess_bits = f"greatest(length(bin({size})) - {_SIGNIFICANT_BITS}, 0)"
    return F.expr(
        f"shiftleft(shiftright({size} - 1, {excess_bits}) + 1, {excess_bits})"
    )


def _block_index(index_col: str) -> Column:
    return F.expr(f"{index_col} DIV {_GROUPS_PER_BLOCK}")


def _build_shard_plan(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Map each size's group index ranges (``first`` to ``last``) to shards, with one row per block a range overlaps."""
    rows, assigned_counts = [], Counter()
    for run in runs:
        rows.append(
            (
                run.size,
                assigned_counts[run.size],
                assigned_counts[run.size] + run.items - 1,
                run.bin,
            )
        )
        assigned_counts[run.size] += run.items
    plan = create_small_table(
        spark, rows, "size BIGINT, first BIGINT, last BIGINT, shard INT"
    )
    return plan.withColumn(
        "block", F.explode(F.sequence(_block_index("first"), _block_index("last")))
    )
