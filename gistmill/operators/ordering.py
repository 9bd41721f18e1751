"""Ranking and ordering operations that avoid sorting an entire table or skewed group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.session import shuffle_partitions


def top_per_group(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies the limit in each task before the shuffle, so skewed groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping one row with the highest values in the ``order`` columns."""
    return top_per_group(df, key, [F.desc(name) for name in order], 1, "_recency").drop(
        "_recency"
    )


def add_range_slices(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order`` into partitions of roughly equal size, and add the partition id as ``slice``."""
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(num_partitions, *order).withColumn(
        "slice", F.spark_partition_id()
    )


def add_group_index(
    df: DataFrame, group_col: str, id_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add a contiguous 0-based index within each non-null group, ordered by the hash of ``id_cols``.

    To avoid skew, each group is split into hash ranges, one or two per shuffle partition. Each range is indexed
    independently and offset by the total size of the preceding ranges. ``df`` is scanned twice.
    """
    prefix_bits = shuffle_partitions(df.sparkSession).bit_length()
    row_hash = F.xxhash64(*id_cols)
    bucketed = df.withColumns(
        {"_draw": row_hash, "_slice": F.shiftright(row_hash, 64 - prefix_bits)}
    )
    bucket_sizes = bucketed.groupBy(group_col, "_slice").agg(
        F.count("*").alias("_rows")
    )
    offset = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("_rows")
    offsets = bucket_sizes.select(group_col, "_slice", offset.alias("_start"))
    rank = (
        F.row_number().over(
            Window.partitionBy(group_col, "_slice").orderBy("_draw", *id_cols)
        )
        - 1
    )
    indexed = bucketed.join(offsets.hint("merge"), [group_col, "_slice"]).withColumn(
        index_col, F.col("_start") + rank
    )
    return indexed.drop("_draw", "_slice", "_start")
