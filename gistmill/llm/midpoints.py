"""Link 64-bit values within a Hamming radius at a fixed cost per value, however densely they cluster.

Two values are within the radius if and only if some *midpoint* is within floor(radius / 2) of one and ceil(radius / 2)
of the other. Each value is exploded into its midpoints, and values sharing a midpoint link to one representative. This
gives the same connected components as an all-pairs comparison. Group size is bounded by the midpoints per value.
"""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.strings import nested_lit
from gistmill.session import shuffle_partitions


def midpoints_per_value(radius: int) -> int:
    """Return the number of midpoints generated per value, e.g. 2,081 for a radius of 3 or 4."""
    return sum(math.comb(64, num_bits) for num_bits in _step_range(radius))


def link_at_midpoints(df: DataFrame, radius: int) -> DataFrame:
    """Return ``(source_id, target_id)`` edges between ``fingerprint`` values within ``radius`` of each other.

    Every such pair is connected, either directly or transitively.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for num_bits in _step_range(radius)
        for bits in combinations(range(64), num_bits)
    ]
    mask = F.explode(
        nested_lit(np.array(masks, np.uint64).view(np.int64).tolist(), "ARRAY<BIGINT>")
    ).alias("flip")
    value = F.col("fingerprint")
    midpoint = F.col("midpoint")
    # Repartition explicitly: the input is small relative to the work it generates, so Spark would use too few tasks.
    distinct_df = (
        df.select(value)
        .repartition(shuffle_partitions(df.sparkSession), value)
        .distinct()
    )
    midpoints_df = distinct_df.select(value, mask).select(
        value, value.bitwiseXOR(F.col("flip")).alias("midpoint")
    )
    is_within_half_radius = F.bit_count(value.bitwiseXOR(midpoint)) <= radius // 2
    representative = F.min(F.when(is_within_half_radius, value)).over(
        Window.partitionBy(midpoint)
    )
    return midpoints_df.select(
        value.alias("source_id"), representative.alias("target_id")
    ).filter("source_id != target_id")


def _step_range(radius: int) -> range:
    return range(math.ceil(radius / 2) + 1)
