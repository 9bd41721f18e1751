"""Exact and sketch-based frequency counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 1024


def count_elements(
    df: DataFrame,
    arrays: Mapping[str, Column],
    *,
    element: str = "word",
    by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each distinct non-null element across all rows, with one count column per named array.

    Pass ``array_distinct`` of an array to count rows instead of occurrences. All counts are computed in one scan
    and one shuffle, and map-side partial aggregation keeps very frequent elements from causing skew.
    """
    return (
        df.select(
            *by,
            F.posexplode(F.array(*arrays.values())).alias("list_number", "elements")
        )
        .select(*by, "list_number", F.explode("elements").alias(element))
        .filter(F.col(element).isNotNull())
        .groupBy(*by, element)
        .agg(
            *(
                F.count_if(F.col("list_number") == index).alias(name)
                for index, name in enumerate(arrays)
            )
        )
    )


def frequent_values(
    df: DataFrame, value: Column, limit: int, tracked: int
) -> DataFrame:
    """Return ``(value, estimate, total)`` for the ``limit`` most frequent values, using a sketch of ``tracked`` items.

    ``total`` is the exact row count.
    """
    sketch = F.col("sketch")
    tracked_items = F.lit(tracked)
    partial_sketches = df.groupBy(sketch_merge_key()).agg(
        F.call_function("approx_top_k_accumulate", value, tracked_items).alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input produces no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", sketch, tracked_items).alias("sketch"),
        F.sum("rows").alias("total"),
    )
    top_k = F.call_function("approx_top_k_estimate", sketch, F.lit(limit))
    return merged.select(F.inline(top_k).alias("value", "estimate"), "total")


def sketch_merge_key() -> Column:
    """Return the grouping key for the first stage of merging per-task sketches.

    A very large table can have a million tasks. A two-stage merge limits each task to about a thousand sketches.
    """
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
