"""Many-to-one joins that handle skewed join keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.operators.counting import frequent_values
from gistmill.session import broadcast_limit, shuffle_partitions
from gistmill.sources.scratch import Stored, store
from gistmill.sources.tables import create_small_table

# Limits the size of the hot key detection sketch, and therefore of the salt count table.
_MAX_HOT_KEYS = 10_000

# Fraction of the broadcast threshold to fill with the most frequent keys, assuming average row size.
_BROADCAST_FILL_RATIO = 0.8


def lookup_join(
    df: DataFrame, lookup: DataFrame | Stored, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a lookup table that has at most one row per join key.

    The table is materialized and sized, unless the caller has done so. It is broadcast if it fits the session's
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a sort-merge join is used, and keys frequent enough to
    skew a partition are salted. Detecting them takes an extra pass over the join keys of ``df``.
    """
    stored = lookup if isinstance(lookup, Stored) else store(lookup, "lookup")
    if stored.fits_broadcast:
        return df.join(F.broadcast(stored.frame), on, how)
    return _salted_join(df, stored.frame, on, how)


def lookup_join_by_frequency(
    df: DataFrame, lookup: Stored, on: str, frequency_col: str
) -> DataFrame:
    """Run an inner ``lookup_join`` against a table whose ``frequency_col`` increases with a key's row count in ``df``.

    If the table is too large to broadcast, the most frequent keys that fit are broadcast instead. For word keys,
    these cover nearly all rows. Only the remaining rows, which have no hot keys, are shuffled in a second pass.
    """
    spark = df.sparkSession
    top_key_count = int(
        _BROADCAST_FILL_RATIO
        * lookup.rows
        * broadcast_limit(spark)
        / max(lookup.memory_bytes, 1)
    )
    if not lookup.fits_broadcast and top_key_count >= 2 * shuffle_partitions(spark):
        top_keys = store(
            lookup.frame.orderBy(F.desc(frequency_col), on).limit(top_key_count),
            "common-keys",
        )
        if top_keys.fits_broadcast:
            unmatched = df.join(F.broadcast(top_keys.frame.select(on)), on, "left_anti")
            return df.join(F.broadcast(top_keys.frame), on).unionByName(
                unmatched.join(lookup.frame.hint("merge"), on)
            )
    return lookup_join(df, lookup, on)


def _salted_join(df: DataFrame, lookup: DataFrame, on: str, how: str) -> DataFrame:
    """Join with hot keys salted. Merge hints stop Spark from broadcasting based on the compressed file size."""
    salt_counts = _hot_key_salt_counts(df, on)
    if not salt_counts:
        return df.join(lookup.hint("merge"), on, how)
    hot_keys = F.broadcast(
        create_small_table(
            df.sparkSession, salt_counts.items(), "_key_hash BIGINT, _salts INT"
        )
    )

    def with_salt_counts(side: DataFrame) -> DataFrame:
        return side.withColumn("_key_hash", F.xxhash64(on)).join(
            hot_keys, "_key_hash", "left"
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    # Derive the salt from the row's content so partitioning stays deterministic across task retries.
    row_salt = F.pmod(F.xxhash64(*df.columns), salt_count).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted_df = with_salt_counts(df).select(*df.columns, row_salt.alias("_salt"))
    salted_lookup = with_salt_counts(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_df.join(salted_lookup.hint("merge"), [on, "_salt"], how).drop("_salt")


def _hot_key_salt_counts(df: DataFrame, on: str) -> dict[int, int]:
    """Map each hot key's hash to the salt count that keeps every bucket within half an average partition."""
    num_buckets = min(2 * shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
    candidates = frequent_values(
        df, F.xxhash64(on), limit=num_buckets, tracked=max(16 * num_buckets, 1024)
    ).collect()
    salt_counts = {
        key_hash: math.ceil(count * num_buckets / total)
        for key_hash, count, total in candidates
    }
    return {
        key_hash: salt_count
        for key_hash, salt_count in salt_counts.items()
        if salt_count > 1
    }
