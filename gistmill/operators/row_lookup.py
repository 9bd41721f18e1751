"""Lookups of a row's token array in a table of any size, keeping the input row intact."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.operators.joins import lookup_join
from gistmill.session import broadcast_limit
from gistmill.sources.scratch import store

MAX_SHARED_BYTES = 128 << 20

# Takes the column added by ``RowLookup.attach`` and the keys. Returns one table row per key, all null if unmatched.
Finder = Callable[[pa.Array, pa.Array], pa.Table]


class RowLookup:
    """A lookup table with one row per ``key``, for use in vectorized UDFs.

    The table is materialized, then broadcast if it fits in ``MAX_SHARED_BYTES`` and the session allows broadcasts.
    Otherwise each row's distinct keys are joined with the table, and the matching entries are attached to the row.
    """

    def __init__(self, table: DataFrame, key: str):
        spark = table.sparkSession
        self.stored = store(table, "row-lookup")
        self._key = key
        can_broadcast = (
            self.stored.memory_bytes <= MAX_SHARED_BYTES and broadcast_limit(spark) >= 0
        )
        self._shared = (
            spark.sparkContext.broadcast(self.stored.frame.toArrow().combine_chunks())
            if can_broadcast
            else None
        )

    def attach(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, which a ``finder`` uses to look up any of the row's ``keys``."""
        if self._shared:
            return df.withColumn(output_col, F.lit(True))
        # Hash collisions are safe: rows with the same hash share one entry list that covers all of their keys.
        hashed = df.withColumn("_row_hash", F.xxhash64(*df.columns))
        lookup_keys = hashed.select(
            "_row_hash", F.explode(F.array_distinct(keys)).alias(self._key)
        )
        entries = F.collect_set(F.struct(*self.stored.frame.columns)).alias(output_col)
        matches = (
            lookup_join(lookup_keys, self.stored, self._key)
            .groupBy("_row_hash")
            .agg(entries)
        )
        return hashed.join(matches.hint("merge"), "_row_hash", "left").drop("_row_hash")

    def finder(self) -> Finder:
        """Return the function that looks up keys on the executors."""
        broadcast_table, key = self._shared, self._key

        def find_entries(attached: pa.Array, keys: pa.Array) -> pa.Table:
            entries = (
                broadcast_table.value
                if broadcast_table
                else pa.Table.from_struct_array(attached.flatten())
            )
            return entries.take(pc.index_in(keys, entries[key].combine_chunks()))

        return find_entries
