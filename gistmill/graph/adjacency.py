"""Materialized adjacency lists for iterative message-passing algorithms."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.operators.joins import lookup_join
from gistmill.sources.scratch import Stored, store

LINKS_PER_LIST = 4096


@dataclass(frozen=True)
class Adjacency:
    """Adjacency lists stored in bucketed tables, so each iteration shuffles only the messages and not the edges.

    Nodes with more than ``links_per_list`` links are split into multiple lists spread across buckets.
    """

    degrees: Stored
    lists: Stored

    @classmethod
    def of(cls, edges: DataFrame, links_per_list: int = LINKS_PER_LIST) -> Self:
        """Materialize adjacency lists from distinct ``(source_id, target_id)`` rows. ``edges`` is read more than once."""
        links = edges.select(F.col("source_id").alias("id"), "target_id")
        link_counts = links.groupBy("id").agg(F.count("*").alias("degree"))
        part_count = F.ceil(F.col("degree") / links_per_list)
        degrees = store(
            link_counts.withColumn("parts", part_count), "degrees", bucket_by=["id"]
        )
        hubs = store(
            degrees.frame.filter(F.col("parts") > 1).select("id", "parts"), "hubs"
        )
        salt = F.pmod(F.xxhash64("target_id"), F.coalesce("parts", F.lit(1))).alias(
            "part"
        )
        grouped = lookup_join(links, hubs, "id", "left").groupBy("id", salt)
        lists = store(
            grouped.agg(F.collect_list("target_id").alias("targets")),
            "link-lists",
            bucket_by=["id", "part"],
        )
        hubs.release()
        return cls(degrees, lists)

    def send(self, messages: DataFrame) -> DataFrame:
        """Fan out ``messages`` (one row per ``id``) along outgoing edges, adding ``degree`` and ``target_id``."""
        salts = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
        ).alias("part")
        salted_messages = (
            messages.hint("shuffle_hash")
            .join(self.degrees.frame, "id")
            .select("*", salts)
        )
        with_targets = salted_messages.hint("shuffle_hash").join(
            self.lists.frame, ["id", "part"]
        )
        return with_targets.select(
            *messages.columns, "degree", F.explode("targets").alias("target_id")
        )

    def release(self) -> None:
        """Delete the materialized tables."""
        self.degrees.release()
        self.lists.release()
