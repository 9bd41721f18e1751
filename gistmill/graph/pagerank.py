"""PageRank computed with a fixed number of power iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.graph.edges import build_adjacency_lists
from gistmill.sources.scratch import Stored, store
from gistmill.sources.tables import create_small_table


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank of each node as ``(id, score)``, starting from a uniform distribution.

    A node's score is its inflow from incoming links plus an equal share of the remaining mass (teleportation and
    dangling nodes). The adjacency lists are bucketed once, so each iteration shuffles only the inflows.
    """
    adjacency = store_adjacency_lists(edges)
    node_count = max(nodes.count(), 1)

    def score(inflows: Stored) -> Column:
        return (
            F.coalesce("inflow", F.lit(0.0))
            + (1.0 - (inflows.metrics["total"] or 0.0)) / node_count
        )

    state = _store_inflows(
        create_small_table(nodes.sparkSession, [], "id BIGINT, inflow DOUBLE")
    )
    for _ in range(iterations):
        previous = state
        state = _store_inflows(
            compute_next_inflows(adjacency.frame, state.frame, damping * score(state))
        )
        previous.release()
    adjacency.release()
    return nodes.join(state.frame, "id", "left").select(
        "id", score(state).alias("score")
    )


def store_adjacency_lists(edges: DataFrame) -> Stored:
    """Materialize the adjacency lists as ``(id, targets)``, bucketed by id."""
    return store(
        build_adjacency_lists(edges).withColumnRenamed("source_id", "id"),
        "link-lists",
        bucket_by=["id"],
    )


def compute_next_inflows(
    adjacency: DataFrame, inflows: DataFrame, outflow: Column
) -> DataFrame:
    """Run one power iteration and return ``(id, inflow)``.

    Hubs cause no skew: both sides of the join have one row per id, and inflows are pre-aggregated before the shuffle.
    """
    sources = adjacency.join(inflows.hint("shuffle_hash"), "id", "left")
    contribs = sources.select((outflow / F.size("targets")).alias("share"), "targets")
    return (
        contribs.select("share", F.explode("targets").alias("id"))
        .groupBy("id")
        .agg(F.sum("share").alias("inflow"))
    )


def _store_inflows(inflows: DataFrame) -> Stored:
    return store(inflows, "inflows", total=F.sum("inflow"))
