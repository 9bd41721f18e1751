"""Host trust and distrust scores, propagated over the host link graph by personalised PageRank.

Reputable sites rarely link to spam, so trust propagates along links from trusted seeds (TrustRank; Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust propagates backwards from blocked seeds to the hosts that link to them
(Anti-TrustRank; Krishnan and Raj, 2006). Scores are relative to a weight of 1 per seed, so thresholds are independent
of crawl size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.graph.adjacency import Adjacency
from gistmill.sources.scratch import Stored, store


@dataclass(frozen=True)
class PropagationSettings:
    """PageRank settings. Iteration stops once all score deltas are below ``tolerance``, which damping guarantees."""

    damping: float = 0.85
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be from 0 to below 1, and tolerance positive"
            )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``(host, trust, distrust)`` for the hosts reachable from the seeds.

    ``links`` has columns ``(source, target)`` and ``seeds`` has ``(host, trusted)``. Both are deduplicated.
    Self-loops and rows containing nulls are ignored.
    """
    edge_cols = F.col("source").alias("source_id"), F.col("target").alias("target_id")
    edges = store(
        links.filter(F.col("source") != F.col("target")).select(*edge_cols).distinct(),
        "host-edges",
    )
    seed_hosts = store(
        seeds.select(F.col("host").alias("id"), "trusted").dropna().distinct(),
        "seed-hosts",
    )
    reversed_edges = edges.frame.toDF("target_id", "source_id")
    trust = personalised_pagerank(
        edges.frame, seed_hosts.frame.filter("trusted"), settings
    )
    distrust = personalised_pagerank(
        reversed_edges, seed_hosts.frame.filter("NOT trusted"), settings
    )
    edges.release()
    seed_hosts.release()
    scores = trust.toDF("host", "trust").join(
        distrust.toDF("host", "distrust"), "host", "full"
    )
    return scores.fillna(0.0)


def personalised_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``(id, score)``: the expected visit counts of damped random walks, one from each ``id`` in ``seeds``.

    Scores are proportional to PageRank in which teleports and dangling nodes return to the seeds.
    """
    graph = Adjacency.of(edges)
    state = _store_walk_state(
        seeds.select("id", F.lit(1.0).alias("score"), F.lit(1.0).alias("gain"))
    )
    while (state.metrics["largest_gain"] or 0.0) >= settings.tolerance:
        contribution = settings.damping * F.col("gain") / F.col("degree")
        messages = graph.send(
            state.frame.filter(F.col("gain") > 0).select("id", "gain")
        )
        deltas = messages.select(
            F.col("target_id").alias("id"),
            contribution.alias("score"),
            contribution.alias("gain"),
        )
        grouped = (
            state.frame.withColumn("gain", F.lit(0.0)).unionByName(deltas).groupBy("id")
        )
        prev_state = state
        state = _store_walk_state(
            grouped.agg(F.sum("score").alias("score"), F.sum("gain").alias("gain"))
        )
        prev_state.release()
    graph.release()
    return state.frame.select("id", "score")


def _store_walk_state(state: DataFrame) -> Stored:
    return store(state, "host-walk", largest_gain=F.max("gain"))
