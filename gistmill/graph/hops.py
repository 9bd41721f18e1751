"""Shortest directed paths from every article to the hub, the article with the highest in-degree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.graph.adjacency import Adjacency
from gistmill.graph.edges import build_adjacency_lists
from gistmill.graph.pointers import follow_pointers
from gistmill.operators.joins import lookup_join
from gistmill.sources.scratch import Stored, store


def hops_to_hub(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, hub_id, hops, next_id)``, where ``next_id`` is the smallest next-hop id among the shortest paths.

    Chains are first contracted to single edges. Distances then propagate from the hub over reversed edges that are
    materialized once. In each iteration, only articles whose distance just improved send updates.
    """
    graph = store(edges, "edges")
    most_linked = (
        graph.frame.groupBy("target_id")
        .count()
        .orderBy(F.desc("count"), "target_id")
        .first()
    )
    hub_id = F.lit((most_linked or nodes.agg(F.min("id")).first())[0]).cast("bigint")
    shortcuts = _contract_chains(graph.frame.filter(F.col("source_id") != hub_id))
    reverse_adjacency = Adjacency.of(shortcuts.frame)
    graph.release()
    shortcuts.release()

    hub_route = _route(F.lit(0), F.lit(None)).alias("route")
    routes = _store_routes(
        nodes.filter(F.col("id") == hub_id).select(
            "id", hub_route, F.lit(True).alias("is_closer")
        )
    )
    while routes.metrics["closer"]:
        previous_routes = routes
        routes = _store_routes(relax_routes(routes.frame, reverse_adjacency))
        previous_routes.release()
    reverse_adjacency.release()
    node_routes = nodes.select("id").join(routes.frame, "id", "left")
    return node_routes.select(
        "id",
        hub_id.alias("hub_id"),
        F.col("route.hops").cast("int").alias("hops"),
        "route.next_id",
    )


def relax_routes(routes: DataFrame, reverse_adjacency: Adjacency) -> DataFrame:
    """Relax edges from articles whose distance improved in the last iteration, and return each article's best ``route``."""
    messages = reverse_adjacency.send(routes.filter("is_closer").select("id", "route"))
    candidate_route = _route(
        F.col("route.hops") + F.col("target_id.hops"), F.col("target_id.next_id")
    )
    candidates = messages.select(
        F.col("target_id.id").alias("id"), candidate_route.alias("route")
    )
    current_routes = routes.select(
        "id", "route", F.col("route.hops").alias("known_hops")
    )
    is_closer = ~F.min("route.hops").eqNullSafe(F.min("known_hops"))
    by_article = current_routes.unionByName(
        candidates, allowMissingColumns=True
    ).groupBy("id")
    return by_article.agg(F.min("route").alias("route"), is_closer.alias("is_closer"))


def _contract_chains(edges: DataFrame) -> Stored:
    """Extend each edge while a shortest path through it has only one possible next hop, then reverse it.

    A shortest path never backtracks, so the next hop is forced when an article has exactly one outgoing link besides
    any link back. This covers both one-way and bidirectional chains. Edges that lead into a closed cycle are dropped.
    """
    source = F.col("source_id")
    target = F.col("target_id")
    low_degree_nodes = store(
        build_adjacency_lists(edges)
        .filter(F.size("targets") <= 2)
        .toDF("target_id", "exits"),
        "chain-links",
    )
    next_hops = F.array_remove("exits", source)
    chain_edges = lookup_join(edges, low_degree_nodes, "target_id").filter(
        F.size(next_hops) == 1
    )
    chain_ends = follow_pointers(
        chain_edges.select(
            _edge(source, target).alias("node"),
            _edge(target, next_hops[0]).alias("target"),
        )
    )
    extended_edges = lookup_join(
        edges.select(_edge(source, target).alias("node")), chain_ends, "node", "left"
    )
    chain_start = F.struct(
        F.col("node.tail").alias("id"),
        (F.coalesce("hops", F.lit(0)) + 1).alias("hops"),
        F.col("node.head").alias("next_id"),
    )
    reversed_edges = extended_edges.filter("arrived IS NOT FALSE").select(
        F.coalesce("target.head", "node.head"), chain_start
    )
    shortcuts = store(reversed_edges.toDF("source_id", "target_id"), "shortcuts")
    low_degree_nodes.release()
    chain_ends.release()
    return shortcuts


def _edge(tail: Column, head: Column) -> Column:
    return F.struct(tail.alias("tail"), head.alias("head"))


def _route(hops: Column, next_id: Column) -> Column:
    return F.struct(
        hops.cast("bigint").alias("hops"), next_id.cast("bigint").alias("next_id")
    )


def _store_routes(routes: DataFrame) -> Stored:
    return store(routes, "routes", closer=F.count_if("is_closer"))
