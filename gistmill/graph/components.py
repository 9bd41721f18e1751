"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.graph.pointers import follow_pointers
from gistmill.operators.joins import lookup_join
from gistmill.sources.scratch import Stored, store


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each ``id`` in ``nodes``, return the smallest id and the size of its weakly connected component."""
    labelled = label_components(nodes.select("id"), "id", edges)
    sizes = labelled.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return lookup_join(labelled, sizes, "component_id").select(
        "id", "component_id", "component_size"
    )


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in the component containing the node in ``node_col``.

    Each node points to its smallest lower-id neighbour, each resulting tree is contracted to its root, and the
    process repeats on the edges between roots. Every two contractions at least halve the number of nodes that still
    have edges, so long chains take a logarithmic number of iterations over a shrinking edge list.
    """
    labelled = df.withColumn("component_id", F.col(node_col))
    root_tables = []
    remaining_edges = _store_undirected_edges(edges, "source_id", "target_id")
    while remaining_edges.rows:
        parents = remaining_edges.frame.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("target")
        )
        roots = follow_pointers(parents)
        root_tables.append(roots)
        labelled = _replace_with_root(labelled, "component_id", roots)
        contracted = _replace_with_root(
            _replace_with_root(remaining_edges.frame, "low", roots), "high", roots
        )
        previous_edges = remaining_edges
        remaining_edges = _store_undirected_edges(contracted, "low", "high")
        previous_edges.release()
    components = store(labelled, "components")
    for table in (remaining_edges, *root_tables):
        table.release()
    return components.frame


def _replace_with_root(df: DataFrame, node_col: str, roots: Stored) -> DataFrame:
    root_lookup = roots.narrowed(
        F.col("node").alias(node_col), F.col("target").alias("root")
    )
    return (
        lookup_join(df, root_lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("root", node_col))
        .drop("root")
    )


def _store_undirected_edges(edges: DataFrame, *endpoint_cols: str) -> Stored:
    canonical_edges = edges.select(
        F.least(*endpoint_cols).alias("low"), F.greatest(*endpoint_cols).alias("high")
    )
    return store(
        canonical_edges.filter(F.col("low") < F.col("high")).distinct(),
        "undirected-edges",
    )
