"""The link graph of a stored article dataset, as ``(source_id, target_id)`` edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.titles import title_form
from gistmill.operators.joins import lookup_join


def resolve_links(articles: DataFrame) -> DataFrame:
    """Return distinct edges between articles, excluding self-loops. Duplicate titles resolve to the smallest id.

    Links are normalized and deduplicated within each article's row, so deduplicating the edges needs no shuffle.
    """
    title_index = (
        _normalize_titles(articles)
        .groupBy("target")
        .agg(F.min("id").alias("target_id"))
    )
    edges = lookup_join(_explode_link_targets(articles), title_index, "target").select(
        "source_id", "target_id"
    )
    return edges.filter(F.col("source_id") != F.col("target_id"))


def find_missing_targets(articles: DataFrame) -> DataFrame:
    """Return link targets that match no article title, with the count and smallest id of the articles linking to each."""
    target_stats = (
        _explode_link_targets(articles)
        .groupBy("target")
        .agg(
            F.count("*").alias("linking_articles"),
            F.min("source_id").alias("first_source_id"),
        )
    )
    return target_stats.join(
        _normalize_titles(articles).select("target").distinct(), "target", "left_anti"
    )


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count outgoing, incoming and mutual links for each ``id`` in ``nodes``."""
    source = F.col("source_id")
    target = F.col("target_id")
    pair_counts = edges.groupBy(
        F.least(source, target).alias("low"), F.greatest(source, target).alias("high")
    ).agg(
        F.count_if(source < target).alias("upward"),
        F.count_if(source > target).alias("downward"),
    )
    endpoints = [
        F.struct(
            F.col(id_col).alias("id"),
            F.col(out_col).alias("leaving"),
            F.col(in_col).alias("arriving"),
        )
        for id_col, out_col, in_col in (
            ("low", "upward", "downward"),
            ("high", "downward", "upward"),
        )
    ]
    has_outgoing = F.col("leaving") > 0
    has_incoming = F.col("arriving") > 0
    return (
        pair_counts.select(F.inline(F.array(*endpoints)))
        .unionByName(nodes.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count_if(has_outgoing).alias("out_links"),
            F.count_if(has_incoming).alias("in_links"),
            F.count_if(has_outgoing & has_incoming).alias("mutual_links"),
        )
    )


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``(source_id, targets)`` with sorted targets. Each list's size is bounded by its article's link count."""
    return edges.groupBy("source_id").agg(
        F.sort_array(F.collect_list("target_id")).alias("targets")
    )


def _normalize_titles(articles: DataFrame) -> DataFrame:
    return articles.select("id", title_form(F.col("title")).alias("target"))


def _explode_link_targets(articles: DataFrame) -> DataFrame:
    targets = F.array_distinct(F.transform("internal_links", title_form))
    links = articles.select(
        F.col("id").alias("source_id"), F.explode(targets).alias("target")
    )
    return links.filter(F.col("target").isNotNull())
