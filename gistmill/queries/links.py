"""Queries on the links stored in ``articles`` and in the raw records of ``dump_pages``."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.graph import dump_links, edges
from gistmill.graph.components import connected_components
from gistmill.graph.hops import hops_to_hub
from gistmill.graph.pagerank import pagerank
from gistmill.graph.related import find_related_articles
from gistmill.sources.tables import read_table


def internal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain links from each raw record, without normalizing them."""
    return dump_links.plain_links(_records(spark, data_dir))


def link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links per raw record and target page, including piped, punctuated and non-ASCII links."""
    return dump_links.count_link_mentions(_records(spark, data_dir))


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target page, following chains of any length."""
    return dump_links.resolve_redirects(_records(spark, data_dir))


def dump_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full article link graph from the dump, including piped links and resolving redirects."""
    return dump_links.build_article_edges(_records(spark, data_dir))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the stored links to article IDs."""
    return edges.resolve_links(read_table(spark, data_dir, "articles", spread=True))


def missing_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets with no matching article and count the articles that link to each."""
    return edges.find_missing_targets(
        read_table(spark, data_dir, "articles", spread=True)
    )


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's outgoing, incoming and mutual links to identify hubs, orphans and dead ends."""
    return edges.degrees(_read_nodes(spark, data_dir), link_edges(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five related articles for each article, ranked by co-citation count."""
    return find_related_articles(link_edges(spark, data_dir))


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's PageRank after twenty iterations."""
    return pagerank(_read_nodes(spark, data_dir), link_edges(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each article with its connected component to identify isolated subgraphs."""
    return connected_components(
        _read_nodes(spark, data_dir), link_edges(spark, data_dir)
    )


def link_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance and next hop from each article to the most linked article."""
    return hops_to_hub(_read_nodes(spark, data_dir), link_edges(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_pages", spread=True)


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles").select("id")
