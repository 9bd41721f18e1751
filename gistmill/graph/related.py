"""Find each article's top related articles by co-citation count: the number of articles that link to both.

The result is exact. Adjacency lists are not truncated, and the full set of article pairs is never shuffled:

* Identical adjacency lists are deduplicated and weighted by their number of copies. Articles with too few incoming
  links to have any related article are filtered out of all lists.
* Articles that appear in exactly the same lists form an equivalence class. One is the query article for the whole
  class, and only the few with the lowest ids are kept as candidates.
* Queries and candidates are hash-partitioned into tiles of bounded size. Each tile receives only the list segments
  it needs, counts co-citations one query at a time, and emits only the top results.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.graph.edges import build_adjacency_lists
from gistmill.operators.joins import lookup_join
from gistmill.operators.ordering import top_per_group
from gistmill.session import target_parallelism
from gistmill.sources.scratch import Stored, store

MEMBERS_PER_TILE = 1_000_000

# A list containing at least 1 / _DENSE_THRESHOLD of a tile's candidates is summed as a dense row.
_DENSE_THRESHOLD = 16


def find_related_articles(
    edges: DataFrame,
    limit: int = 5,
    min_shared: int = 2,
    members_per_tile: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Return ``(id, related_rank, related_id, shared_sources)``, ranked by descending count, then ascending id."""
    grouped = (
        build_adjacency_lists(edges).filter(F.size("targets") > 1).groupBy("targets")
    )
    adjacency = store(
        grouped.agg(F.min("source_id").alias("list_id"), F.count("*").alias("copies")),
        "link-lists",
    )
    with_length = adjacency.frame.withColumn("length", F.size("targets"))
    memberships = with_length.select(
        "list_id", "copies", "length", F.explode("targets").alias("id")
    )
    articles = _build_equivalence_classes(memberships, min_shared)

    # Keep limit + 1 candidates per class, because one of them may be the article itself.
    lowest_ids = top_per_group(articles.frame, "class", ["id"], limit + 1, "seat")
    candidates = store(
        lowest_ids.withColumn("asker", F.min("id").over(Window.partitionBy("class"))),
        "delegates",
    )
    roles = candidates.narrowed(
        "id",
        "seat",
        (F.col("reach") > members_per_tile // _DENSE_THRESHOLD).alias("is_busy"),
    )
    candidate_lists = store(
        _build_candidate_lists(lookup_join(memberships, roles, "id")), "seated-lists"
    )
    tiles = _tile_by_query(candidate_lists.frame, members_per_tile).unionByName(
        _tile_by_query_and_candidate(candidate_lists.frame, members_per_tile)
    )
    by_tile = tiles.repartition(target_parallelism(edges.sparkSession), "tile").groupBy(
        "tile"
    )
    schema = "id BIGINT, related_id BIGINT, shared_sources BIGINT"
    pair_counts = by_tile.applyInArrow(
        lambda tile: _top_related_in_tile(tile, limit + 1, min_shared), schema
    )
    shared_classes = candidates.frame.filter("seat = 2").select(
        F.col("asker").alias("id"), "class"
    )
    ranked = _rank_candidates(pair_counts, limit + 1).join(
        shared_classes.hint("merge"), "id", "left"
    )
    top_related = F.sort_array(
        F.collect_list(F.struct("related_rank", "related_id", "shared_sources"))
    ).alias("best")
    class_results = store(ranked.groupBy("id", "class").agg(top_related), "relatives")
    for table in (adjacency, candidates, candidate_lists):
        table.release()
    return _expand_class_results(class_results.frame, articles.frame, limit)


def _expand_class_results(
    class_results: DataFrame, articles: DataFrame, limit: int
) -> DataFrame:
    """Expand each class's ranked results to all of its articles, excluding self-matches.

    ``class`` is non-null only for results shared by several articles. The others apply only to their query article
    and skip the join.
    """
    is_shared = F.col("class").isNotNull()
    shared_results = lookup_join(
        articles.select("id", "class"),
        class_results.filter(is_shared).drop("id"),
        "class",
    )
    article_results = class_results.filter(~is_shared).unionByName(shared_results)
    without_self = F.filter(
        "best", lambda candidate: candidate["related_id"] != F.col("id")
    )
    related = article_results.select(
        "id", F.posexplode(F.slice(without_self, 1, limit)).alias("place", "relative")
    )
    rank = (F.col("place") + 1).alias("related_rank")
    return related.select("id", rank, "relative.related_id", "relative.shared_sources")


def _rank_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        candidates,
        "id",
        [F.desc("shared_sources"), "related_id"],
        limit,
        "related_rank",
    )


def _build_equivalence_classes(memberships: DataFrame, min_sources: int) -> Stored:
    """Materialize ``(id, class, reach)`` for articles with at least ``min_sources`` incoming links.

    ``class`` is a 128-bit hash of the set of lists containing the article, and ``reach`` is their total length.
    """
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "list_id")).alias(half)
        for half in ("high", "low")
    )
    articles = memberships.groupBy("id").agg(
        F.struct(*hash_halves).alias("class"),
        F.sum("length").alias("reach"),
        F.sum("copies").alias("sources"),
    )
    return store(
        articles.filter(F.col("sources") >= min_sources).drop("sources"),
        "article-classes",
    )


def _build_candidate_lists(members: DataFrame) -> DataFrame:
    """Return ``(copies, length, askers, busy_askers, candidates)`` per list. No array is longer than its list."""
    is_query = F.col("seat") == 1
    is_heavy = F.col("is_busy")
    # A list's members are spread across tasks, so map-side aggregation would barely reduce the shuffle.
    by_list = (
        members.filter(F.col("list_id").isNotNull())
        .repartition("list_id")
        .groupBy("list_id", "copies", "length")
    )
    return by_list.agg(
        F.collect_list(F.when(is_query & ~is_heavy, F.col("id"))).alias("askers"),
        F.collect_list(F.when(is_query & is_heavy, F.col("id"))).alias("busy_askers"),
        F.collect_list("id").alias("candidates"),
    ).drop("list_id")


def _tile_by_query(lists: DataFrame, members_per_tile: int) -> DataFrame:
    """Partition by query only, for queries whose lists are short enough that many queries fit in one tile."""
    num_members = (
        lists.agg(F.sum(F.size("askers") * F.col("length").cast("bigint"))).first()[0]
        or 0
    )
    return _build_tiles(
        "short", lists, "askers", num_members // members_per_tile + 1, 1
    )


def _tile_by_query_and_candidate(lists: DataFrame, members_per_tile: int) -> DataFrame:
    """Partition by query and candidate to bound the tile size for heavy queries: hubs and members of long lists."""
    heavy = lists.filter(F.size("busy_askers") > 0)
    num_queries, num_members = (
        total or 0
        for total in heavy.agg(F.sum(F.size("busy_askers")), F.sum("length")).first()
    )
    return _build_tiles(
        "long",
        heavy,
        "busy_askers",
        num_queries // members_per_tile + 1,
        num_members // members_per_tile + 1,
    )


def _build_tiles(
    prefix: str,
    lists: DataFrame,
    query_col: str,
    query_buckets: int,
    candidate_buckets: int,
) -> DataFrame:
    """Split the lists into ``(tile, copies, askers, candidates)`` rows without a shuffle.

    A list produces one row for each tile in which it has both queries and candidates.
    """
    query_buckets = max(
        query_buckets,
        math.ceil(2 * target_parallelism(lists.sparkSession) / candidate_buckets),
    )
    return (
        lists.select(
            "copies",
            _pieces(query_col, query_buckets).alias("asking"),
            _pieces("candidates", candidate_buckets).alias("standing"),
        )
        .select("*", F.inline("asking").alias("block", "askers"))
        .select("*", F.inline("standing").alias("part", "candidates"))
        .select(
            F.concat_ws(" ", F.lit(prefix), "block", "part").alias("tile"),
            "copies",
            "askers",
            "candidates",
        )
    )


def _pieces(ids_col: str, num_buckets: int) -> Column:
    """Hash-partition an array of ids, returning a struct of bucket number and ids for each non-empty bucket."""

    def bucket_of(article_id: Column) -> Column:
        return F.pmod(F.xxhash64(article_id), num_buckets)

    buckets = F.array_distinct(F.transform(ids_col, bucket_of))
    return F.transform(
        buckets,
        lambda bucket: F.struct(
            bucket, F.filter(ids_col, lambda x: bucket_of(x) == bucket)
        ),
    )


def _top_related_in_tile(tile: pa.Table, limit: int, min_shared: int) -> pa.Table:
    segments = tile["candidates"].combine_chunks()
    copies = tile["copies"].to_numpy()
    ids, id_indices = np.unique(segments.flatten(), return_inverse=True)
    lengths = segments.value_lengths().to_numpy().astype(np.int64)
    member_indices = np.split(id_indices, np.cumsum(lengths))
    is_dense = lengths * _DENSE_THRESHOLD >= len(ids)
    dense = np.zeros((is_dense.sum(), len(ids)), np.min_scalar_type(copies.sum()))
    dense_row = np.cumsum(is_dense) - 1
    for row in np.flatnonzero(is_dense):
        dense[dense_row[row], member_indices[row]] = copies[row]

    rows_by_query = defaultdict(list)
    for row, query_ids in enumerate(tile["askers"].to_pylist()):
        for query_id in query_ids:
            rows_by_query[query_id].append(row)

    results = []
    for query_id, rows in zip(rows_by_query, map(np.array, rows_by_query.values())):
        sparse_rows = rows[~is_dense[rows]]
        sparse_indices = np.concatenate(
            [id_indices[:0], *(member_indices[row] for row in sparse_rows)]
        )
        weights = np.repeat(copies[sparse_rows], lengths[sparse_rows])
        if len(sparse_rows) < len(rows):
            candidate_ids = ids
            counts = (
                dense[dense_row[rows[is_dense[rows]]]]
                .sum(axis=0, dtype=dense.dtype)
                .astype(np.int64)
            )
        else:
            candidate_ids, sparse_indices = np.unique(
                ids[sparse_indices], return_inverse=True
            )
            counts = np.zeros(len(candidate_ids), np.int64)
        np.add.at(counts, sparse_indices, weights)
        top_indices = _top_k_indices(counts, limit, min_shared)
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    counts[top_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["id", "related_id", "shared_sources"])


def _top_k_indices(counts: np.ndarray, k: int, min_count: int) -> np.ndarray:
    """Return the indices of the ``k`` highest counts that are at least ``min_count``, breaking ties by lowest index."""
    if len(counts) > k:
        min_count = max(min_count, np.partition(counts, -k)[-k])
    indices = np.flatnonzero(counts >= min_count)
    return indices[np.argsort(-counts[indices], kind="stable")[:k]]
