"""Tests for the graph algorithms on worst-case topologies, checked against brute-force reference SQL."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gistmill.graph import hops, pagerank
from gistmill.graph.adjacency import Adjacency
from gistmill.graph.pointers import follow_pointers
from gistmill.graph.related import find_related_articles
from gistmill.queries import links, links_sql
from gistmill.sources import filesystem
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.samples import frame, sorted_rows, write_tables


def write_graph(
    base_dir: Path, num_nodes: int, edges: Iterable[tuple[int, int]]
) -> str:
    targets = defaultdict(list)
    for source, target in edges:
        targets[source].append(f"Page {target}")
    return write_tables(
        base_dir,
        articles=[
            (node, f"Page {node}", "", "", targets[node]) for node in range(num_nodes)
        ],
    )


@pytest.mark.parametrize("broadcast_limit", ["1m", "-1"])
def test_follow_pointers_handles_long_chains_and_cycles(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    chain = list(pairwise(range(101)))
    cyclic_pointers = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 201)]
    pointers = frame(
        spark,
        [*chain, *cyclic_pointers, (300, None), (301, 300)],
        "node BIGINT, target BIGINT",
    )
    resolved = {
        row.node: row.arrived and (row.target, row.hops)
        for row in follow_pointers(pointers).frame.collect()
    }
    assert resolved == {
        **{node: (100, 100 - node) for node, _ in chain},
        **{node: False for node, _ in cyclic_pointers},
        **{300: (None, 1), 301: (None, 2)},
    }


def test_connected_components_on_long_chains_with_unordered_ids(spark, tmp_path):
    nodes = random.Random(0).sample(range(300), 290)
    data_dir = write_graph(
        tmp_path, 300, [*pairwise(nodes[:200]), *pairwise(nodes[200:])]
    )
    assert_matches_sql(
        links.link_components(spark, data_dir), links_sql.LINK_COMPONENTS, data_dir
    )


def test_hops_on_chains_with_branches_and_cycles(spark, tmp_path):
    star = [(node, 0) for node in range(1, 10)]
    chains = [
        *pairwise([*range(10, 19), 1]),
        *pairwise([20, 21, 22, 1]),
        (20, 23),
        (23, 22),
        (22, 20),
        (22, 2),
    ]
    branches = [
        (0, 30),
        (30, 31),
        (31, 30),
        (21, 32),
        (33, 34),
        (34, 35),
        (35, 33),
        (36, 10),
        (36, 20),
        (36, 33),
    ]
    data_dir = write_graph(tmp_path, 38, [*star, *chains, *branches])
    assert_matches_sql(links.link_hops(spark, data_dir), links_sql.LINK_HOPS, data_dir)


@pytest.mark.parametrize("both_ways", [False, True])
def test_hops_on_long_chain_converge_quickly_and_leave_one_scratch_table(
    spark, monkeypatch, no_broadcasts, both_ways
):
    chain = [*pairwise(range(1000, -1, -1)), *pairwise(range(1001 * both_ways))]
    edges = frame(
        spark, [(1001, 0), (1002, 0), *chain], "source_id BIGINT, target_id BIGINT"
    )
    folders = []
    original_removable_folder = filesystem.removable_folder

    def spy_removable_folder(*args):
        folders.append(original_removable_folder(*args))
        return folders[-1]

    monkeypatch.setattr(filesystem, "removable_folder", spy_removable_folder)
    chain_routes = [(node, 0, node, node - 1) for node in range(1, 1001)]
    routes = sorted_rows(hops.hops_to_hub(spark.range(1003), edges))
    assert routes == [(0, 0, 0, None), *chain_routes, (1001, 0, 1, 0), (1002, 0, 1, 0)]
    assert (
        len(folders) < 30
        and sum(filesystem.exists(spark, folder) for folder, _ in folders) == 1
    )


def test_pagerank_and_hops_iterations_do_not_shuffle_edges(spark, no_broadcasts):
    def check_bucketed_scans(df) -> list[str]:
        """Assert that no file scan is shuffled or sorted before its join, and return the bucketed scans."""
        narrow_ops_pattern = r"(?:.*(?:Project|Filter|ColumnarToRow).*\n)*"
        plan = get_physical_plan(df)
        assert not re.search(
            rf"(?:Exchange|Sort) .*\n{narrow_ops_pattern}.*FileScan", plan
        )
        return re.findall(r"FileScan.*Bucketed: true", plan)

    edges = spark.range(100).selectExpr("id DIV 10 AS source_id", "id AS target_id")
    inflows = spark.range(10).selectExpr("id", "0.1D AS inflow")
    next_inflows = pagerank.compute_next_inflows(
        pagerank.store_adjacency_lists(edges).frame, inflows, F.col("inflow")
    )
    assert len(check_bucketed_scans(next_inflows)) == 1

    shortcuts = edges.selectExpr(
        "source_id",
        "struct(target_id AS id, 1L AS hops, source_id AS next_id) AS target_id",
    )
    routes = spark.range(10).selectExpr(
        "id", "struct(id AS hops, id AS next_id) AS route", "id < 5 AS is_closer"
    )
    assert (
        len(check_bucketed_scans(hops.relax_routes(routes, Adjacency.of(shortcuts))))
        == 2
    )


def test_splits_adjacency_list_of_high_degree_node(spark, no_broadcasts):
    edges = spark.range(600).selectExpr(
        "if(id < 500, 0, id) AS source_id", "id AS target_id"
    )
    graph = Adjacency.of(edges, links_per_list=20)
    assert graph.lists.frame.agg(F.max(F.size("targets"))).first()[0] < 40
    assert sorted_rows(
        graph.send(spark.range(600)).select("id", "target_id")
    ) == sorted_rows(edges)


@pytest.mark.parametrize("members_per_tile", [100, 2_000, 1_000_000])
def test_related_articles_match_sql_for_any_tile_size(
    spark, tmp_path, members_per_tile
):
    rng = random.Random(members_per_tile)
    adjacency_lists = [
        rng.sample(range(150), rng.choice([1, 2, 3, 6, 6, 6, 9, 9, 9, 120]))
        for _ in range(130)
    ]
    adjacency_lists += rng.choices(adjacency_lists, k=20)
    edges = [
        (source, target)
        for source, targets in enumerate(adjacency_lists, start=100)
        for target in targets
    ]
    data_dir = write_graph(tmp_path, 300, edges)
    related = find_related_articles(
        links.link_edges(spark, data_dir), members_per_tile=members_per_tile
    )
    assert_matches_sql(related, links_sql.RELATED_ARTICLES, data_dir)


def test_tiling_shuffles_once_by_list_id(spark, no_broadcasts, shuffle_keys):
    find_related_articles(
        spark.range(100).selectExpr("id DIV 10 AS source_id", "id % 17 AS target_id")
    )
    assert [keys for keys in shuffle_keys if "list_id" in keys] == [("list_id",)]


def test_related_articles_avoid_extra_shuffle_for_singleton_classes(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    ring = [
        (source, (source + offset) % 100)
        for source in range(100, 200)
        for offset in range(3)
    ]
    biclique = [(source, target) for source in (200, 201) for target in (300, 301)]
    related = find_related_articles(
        frame(spark, [*ring, *biclique], "source_id BIGINT, target_id BIGINT")
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(related)
    ring_neighbours = [
        (article_id, rank, related_id, 2)
        for article_id in range(100)
        for rank, related_id in enumerate(
            sorted([(article_id - 1) % 100, (article_id + 1) % 100]), start=1
        )
    ]
    assert sorted_rows(related) == [
        *ring_neighbours,
        (300, 1, 301, 2),
        (301, 1, 300, 2),
    ]


@pytest.mark.parametrize("broadcast_limit", ["1m", "-1"])
def test_related_articles_with_null_endpoints_and_duplicate_edges(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    adjacency_lists = {
        10: [1, 2, 3, None],
        11: [1, 2, 3],
        12: [3, 4, 4],
        13: [3, 4, 5],
        14: [5],
        15: [None],
        None: [1, 2, 6],
    }
    edges = [
        (source, target)
        for source, targets in adjacency_lists.items()
        for target in targets
    ]
    assert sorted_rows(
        find_related_articles(frame(spark, edges, "source_id BIGINT, target_id BIGINT"))
    ) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (2, 1, 1, 2),
        (2, 2, 3, 2),
        (3, 1, 1, 2),
        (3, 2, 2, 2),
        (3, 3, 4, 2),
        # Edges are assumed to be distinct, so the duplicate edge counts twice for its target.
        (4, 1, 3, 3),
    ]


def test_related_articles_scale_to_lists_too_long_for_pairwise_expansion(spark):
    num_targets = 200_000
    edges = spark.range(num_targets).selectExpr(
        "explode(array(-1L, -2L)) AS source_id", "id AS target_id"
    )
    counts = (
        find_related_articles(edges)
        .groupBy("related_id", "shared_sources")
        .count()
        .collect()
    )
    assert sorted(map(tuple, counts)) == [
        *((related_id, 2, num_targets - 1) for related_id in range(5)),
        (5, 2, 5),
    ]


def test_related_articles_scale_to_many_large_overlapping_lists(spark):
    rng = np.random.default_rng(0)
    adjacency_matrix = rng.permuted(
        np.tile(np.arange(30_000) < 20_000, (100, 1)), axis=1
    )
    sources, targets = np.nonzero(adjacency_matrix)
    related = find_related_articles(
        spark.createDataFrame(pa.table({"source_id": ~sources, "target_id": targets}))
    )
    actual, expected = sorted_rows(related), []
    for article_id in range(0, 30_000, 100):
        shared_counts = adjacency_matrix[adjacency_matrix[:, article_id]].sum(
            axis=0
        ) * (np.arange(30_000) != article_id)
        top_ids = np.argsort(-shared_counts, kind="stable")[:5]
        expected += [
            (article_id, rank, related_id, shared_counts[related_id])
            for rank, related_id in enumerate(top_ids, start=1)
        ]
    assert (
        len(actual) == 150_000
        and [row for row in actual if row[0] % 100 == 0] == expected
    )
