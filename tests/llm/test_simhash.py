"""Tests for SimHash fingerprinting and BK-tree search against brute-force reference implementations."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gistmill.llm import queries, simhash
from gistmill.llm.bk_trees import build_trees, search_trees
from gistmill.llm.midpoints import link_at_midpoints
from gistmill.llm.simhash import (
    choose_bucket_masks,
    drop_near_duplicates,
    cluster_fingerprints,
)
from gistmill.sources.tables import create_small_table
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    edge_case_texts,
    read_rows,
    collect_row_counts,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: set[int], radius: int = 4
) -> dict[int, frozenset[int]]:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        (pair for pair in pairs if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius),
    )


def find_connected_components(
    fingerprints: set[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {value: frozenset([value]) for value in fingerprints}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints from random walks of up to five bit flips per step, plus a dense cluster around zero."""
    rng, fingerprints = random.Random(count), [0]
    for i in range(count):
        base = (
            0
            if i % 3 == 0
            else rng.getrandbits(64) if i % 20 == 1 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()


def test_fingerprints_and_components_match_brute_force(spark, any_corpus):
    docs = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    clusters = reference_clusters({value for _, value in docs})
    min_doc_ids = {}
    for doc_id, value in sorted(doc for doc in docs if doc[0] is not None):
        min_doc_ids.setdefault(clusters[value], doc_id)
    expected = Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(clusters[value]))
        for doc_id, value in docs
    )
    assert (
        Counter(map(tuple, queries.near_duplicates(spark, any_corpus).collect()))
        == expected
    )


def test_sharding_oversized_buckets_preserves_clusters(spark, no_broadcasts):
    fingerprints = generate_clustered_fingerprints(900)
    clustered = cluster_fingerprints(
        create_small_table(spark, zip(fingerprints), "fingerprint BIGINT"),
        shard_size=16,
    )
    assert dict(clustered.collect()) == {
        value: min(cluster)
        for value, cluster in reference_clusters(set(fingerprints)).items()
    }


def test_heavily_skewed_bucket_skips_tree_replication_and_preserves_clusters(
    spark, monkeypatch
):
    shard_counts = set()
    original_replicate = simhash._sent_to_sibling_shards

    def replicate_spy(trees):
        shard_counts.update(row.shards for row in trees.select("shards").collect())
        return original_replicate(trees)

    monkeypatch.setattr(simhash, "_sent_to_sibling_shards", replicate_spy)
    fingerprints = generate_clustered_fingerprints(900)
    clustered = cluster_fingerprints(
        create_small_table(spark, zip(fingerprints), "fingerprint BIGINT"), shard_size=2
    )
    assert dict(clustered.collect()) == {
        value: min(cluster)
        for value, cluster in reference_clusters(set(fingerprints)).items()
    }
    assert 1 < max(shard_counts) <= 33


@pytest.mark.parametrize("radius", range(5))
def test_midpoint_linking_matches_brute_force_clusters(spark, radius):
    fingerprints = set(generate_clustered_fingerprints(200))
    edges = link_at_midpoints(
        create_small_table(
            spark, zip([*fingerprints, *fingerprints]), "fingerprint BIGINT"
        ),
        radius,
    )
    assert find_connected_components(
        fingerprints, edges.distinct().collect()
    ) == reference_clusters(fingerprints, radius)


def test_bk_tree_radius_search_matches_brute_force():
    values = np.array(generate_clustered_fingerprints(1500)).view(np.uint64)
    roots = np.where(np.arange(len(values)) < 700, 0, 700)
    batches = search_trees(values, build_trees(values, roots), values, roots, 4)
    actual_pairs = sorted(
        pair for probes, nodes in batches for pair in zip(probes, nodes)
    )
    is_match = (np.bitwise_count(values[:, None] ^ values) <= 4) & (
        roots[:, None] == roots
    )
    assert actual_pairs == list(zip(*np.nonzero(is_match)))


@pytest.mark.parametrize(
    "fingerprints, mask_count", [(0, 5), (10**7, 15), (10**10, 35), (10**13, 126)]
)
def test_near_duplicate_fingerprints_share_a_bucket_at_every_corpus_size(
    fingerprints, mask_count
):
    masks = choose_bucket_masks(fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == mask_count
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    docs = with_conflicting_columns(create_documents_df(spark, edge_case_texts() * 2))
    deduplicated = drop_near_duplicates(docs)
    assert collect_row_counts(deduplicated) <= collect_row_counts(docs)
    assert "Exchange hashpartitioning(cast(" not in get_physical_plan(deduplicated)
    expected_ids = [-(2**63), 0, 4, 5, 6, 7, 11, 12, 13, 15, 16, 17, None]
    assert (
        sorted((row.doc_id for row in deduplicated.collect()), key=expected_ids.index)
        == expected_ids
    )
