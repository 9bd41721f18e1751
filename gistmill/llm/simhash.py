"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no further cost. The bits are then split into more blocks
than the maximum Hamming distance. Two fingerprints within that distance differ in at most that many blocks, so they
share a *bucket* for at least one combination of blocks. Each bucket is a single shard or, if oversized, several shards
of bounded size, with one BK-tree per shard.

Each tree is replicated only to the shards of its own bucket, since no other fingerprints need it. This uses a join,
because a broadcast variable would route every fingerprint through the driver. The search is exact. Matches are reduced
to a spanning forest within each task, so a dense cluster is never expanded into all of its pairs.

Replicating trees would take quadratic work in a skewed bucket that holds a large share of the corpus. Such buckets use
midpoint linking instead, which gives the same result and keeps the work per fingerprint bounded.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gistmill.graph.components import label_components
from gistmill.llm.bk_trees import build_trees, search_trees
from gistmill.llm.midpoints import link_at_midpoints, midpoints_per_value
from gistmill.llm.rows import unwrap_columns, iter_utf8_bytes, wrap_columns
from gistmill.llm.words import Words
from gistmill.operators.joins import lookup_join
from gistmill.operators.ordering import top_per_group
from gistmill.session import shuffle_partitions
from gistmill.sources.scratch import Stored, store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 1024

_RANK_TYPE = "STRUCT<lacks_id: BOOLEAN, doc_id: BIGINT, version: BIGINT>"

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535

# The block count grows until buckets of unrelated fingerprints shrink to about this size, or replication hits its cap.
_TARGET_BUCKET_SIZE = 128
_MAX_BUCKETS_PER_FINGERPRINT = 128

# Per fingerprint, searching one more shard of its bucket costs about as much as visiting this many midpoints.
_MIDPOINTS_PER_SHARD = 64


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a BIGINT: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than one shingle is
    treated as a single shingle. Nulls and texts without words have a fingerprint of zero.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(Words(text.lower()), shingle_words)
            for text in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest id
    in the connected component. Rows with a null id are clustered like any other; a component that contains only such
    rows has a null ``component_id``.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = store(docs.select("doc_id", fingerprint), "fingerprints").frame
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    clusters = cluster_fingerprints(min_ids, max_distance)
    labelled = lookup_join(
        clusters,
        clusters.groupBy("group").agg(F.min("first").alias("component_id")),
        "group",
    )
    labels = labelled.select("fingerprint", "component_id")
    return lookup_join(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the text.
    """
    # Casting the rank to its stored type up front avoids a cast in the join, so the rows are shuffled only once.
    rank = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(_RANK_TYPE)
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    min_ranks = (
        docs.select(rank.alias("rank"), fingerprint)
        .groupBy("fingerprint")
        .agg(F.min("rank").alias("rank"))
    )
    ranks_to_keep = (
        cluster_fingerprints(min_ranks, max_distance)
        .groupBy("group")
        .agg(F.min("rank").alias("rank"))
    )
    deduplicated = top_per_group(
        wrap_columns(docs, rank=rank), "rank", ["rank"], 1, "repeat"
    )
    return unwrap_columns(deduplicated.join(ranks_to_keep.hint("merge"), "rank"), docs)


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add ``group``, the smallest ``fingerprint`` in each row's connected component. Fingerprints must be distinct."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63 bits")
    distinct = store(df, "distinct-fingerprints")
    trees = _build_shard_trees(
        distinct.frame, choose_bucket_masks(distinct.rows, max_distance), shard_size
    )
    searches = trees.frame.select("values", "parents", F.col("values").alias("probes"))
    max_shards = trees.metrics["shards"] or 0
    max_siblings = midpoints_per_value(max_distance) // _MIDPOINTS_PER_SHARD
    siblings = F.col("shards") - 1
    if max_shards > 1:
        searches = searches.unionByName(
            _sent_to_sibling_shards(
                trees.frame.filter(siblings.between(1, max_siblings))
            )
        )
    edges = searches.mapInArrow(
        partial(_find_spanning_edges, radius=max_distance),
        "source_id BIGINT, target_id BIGINT",
    )
    if max_shards - 1 > max_siblings:
        skewed = trees.frame.filter(siblings > max_siblings).select(
            F.explode("values").alias("fingerprint")
        )
        edges = edges.unionByName(link_at_midpoints(skewed, max_distance))
    components = label_components(distinct.frame, "fingerprint", edges)
    distinct.release()
    trees.release()
    return components.select(*df.columns, F.col("component_id").alias("group"))


def choose_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Choose bit masks, scaled to the corpus size, so fingerprints within ``max_distance`` match under at least one."""
    masks = []
    for block_count in range(max_distance + 1, 65):
        blocks = [
            sum(1 << bit for bit in range(block, 64, block_count))
            for block in range(block_count)
        ]
        candidate_masks = [
            sum(subset) for subset in combinations(blocks, block_count - max_distance)
        ]
        if masks and len(candidate_masks) > _MAX_BUCKETS_PER_FINGERPRINT:
            break
        masks = candidate_masks
        if num_fingerprints <= _TARGET_BUCKET_SIZE << masks[-1].bit_count():
            break
    return masks


def _compute_fingerprint(words: Words, shingle_words: int) -> bytes:
    length = min(shingle_words, len(words))
    num_shingles = len(words) - length + 1 if length else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = words.phrases(
            np.arange(start, min(start + _SHINGLE_BATCH_SIZE, num_shingles)), length
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _build_shard_trees(df: DataFrame, masks: list[int], shard_size: int) -> Stored:
    """Build one BK-tree row per shard, holding its sorted ``values`` and the index of each value's parent."""
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64))
    masked = df.select("fingerprint", F.explode(signed_masks).alias("mask"))
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    bucketed = masked.select(bucket.alias("bucket"), "fingerprint")
    shard_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    oversized_buckets = store(
        shard_counts.filter(F.col("shards") > 1), "crowded-buckets"
    )
    with_shard_counts = lookup_join(
        bucketed, oversized_buckets, "bucket", "left"
    ).fillna({"shards": 1})
    sharded = with_shard_counts.withColumn(
        "shard", F.pmod(F.xxhash64("fingerprint"), F.col("shards"))
    )
    grouped = sharded.repartition(
        shuffle_partitions(df.sparkSession), "bucket", "shard"
    ).groupBy("bucket", "shard")
    shards = grouped.agg(
        F.max("shards").alias("shards"),
        F.sort_array(F.collect_list("fingerprint")).alias("values"),
    )
    with_parents = shards.withColumn(
        "parents", F.arrow_udf(_compute_parent_indices, "array<int>")("values")
    )
    trees = store(with_parents, "bk-trees", shards=F.max("shards"))
    oversized_buckets.release()
    return trees


def _sent_to_sibling_shards(trees: DataFrame) -> DataFrame:
    """Join each tree to the fingerprints of every later shard in its bucket. Each shard pair has its own join key."""
    later = F.explode(F.sequence(F.col("shard") + 1, F.col("shards") - 1)).alias(
        "receiver"
    )
    replicas = trees.filter(F.col("shard") + 1 < F.col("shards")).select(
        "bucket", "shard", later, "values", "parents"
    )
    receivers = trees.filter(F.col("shard") > 0).withColumnsRenamed(
        {"shard": "receiver", "values": "probes"}
    )
    earlier = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("receiver") - 1)
    ).alias("shard")
    join_keys = ["bucket", "shard", "receiver"]
    num_partitions = shuffle_partitions(trees.sparkSession)
    probes = receivers.select("bucket", earlier, "receiver", "probes").hint("merge")
    return (
        replicas.repartition(num_partitions, *join_keys)
        .join(probes, join_keys)
        .select("values", "parents", "probes")
    )


def _flatten_with_root_indices(
    lists: pa.ListArray, trees: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and, for each, the index of its row's root in the flattened trees."""
    roots = trees.offsets.to_numpy()[:-1] - trees.offsets[0].as_py()
    return lists.flatten().to_numpy().view(np.uint64), np.repeat(
        roots, lists.value_lengths().to_numpy()
    )


def _compute_parent_indices(shards: pa.Array) -> pa.Array:
    values, roots = _flatten_with_root_indices(shards, shards)
    offsets = shards.offsets.to_numpy() - shards.offsets[0].as_py()
    return pa.ListArray.from_arrays(
        offsets, (build_trees(values, roots) - roots).astype(np.int32)
    )


def _find_spanning_edges(
    searches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each matched fingerprint to the smallest one in its connected component within the batch."""
    for batch in searches:
        values, roots = _flatten_with_root_indices(batch["values"], batch["values"])
        probes, probe_roots = _flatten_with_root_indices(
            batch["probes"], batch["values"]
        )
        parents = batch["parents"].flatten().to_numpy().astype(np.int64) + roots
        fingerprints, indices = np.unique(
            np.concatenate([values, probes]).view(np.int64), return_inverse=True
        )
        labels = np.arange(len(fingerprints))
        for probe, node in search_trees(values, parents, probes, probe_roots, radius):
            labels = _union_components(
                labels, indices[len(values) + probe], indices[node]
            )
        is_child = fingerprints != fingerprints[labels]
        yield pa.record_batch(
            {
                "source_id": fingerprints[is_child],
                "target_id": fingerprints[labels[is_child]],
            }
        )


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the sets of ``left`` and ``right`` pairwise, and return the smallest member of each element's set."""
    while (disjoint := labels[left] != labels[right]).any():
        left = labels[left[disjoint]]
        right = labels[right[disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
