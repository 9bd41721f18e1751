"""Tests for partitioning a sparse matrix into tiles."""

import numpy as np
import pytest

from gistmill.learning import tiling
from gistmill.learning.sparse_matrix import project_rows
from gistmill.learning.tiling import AxisStats, grid_shape, store_tiles


@pytest.fixture
def entries(spark):
    return spark.range(3_000).selectExpr(
        "id % 300 AS row", "string(id % 211) AS column", "2 + sin(id * id) AS weight"
    )


def test_vector_replication_grows_at_most_linearly_with_corpus_size():
    def estimate_copies_per_page(num_pages: int) -> float:
        row_stats = AxisStats([(num_pages, 101)], 30_000)
        column_stats = AxisStats([(50_000, num_pages / 500), (num_pages, 1)], num_pages)
        row_blocks, column_blocks = grid_shape(
            row_stats, column_stats, 101 * num_pages, width=32, cores=12
        )
        return (
            row_stats.copies(column_blocks) + column_stats.copies(row_blocks)
        ) / num_pages

    assert (
        max(estimate_copies_per_page(10**power) for power in (7, 8, 9))
        <= estimate_copies_per_page(10**6)
        < 4
    )


def test_oversized_row_is_split_across_tiles():
    row_stats = AxisStats([(1, 3_000_000)], 3_000_000)
    column_stats = AxisStats([(3_000_000, 1)], 1)
    _, column_blocks = grid_shape(row_stats, column_stats, 3_000_000, width=32, cores=1)
    assert 32 * 3_000_000 / column_blocks <= tiling.NUMBERS_PER_TILE


def test_tiles_are_evenly_distributed_across_partitions(
    entries, monkeypatch, configure
):
    monkeypatch.setattr(tiling, "ENTRIES_PER_TILE", 188)
    configure("spark.sql.sources.bucketing.autoBucketedScan.enabled", False)
    assignments = (
        store_tiles(entries, 8)
        .frame.selectExpr("spark_partition_id() AS task", "tile")
        .distinct()
        .collect()
    )
    assert np.ptp(np.bincount([row.task for row in assignments], minlength=8)) <= 1


def test_coordinates_are_independent_of_grid_shape(entries, monkeypatch):
    def compute_abs_coordinates() -> np.ndarray:
        return np.abs(
            [
                row.coordinates
                for row in sorted(project_rows(entries, 3, tolerance=0.25).collect())
            ]
        )

    baseline = compute_abs_coordinates()
    monkeypatch.setattr(tiling, "grid_shape", lambda *_: (5, 7))
    assert compute_abs_coordinates() == pytest.approx(baseline, abs=1e-9)


@pytest.mark.parametrize(
    "shape", [(3, 1), (1, 3), (2, 2)], ids=["whole rows", "whole columns", "both cut"]
)
def test_row_normalized_projection_matches_exact_svd(spark, monkeypatch, shape):
    matrix = np.random.default_rng(0).normal(size=(40, 12)) * np.arange(40)[:, None]
    matrix_entries = [
        (row, column, float(weight)) for (row, column), weight in np.ndenumerate(matrix)
    ]
    entries_df = spark.createDataFrame(
        matrix_entries, "row BIGINT, column BIGINT, weight DOUBLE"
    )
    monkeypatch.setattr(tiling, "grid_shape", lambda *_: shape)
    rows = sorted(project_rows(entries_df, 3, tolerance=0.01, unit_rows=True).collect())
    matrix[1:] /= np.linalg.norm(matrix[1:], axis=1, keepdims=True)
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    assert np.abs([row.coordinates for row in rows]) == pytest.approx(
        np.abs(left_vectors * singular_values)[:, :3], abs=1e-9
    )
