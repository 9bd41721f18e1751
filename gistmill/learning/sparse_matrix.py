"""Truncated singular value decomposition (SVD) of a distributed sparse matrix.

Uses subspace iteration (Halko, Martinsson and Tropp, 2011). Row and column vectors are both stored as tables, so
either dimension can be arbitrarily large; only their small Gram matrices are collected to the driver. The entries are
partitioned once into a grid of tiles and never shuffled again, so a frequent word's column spans many tiles. If the
grid does not split rows (or columns) across tiles, their vectors need no shuffle either: they are bucketed by tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.learning.tiling import store_tiles, unpack_tile
from gistmill.session import shuffle_partitions
from gistmill.sources.scratch import Stored, store

MAX_PASSES = 50

# Eigenvalues below this fraction of the largest one are treated as rounding error.
_NEGLIGIBLE_EIGENVALUE = 1e-13
_OVERSAMPLING_DIMENSIONS = 22
_MIN_PASSES = 3


class ConvergenceError(RuntimeError):
    """Raised when an iteration fails to converge to the requested tolerance."""


def l2_normalize(vector: Column | str) -> Column:
    """Scale an array to unit L2 norm, leaving zero vectors unchanged."""

    def divide_by_norm(squared_norm: Column) -> Column:
        return F.transform(
            vector,
            lambda x: F.coalesce(F.try_divide(x, F.sqrt(squared_norm)), F.lit(0.0)),
        )

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def project_rows(
    entries: DataFrame,
    count: int,
    tolerance: float,
    *,
    unit_rows: bool = False,
    power: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Project the rows of a ``(row, column, weight)`` matrix onto its ``count`` leading singular vectors.

    Returns ``(row, coordinates)``. The components are orthogonal across rows, and their norms are the singular values
    raised to ``power``. Components beyond the rank of the matrix are zero. Iterates until every component's residual
    is below ``tolerance`` times its singular value and has stopped growing, and raises ``ConvergenceError`` if that
    takes more than ``max_passes``.

    With ``unit_rows``, each row is treated as L2-normalized. The scaling is applied to the row's vector rather than
    its entries, which avoids grouping the entries by row first.
    """
    width = count + _OVERSAMPLING_DIMENSIONS
    matrix = _TiledMatrix(store_tiles(entries, width), dict(entries.dtypes), unit_rows)
    rows = matrix.random_row_vectors(width, seed)
    residual = math.inf
    for num_passes in range(1, max_passes + 1):
        columns = matrix.multiply(rows, "row", "column")
        rows = matrix.multiply(columns, "column", "row")
        # If successive products have norms a and b, the component's residual is sqrt(b^2 - a^2).
        norms_before = columns.lengths[:count]
        norms_after = rows.lengths[:count]
        norm_ratios = np.divide(
            norms_after, norms_before, out=np.ones(count), where=norms_before > 0
        )
        prev_residual = residual
        residual = math.sqrt(max(norm_ratios.max() ** 2 - 1, 0.0))
        if (
            residual <= tolerance**4
            or num_passes >= _MIN_PASSES
            and residual <= min(tolerance, prev_residual)
        ):
            matrix.stored.release()
            return rows.transformed(
                (rows.whitening * rows.lengths**power)[:, :count]
            ).toDF("row", "coordinates")
    raise ConvergenceError(
        f"after {max_passes} passes, a direction still has a relative residual of {residual:.3f}"
    )


@dataclass(frozen=True)
class _VectorTable:
    """A tall-and-skinny matrix stored as a ``(key, tiles, vector)`` table.

    ``lengths`` holds its singular values and ``whitening`` the transform that orthonormalizes it. The ``scale`` column
    is the factor applied to each key's entries. If keys are not split across tiles, the table is bucketed by ``tile``.
    """

    stored: Stored
    lengths: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, width: int) -> Self:
        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (_to_matrix(batch["vector"], width) for batch in batches)
            gram = sum((block.T @ block for block in blocks), np.zeros((width, width)))
            yield pa.record_batch(
                {"cell": np.arange(gram.size), "product": gram.ravel()}
            )

        stored = store(
            df,
            "vectors",
            bucket_by=["tile"] if "tile" in df.columns else [],
            partitioned=True,
        )
        partial_grams = stored.frame.select("vector").mapInArrow(
            compute_partial_gram, "cell BIGINT, product DOUBLE"
        )
        gram = np.zeros((width, width))
        for flat_index, product in (
            partial_grams.groupBy("cell").sum("product").collect()
        ):
            gram.flat[flat_index] = product
        eigvals, eigvecs = np.linalg.eigh(gram)
        singular_values = np.sqrt(
            np.where(eigvals > _NEGLIGIBLE_EIGENVALUE * eigvals[-1], eigvals, 0.0)
        )[::-1]
        return cls(
            stored,
            singular_values,
            eigvecs[:, ::-1] / np.where(singular_values > 0, singular_values, np.inf),
        )

    def at_tiles(self) -> DataFrame:
        """Return ``(tile, key, scale, vector)`` for every tile that needs the vector, co-partitioned with the tiles."""
        df = self.stored.frame
        if "tile" not in df.columns:
            replicated = df.withColumn("tile", F.explode("tiles"))
            df = replicated.repartition(shuffle_partitions(df.sparkSession), "tile")
        return df.select("tile", "key", "scale", "vector")

    def transformed(self, transform: np.ndarray) -> DataFrame:
        @F.arrow_udf("ARRAY<DOUBLE>")
        def apply_transform(vectors: pa.Array) -> pa.Array:
            return _to_list_array(_to_matrix(vectors, len(transform)) @ transform)

        return self.stored.frame.select("key", apply_transform("vector"))


@dataclass(frozen=True)
class _TiledMatrix:
    """A sparse matrix stored as packed entries, bucketed by tile. ``types`` maps entry columns to their Spark types."""

    stored: Stored
    types: dict[str, str]
    unit_rows: bool

    def random_row_vectors(self, width: int, seed: int) -> _VectorTable:
        def aggregate_row_keys(tile: pa.Table) -> pa.Table:
            return _aggregate_tile_keys(tile["tile"][0], unpack_tile(tile), "row")

        vector = F.array(
            *(
                F.xxhash64("key", F.lit(seed), F.lit(index)) / 2.0**63
                for index in range(width)
            )
        )
        row_keys = self.stored.frame.groupBy("tile").applyInArrow(
            aggregate_row_keys, self._key_schema("row")
        )
        return _VectorTable.of(
            self._by_key(row_keys, "row").withColumn("vector", vector), width
        )

    def multiply(
        self, vectors: _VectorTable, source_axis: str, target_axis: str
    ) -> _VectorTable:
        """Multiply the matrix by the orthonormalized ``source_axis`` vectors to get the ``target_axis`` vectors.

        Releases the input ``vectors``.
        """
        entries = self.stored.frame
        whitening = vectors.whitening

        def multiply_tile(tile: pa.Table, source_vectors: pa.Table) -> pa.Table:
            basis = (
                whitening.T
                @ _to_matrix(
                    source_vectors["vector"].combine_chunks(), len(whitening)
                ).T
            )
            basis *= source_vectors["scale"].to_numpy()
            batches = unpack_tile(tile)
            positions = pc.index_in(
                batches[0][source_axis].dictionary,
                source_vectors["key"].combine_chunks(),
            ).to_numpy()
            target_keys = batches[0][target_axis].dictionary
            sums = np.zeros((len(basis), len(target_keys)))
            for batch in batches:
                source_idx = positions[batch[source_axis].indices.to_numpy()].astype(
                    np.intp
                )
                target_idx = batch[target_axis].indices.to_numpy().astype(np.intp)
                weights = batch["weight"].to_numpy()
                for basis_vector, acc in zip(basis, sums):
                    acc += np.bincount(
                        target_idx, weights * basis_vector[source_idx], len(target_keys)
                    )
            return _aggregate_tile_keys(
                tile["tile"][0], batches, target_axis
            ).append_column("vector", _to_list_array(sums.T))

        def elementwise_expr(template: str) -> Column:
            return F.expr(
                f"array({', '.join(map(template.format, range(len(whitening))))})"
            )

        schema = f"{self._key_schema(target_axis)}, vector ARRAY<DOUBLE>"
        partials = (
            entries.groupBy("tile")
            .cogroup(vectors.at_tiles().groupBy("tile"))
            .applyInArrow(multiply_tile, schema)
        )
        summed = self._by_key(
            partials, target_axis, elementwise_expr("sum(vector[{}])").alias("vector")
        )
        product = _VectorTable.of(
            summed.withColumn("vector", elementwise_expr("scale * vector[{}]")),
            len(whitening),
        )
        vectors.stored.release()
        return product

    def _key_schema(self, axis: str) -> str:
        return f"key {self.types[axis]}, tile BIGINT, squares DOUBLE"

    def _by_key(
        self, partials: DataFrame, axis: str, *aggregations: Column
    ) -> DataFrame:
        """Combine per-tile results into one row per key, with its ``tiles`` and ``scale``.

        ``aggregations`` are applied only when keys are split across tiles.
        """
        if self.stored.metrics["whole"][axis]:
            per_key = partials.withColumn("tiles", F.array("tile"))
        else:
            tiles = F.collect_list("tile").alias("tiles")
            squared_norm = F.sum("squares").alias("squares")
            per_key = partials.groupBy("key").agg(tiles, squared_norm, *aggregations)
        should_normalize = F.lit(self.unit_rows and axis == "row") & (
            F.col("squares") > 0
        )
        return per_key.withColumn(
            "scale", F.when(should_normalize, 1 / F.sqrt("squares")).otherwise(1.0)
        ).drop("squares")


def _aggregate_tile_keys(
    tile: pa.Scalar, batches: list[pa.RecordBatch], axis: str
) -> pa.Table:
    """Return ``(key, tile, squares)``: the sum of squared weights for each row or column with entries in the tile."""
    keys = batches[0][axis].dictionary
    partials = (
        np.bincount(
            batch[axis].indices.to_numpy(), batch["weight"].to_numpy() ** 2, len(keys)
        )
        for batch in batches
    )
    return pa.table(
        {"key": keys, "tile": pa.repeat(tile, len(keys)), "squares": sum(partials)}
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )
