"""The first principal component of each asset class's return vectors.

With the vectors as rows of ``X``, the factor is the top eigenvector of ``X'X``. It is computed by
block Lanczos iteration: Spark multiplies a block of basis vectors by ``X'X``, and only the product,
one row per trading day, is collected. Orthogonalizing it against the current basis gives the next
block. The iteration therefore terminates, at the latest when the basis spans all trading days.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import Lookup
from quoteloom.operators.returns import return_vectors, flatten_sparse_vectors
from quoteloom.schemas import DOUBLE, LONG, SERIES, SERIES_KEY, record
from quoteloom.scratch import materialize

MAX_DIRECTIONS = 256

# Limit on the total values in one iteration's blocks (64 MB), since they are sent to every task.
_MAX_BASIS_CELLS = 8_000_000
_MAX_MATRIX_CELLS = 4_000_000
# A loading's error is bounded by the factor's angular error, which is bounded by the residual
# divided by the gap between the two largest eigenvalues.
_MAX_ANGLE = 1e-6
_ROUNDING_TOLERANCE = 1e-11


class Basis(NamedTuple):
    """Basis vectors in return space: one row per trading day and one column per vector."""

    days: np.ndarray
    directions: np.ndarray


def market_factors(bars: DataFrame, max_directions: int = MAX_DIRECTIONS) -> DataFrame:
    """Compute each series' factor ``loading`` and its class's ``explained`` variance ratio."""
    vectors = return_vectors(bars)
    factors = _fit(vectors, max_directions)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, series, day_indices, matrix in _iter_dense_matrices(batches, factors):
            loadings = pa.array(matrix @ factors[name].directions[day_indices, 0])
            yield series.select([*SERIES, "returns"]).append_column("loading", loadings)

    loadings = vectors.mapInArrow(
        project, record(SERIES_KEY, returns=LONG, loading=DOUBLE)
    )
    loadings = materialize(loadings, "loadings")
    class_stats = loadings.groupBy("asset_class").agg(
        F.when(F.sum("loading") < 0, -1).otherwise(1).alias("orientation"),
        F.avg(F.expr("loading * loading")).alias("explained"),
    )
    joined = Lookup(class_stats, ["asset_class"]).attach(loadings, ["symbol"])
    return joined.selectExpr(
        *SERIES, "returns", "loading * orientation AS loading", "explained"
    )


class _SearchSubspace:
    """One asset class's Krylov subspace: its basis vectors and their products with ``X'X``."""

    def __init__(self, days: int) -> None:
        self._tried = self._products = np.empty((days, 0))

    def extend(
        self, block: np.ndarray, product: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add a block; return the factor estimate and the next block (empty on convergence)."""
        basis = self._tried = np.hstack([self._tried, block])
        self._products = np.hstack([self._products, product])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ self._products)
        top_eigval = eigvals[-1]
        top_eigvec = eigvecs[:, -1:]
        residual = np.linalg.norm(
            self._products @ top_eigvec - top_eigval * (basis @ top_eigvec)
        )
        if residual <= max(
            _MAX_ANGLE * np.ptp(eigvals[-2:]), _ROUNDING_TOLERANCE * top_eigval
        ):
            return basis @ top_eigvec, block[:, :0]
        next_block, singular_vals, _ = np.linalg.svd(
            product - basis @ (basis.T @ product), False
        )
        next_block = next_block[:, singular_vals > _ROUNDING_TOLERANCE * top_eigval]
        return (
            basis @ top_eigvec,
            np.linalg.qr(next_block - basis @ (basis.T @ next_block)).Q,
        )


def _fit(vectors: DataFrame, max_directions: int) -> dict[str, Basis]:
    blocks = _random_bases(vectors, max_directions)
    factors = {}
    subspaces = {
        name: _SearchSubspace(len(block.days)) for name, block in blocks.items()
    }
    while blocks:
        for name, product in _gram_products(vectors, blocks).items():
            days, block = blocks.pop(name)
            estimate, next_block = subspaces[name].extend(block, product)
            factors[name] = Basis(days, estimate)
            if next_block.size:
                blocks[name] = Basis(days, next_block)
    return factors


def _random_bases(vectors: DataFrame, max_directions: int) -> dict[str, Basis]:
    """Generate random orthonormal starting vectors over each asset class's trading days."""
    calendar = vectors.select("asset_class", F.explode("days").alias("day")).distinct()
    calendar = calendar.limit(_MAX_BASIS_CELLS + 1).toArrow().to_pandas()
    if len(calendar) > _MAX_BASIS_CELLS:
        raise ValueError(
            f"the asset classes have over {_MAX_BASIS_CELLS} trading days together"
        )
    rng, bases = np.random.default_rng(0), {}
    for name, days in calendar.groupby("asset_class")["day"]:
        block_size = min(len(days), max_directions, _MAX_BASIS_CELLS // len(calendar))
        directions = np.linalg.qr(rng.standard_normal((len(days), block_size))).Q
        bases[name] = Basis(np.sort(days.to_numpy()), directions)
    return bases


def _gram_products(
    vectors: DataFrame, bases: dict[str, Basis]
) -> dict[str, np.ndarray]:
    """Multiply each asset class's basis by ``X'X``, summing per partition and then per day."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros_like(basis.directions) for name, basis in bases.items()}
        for name, _, day_indices, matrix in _iter_dense_matrices(batches, bases):
            sums[name][day_indices] += matrix.T @ (
                matrix @ bases[name].directions[day_indices]
            )
        for name, product in sums.items():
            if (nonzero := product.any(axis=1)).any():
                days = bases[name].days[nonzero]
                rows = list(product[nonzero])
                yield pa.record_batch(
                    {"name": [name] * len(days), "day": days, "row": rows}
                )

    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("row")))).alias("row")
    partial_sums = vectors.select("asset_class", "days", "weights").mapInArrow(
        multiply_partition, "name string, day int, row array<double>"
    )
    rows = partial_sums.groupBy("name", "day").agg(total).toArrow().to_pandas()
    products = {name: np.zeros_like(basis.directions) for name, basis in bases.items()}
    for name, group in rows.groupby("name"):
        products[name][np.searchsorted(bases[name].days, group["day"])] = np.stack(
            group["row"]
        )
    return products


def _iter_dense_matrices(
    batches: Iterator[pa.RecordBatch], bases: dict[str, Basis]
) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (asset class, series, calendar indices, dense matrix) in chunks of bounded size."""
    for batch in batches:
        for name, (calendar, _) in bases.items():
            class_batch = batch.filter(pc.equal(batch["asset_class"], name))
            chunk_size = max(1, _MAX_MATRIX_CELLS // len(calendar))
            for start in range(0, class_batch.num_rows, chunk_size):
                series = class_batch.slice(start, chunk_size)
                rows, days, weights = flatten_sparse_vectors(
                    series["days"], series["weights"]
                )
                unique_days, columns = np.unique(days, return_inverse=True)
                matrix = np.zeros((series.num_rows, len(unique_days)))
                matrix[rows, columns] = weights
                yield name, series, np.searchsorted(calendar, unique_days), matrix
