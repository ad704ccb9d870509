"""Extract the leading common factors from the returns of all symbols.

The factors are the right singular vectors of the symbol-by-date returns matrix ``X``. The number of
symbols is unbounded but the number of dates is not, so ``X`` stays on the executors. Only products
with ``X'X``, which have one row per date, are aggregated and collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, size

from pricebars.functions.ragged import align_to_calendar
from pricebars.operators.daily import get_daily_returns, pack_histories
from pricebars.sources.scratch import materialize

OVERSAMPLING_VECTORS = 29
TOLERANCE = 1e-6

# Eigenvalues below this fraction of the largest are rounding noise from a rank-deficient matrix.
MIN_EIGENVALUE = 1e-12

_ROWS_PER_BLOCK = 512


def compute_factor_loadings(
    bars: DataFrame, num_factors: int = 3, min_returns: int = 60
) -> DataFrame:
    """Compute each symbol's ``loading`` on each factor, and the factor's ``variance_share``.

    Returns are clipped and uncentred, with missing values filled with 0. Each factor's sign is
    chosen so that its loadings have a non-negative sum.
    """
    histories = pack_histories(get_daily_returns(bars, clipped=True), "return_1d")
    matrix = materialize(histories.filter(size("date") >= min_returns), "returns")
    date_stats = (
        matrix.select(inline(arrays_zip("date", "return_1d")))
        .groupBy("date")
        .agg(
            F.sum("return_1d").alias("sum"),
            F.sum(col("return_1d") ** 2).alias("squares"),
        )
        .toArrow()
        .sort_by("date")
    )
    calendar = date_stats["date"].to_numpy()
    sum_squares = date_stats["squares"].to_numpy().sum()
    schema = "symbol string, factor int, loading double, variance_share double"
    if sum_squares == 0:
        return bars.sparkSession.createDataFrame([], schema)

    eigvals, eigvecs = _compute_top_eigenpairs(matrix, calendar, num_factors)
    eigvecs = eigvecs * np.where(date_stats["sum"].to_numpy() @ eigvecs < 0, -1, 1)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, returns in _iter_dense_blocks(batches, calendar):
            symbol_idx, factor_idx = np.indices(
                (len(block), len(eigvals)), np.int32
            ).reshape(2, -1)
            yield pa.record_batch(
                {
                    "symbol": block["symbol"].take(symbol_idx),
                    "factor": factor_idx + 1,
                    "loading": (returns @ eigvecs).ravel(),
                    "variance_share": eigvals[factor_idx] / sum_squares,
                }
            )

    return matrix.mapInArrow(compute_loadings, schema)


def _compute_top_eigenpairs(
    matrix: DataFrame, calendar: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenvalues and eigenvectors of ``X'X`` by block Krylov iteration.

    Each pass over the data extends the basis by one block of vectors (Musco and Musco, 2015).
    Iteration stops when all relative residuals are below ``TOLERANCE`` or the basis spans all
    dates.
    """
    basis = products = np.empty((len(calendar), 0))
    block = np.random.default_rng(0).standard_normal(
        (len(calendar), k + OVERSAMPLING_VECTORS)
    )
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        block = _multiply_by_gram_matrix(matrix, calendar, new_vectors)
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, block])

        eigvals, coeffs = np.linalg.eigh(basis.T @ products)
        top_k = np.flatnonzero(eigvals > MIN_EIGENVALUE * eigvals[-1])[::-1][:k]
        eigvals, coeffs = eigvals[top_k], coeffs[:, top_k]
        residuals = (
            np.linalg.norm(products @ coeffs - basis @ coeffs * eigvals, axis=0)
            / eigvals
        )
        if residuals.max() < TOLERANCE or basis.shape[1] == len(calendar):
            return eigvals, basis @ coeffs


def _multiply_by_gram_matrix(
    matrix: DataFrame, calendar: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute ``X'X @ vectors`` by summing the partial products from each partition."""
    names = [f"v{index}" for index in range(vectors.shape[1])]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(vectors)
        for _, returns in _iter_dense_blocks(batches, calendar):
            product += returns.T @ (returns @ vectors)
        yield pa.record_batch([np.arange(len(calendar)), *product.T], ["day", *names])

    schema = ", ".join(["day bigint", *(f"{name} double" for name in names)])
    sums = (
        matrix.mapInArrow(multiply, schema)
        .groupBy("day")
        .sum(*names)
        .toArrow()
        .sort_by("day")
    )
    return np.column_stack(sums.columns[1:])


def _iter_dense_blocks(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            block = batch.slice(start, _ROWS_PER_BLOCK)
            yield block, align_to_calendar(block["date"], block["return_1d"], calendar)
