"""Whitened vectors by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.runs import stored

BLOCK = 8  # vectors that one pass over the rows multiplies
SMALLEST = 1e-6  # of the largest deviation; components below it are left out
ROUNDING = 3e-8  # of the largest singular value; squares cannot tell less from nothing
CONVERGED = 1e-15
START_SEED = 7


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``part`` makes of a matrix of them. Every task
    adds up its own; the totals of each place are added on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    cells = rows.select("vector").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect())])


def _orthonormal(vectors: np.ndarray, basis: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """What of ``vectors`` is not in the span of ``basis``, as orthonormal vectors
    (without directions of rounding size), and that part itself."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    found = left[:, sizes > CONVERGED * 100 * scale]
    return np.linalg.qr(found - basis @ (basis.T @ found))[0], vectors


def leading_components(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors of a matrix X of many rows,
    largest first, at most ``wanted``.

    ``product(Q)`` gives X'(XQ) from one pass over the rows. Blocks of right vectors V
    and left vectors U are made in turn, each from the product with the last of the
    other side and made orthogonal to all before it. Every left vector is X times a
    short vector, a column of ``left``, so no row of U is ever stored. U'XV is a small
    (block) bidiagonal matrix whose singular values and vectors give those of X."""
    draw = np.random.default_rng(START_SEED)
    right, left, back = (np.empty((dims, 0)) for _ in range(3))  # V, U = X left, X'U
    small, scale = np.empty((0, 0)), 0.0
    new = np.linalg.qr(draw.standard_normal((dims, min(block, dims))))[0]
    while True:
        inside = back.T @ new
        short = new - left @ inside
        squares = product(short)
        again = left.T @ squares
        short, squares, inside = short - left @ again, squares - back @ again, inside + again
        gram = short.T @ squares
        sizes, turn = np.linalg.eigh((gram + gram.T) / 2)
        scale = max(scale, float(sizes[-1]) ** 0.5 if sizes[-1] > 0 else 0.0)
        keep = sizes > (ROUNDING * scale) ** 2
        lengths, turn = np.sqrt(sizes[keep]), turn[:, keep]
        right = np.hstack([right, new])
        left = np.hstack([left, short @ turn / lengths])
        back = np.hstack([back, squares @ turn / lengths])
        small = np.block([[small, inside], [np.zeros((keep.sum(), small.shape[1])), lengths[:, None] * turn.T]])

        rows, values, columns = np.linalg.svd(small, full_matrices=False)
        new, beyond = _orthonormal(back[:, back.shape[1] - keep.sum() :], right, scale)
        open_part = np.abs(beyond @ rows[len(rows) - keep.sum() :, :wanted]).max(initial=0.0)
        if right.shape[1] >= min(dims, wanted) and open_part <= CONVERGED * scale or right.shape[1] >= dims:
            real = values[:wanted] > SMALLEST * scale
            return values[:wanted][real], (right @ columns.T)[:, :wanted][:, real]
        if not new.shape[1]:  # these vectors lead nowhere else: go on in another direction
            new = _orthonormal(draw.standard_normal((dims, min(block, dims - right.shape[1]))), right, 1.0)[0]
        new = new[:, : dims - right.shape[1]]


def whitened(vectors: DataFrame, id_col: str, vector_col: str, components: int = 8) -> DataFrame:
    """Vectors of whole numbers on their principal components, each scaled to
    variance 1.

    Returns a row per vector and component: ``id, component, n, deviation, whitened,
    explained, identity_error``. ``n`` is the number of vectors, ``deviation`` the sum
    over dimensions of (n x - S)^2 with S the sum of all vectors (null if it does not
    fit a long), ``explained`` the component's share of the variance, and
    ``identity_error`` the largest entry of the result's covariance less the identity.

    Null vectors, those with a null component and those of another length than most
    take no part. There are fewer components where the vectors spread in fewer
    directions, and none, hence no rows, where all are equal. Rows that repeat an id
    are rows of their own. Whole numbers make sums and means exact however the rows
    are dealt; the driver holds a few matrices of the vectors' length only."""
    column = F.col(vector_col).cast("array<long>")
    given = vectors.select(F.col(id_col).cast("long").alias("id"), column.alias("vector")).where(~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
    given = stored(given)
    sizes = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    result = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    dims, n = sizes
    rows = given.where(F.size("vector") == dims)
    sums = summed(rows, lambda x: x.sum(0), "long")
    centred = lambda x: (n * x - sums) / n

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = centred(x)
            return (z.T @ (z @ q)).ravel()

        return summed(rows, part, "double").reshape(q.shape)

    deviations, axes = leading_components(product, dims, components)
    found = len(deviations)
    if not found:
        return vectors.sparkSession.createDataFrame([], result)
    project = axes * (n**0.5 / deviations)

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x)
        w = z @ project
        return np.concatenate([[(z * z).sum()], w.sum(0), (w.T @ w).ravel()])

    spread, *rest = summed(rows, moments, "double")
    mean, squares = np.array(rest[:found]) / n, np.array(rest[found:]).reshape(found, found) / n
    error = float(np.abs(squares - np.outer(mean, mean) - np.eye(found)).max())
    explained = deviations**2 / spread

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            away = n * x - sums
            exact, fits = (away * away).sum(1), (away.astype(np.float64) ** 2).sum(1) < 2.0**63
            each = lambda values, kind, mask=None: pa.array(np.repeat(values, found), kind, mask=mask)
            count = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(count), found))),
                    pa.array(np.tile(np.arange(1, found + 1), count), pa.int32()),
                    each(np.full(count, n), pa.int64()),
                    each(exact, pa.int64(), np.repeat(~fits, found)),
                    pa.array((away / n @ project).ravel()),
                    pa.array(np.tile(explained, count)),
                    pa.array(np.full(count * found, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select("id", "vector").mapInArrow(compute, result)
