"""Whitening of embeddings along their strongest principal components.

The components are found by Chebyshev-filtered subspace iteration. The covariance
matrix is never built. All that the executors do is a pass over the vectors that
multiplies a thin block of directions by it; the block is small enough for the driver.

1. Some Lanczos steps bound the spectrum from below.
2. A Chebyshev polynomial of the covariance, one pass for each degree, damps
   everything between that bound and the weakest direction of the block.
3. QR and Rayleigh-Ritz turn the block into approximate eigenvectors, with their
   residuals. Steps 2 and 3 repeat until the residuals certify the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.session import scratch_dir

#: Entries are multiplied by this and rounded down, so that sums are exact.
SCALE = 256
#: Directions beside the wanted components; the more there are, the faster these converge.
GUARD = 28
DEGREE = 6
LANCZOS_STEPS = 8
#: A component is certain once its residual is below this share of the largest eigenvalue.
TOLERANCE = 1e-12
MOST_ROUNDS = 500

Multiply = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """What is known of the fitted vectors: their count, sums, variance and strongest components (as columns)."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        """Takes centred vectors to whitened ones; a component without variance gives 0."""
        scale = np.sqrt(self.eigenvalues)
        return self.components * np.divide(1, scale, out=np.zeros_like(scale), where=scale > 0)


def integer_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` with a further column x, the scaled vector in whole numbers.

    Rows whose vector is null, or holds a null or an entry that is not finite, are left out. So
    are vectors of another length than most have (of equally common lengths the larger counts).
    """
    entry = lambda v: v.cast("double")
    broken = F.exists(column, lambda v: v.isNull() | F.isnan(entry(v)) | (F.abs(entry(v)) == float("inf")))
    usable = vectors.filter(F.col(column).isNotNull() & ~broken)
    lengths = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    usable = usable.filter(F.size(column) == (length["length"] if length else 0))
    return usable.withColumn("x", F.transform(column, lambda v: F.floor(entry(v) * SCALE)))


def _sum_of_tasks(vectors: DataFrame, kind: str, of_batch: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Add up what ``of_batch`` gives for the vectors of every batch; ``size`` numbers reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of_batch(b.column("x").flatten().to_numpy().reshape(b.num_rows, -1)) for b in batches if b.num_rows), 0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size, np.int64 if kind == "long" else np.float64)
    total[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return total


def _lower_bound(multiply: Multiply, size: int, rng: np.random.Generator) -> float:
    """A bound below (almost surely) all eigenvalues: the lowest one of some Lanczos steps, less the last residual."""
    basis, diagonal, beside = [np.linalg.qr(rng.standard_normal((size, 1)))[0]], [], []
    for _ in range(min(LANCZOS_STEPS, size)):
        new = multiply(basis[-1])
        diagonal.append((basis[-1].T @ new).item())
        for _ in range(2):  # twice, to stay orthogonal in floating point
            for old in basis:
                new = new - old * (old.T @ new)
        beside.append(float(np.linalg.norm(new)))
        if beside[-1] <= TOLERANCE * max(diagonal):
            break
        basis.append(new / beside[-1])
    found = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1))
    return max(0.0, float(found[0]) - beside[-1])


def _filtered(multiply: Multiply, block: np.ndarray, product: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix applied to ``block``: small on [low, high], 1 at ``top``."""
    centre, half = (high + low) / 2, max((high - low) / 2, TOLERANCE * top)
    first = scale = half / (top - centre)
    last, now = block, (product - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        last, now = now, 2 * (following / half) * (multiply(now) - centre * now) - scale * following * last
        scale = following
    return now


def strongest_components(multiply: Multiply, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix and their eigenvectors, as columns.

    ``multiply`` returns the product of the matrix with a block of ``size`` rows.
    """
    rng = np.random.default_rng(12)
    width, count = min(size, count + GUARD), min(size, count)
    low = _lower_bound(multiply, size, rng)
    block = rng.standard_normal((size, width))
    for _ in range(MOST_ROUNDS):
        block, _ = np.linalg.qr(block)
        product = multiply(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:count]
        if (residuals <= TOLERANCE * values[0]).all():
            # What is left of a zero eigenvalue is rounding.
            return np.where(values[:count] > TOLERANCE * values[0], values[:count], 0.0), block[:, :count]
        block = _filtered(multiply, block, product, min(low, values[-1]), values[-1], values[0])
    raise ArithmeticError("the principal components did not converge")


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit to each distinct vector x of ``vectors`` once; None if there is none."""
    path = scratch_dir(spark, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    example = distinct.first()
    if example is None:
        return None
    size = len(example["x"])
    n, *sums = _sum_of_tasks(distinct, "long", lambda x: np.append(len(x), x.sum(axis=0)), size + 1).tolist()
    mean = np.array([s / n for s in sums])

    def multiply(block: np.ndarray) -> np.ndarray:
        def of_batch(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return _sum_of_tasks(distinct, "double", of_batch, block.size).reshape(block.shape) / n

    variance = float(_sum_of_tasks(distinct, "double", lambda x: np.array([((x - mean) ** 2).sum()]), 1)[0]) / n
    if not size:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    values, found = strongest_components(multiply, size, components)
    fitted = Whitening(n, sums, found, values, variance, 0.0)
    whitened = fitted.projection.T @ multiply(fitted.projection)
    error = float(np.abs(whitened - np.diag(values > 0)).max())
    return Whitening(n, sums, found, values, variance, error)


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """Return key, deviation and whitened (one number for each component) for every row of ``vectors``.

    ``deviation`` is the sum of (n * x - sum of the fitted vectors)^2 over all
    dimensions, exact; it is null where it does not fit 64 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, mean = np.array(fitted.sums, np.int64), np.array([s / fitted.n for s in fitted.sums])
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(sums))
            far = (fitted.n**2 * ((x - mean) ** 2).sum(axis=1)) > 0.999 * 2.0**63
            exact = ((fitted.n * x - sums) ** 2).sum(axis=1)
            white = (x - mean) @ fitted.projection
            bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            columns = [batch.column(key), pa.array(exact, mask=far), pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, [key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, "x").mapInArrow(run, f"`{key}` {kind}, deviation long, whitened array<double>")


def whitened_components(spark: SparkSession, embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Whiten ``embeddings`` (vec_id, embedding): one row for each usable row and component, numbered from 1.

    ``explained`` is the component's share of the whole variance, ``identity_error`` how far the
    whitened vectors' covariance is from the identity. Components without variance
    whiten to 0. Repeated rows come back as often as they are given; other columns
    are ignored. See ``integer_vectors`` for the rows that are left out.
    """
    vectors = integer_vectors(embeddings.select("vec_id", "embedding"))
    fitted = fit_whitening(spark, vectors, components)
    if fitted is None:
        kinds = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], kinds)
    shares = [float(v / fitted.total_variance) if fitted.total_variance else 0.0 for v in fitted.eigenvalues]
    each = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, shares))[F.col("at")].alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
