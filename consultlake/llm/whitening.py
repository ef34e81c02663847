"""Whitening of embeddings, with principal components from contour integrals.

The covariance is summed by Spark over all vectors, so only totals of one vector's size squared leave the tasks. Its
eigenvalues are then counted below chosen shifts by inertia, which cuts their range into intervals that hold a few
each. A task per interval solves the covariance shifted to points of a circle around it; the sum over the circle
projects onto the eigenvectors inside, and a Rayleigh-Ritz step takes them apart. An interval is done when it gives
as many components as the inertia counts say, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINTS = 8  # of the upper half of a circle; the lower half mirrors them
PER_INTERVAL = 8
NO_VARIANCE = 1e-10  # share of the total below which an eigenvalue can't be told from zero


def negative_eigenvalues(matrix: np.ndarray) -> int:
    """The number of negative eigenvalues, from the signs of a block elimination (no eigenvalue is computed)."""
    if len(matrix) == 1:
        return int(matrix[0, 0] < 0)
    half = len(matrix) // 2
    top, side = matrix[:half, :half], matrix[:half, half:]
    rest = matrix[half:, half:] - side.T @ np.linalg.solve(top, side)
    return negative_eigenvalues(top) + negative_eigenvalues((rest + rest.T) / 2)


def _above(matrix: np.ndarray, shift: float) -> int:
    """The number of eigenvalues above ``shift``."""
    return len(matrix) - negative_eigenvalues(matrix - shift * np.eye(len(matrix)))


def _clear_cut(matrix: np.ndarray, shift: float) -> tuple[float, int]:
    """A shift at or just above the given one that no eigenvalue touches, and the number of eigenvalues above it."""
    while True:
        try:
            above, below = _above(matrix, shift * (1 + 1e-8)), _above(matrix, shift * (1 - 1e-8))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue of a leading block
            above, below = 0, 1
        if above == below:
            return shift, above
        shift *= 1 + 1.7e-6


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) from the top down that hold the ``wanted`` largest eigenvalues or more.

    An interval holds at most ``PER_INTERVAL``, or those that are nearly equal.
    """
    total = float(np.trace(matrix))
    if total <= 0:
        return []
    low, count = _clear_cut(matrix, total * NO_VARIANCE)
    open_, done, found = [(low, total * 1.001, 0, count)], [], 0
    while open_ and found < wanted:
        low, high, above_high, above_low = open_.pop()
        inside = above_low - above_high
        if inside == 0:
            continue
        if high <= low * 1.0001 or (inside <= PER_INTERVAL and high <= 4 * low):
            done.append((low, high, inside))
            found += inside
            continue
        middle, above = _clear_cut(matrix, (low * high) ** 0.5)
        open_ += [(low, middle, above, above_low), (middle, high, above_high, above)]
    return done


def eigenvectors_in(matrix: np.ndarray, low: float, high: float, count: int, rounds: int = 60) -> np.ndarray:
    """The ``count`` eigenvectors of a symmetric matrix with eigenvalues from ``low`` to ``high``, as columns."""
    size = min(len(matrix), 2 * count + 8)
    basis = np.random.default_rng(7).normal(size=(len(matrix), size))
    radius = (high - low) / 2
    ways = radius * np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    identity, scale, last = np.eye(len(matrix)), np.linalg.norm(matrix), np.inf
    for _ in range(rounds):
        projected = sum((way * np.linalg.solve(((low + high) / 2 + way) * identity - matrix, basis)).real for way in ways)
        span = np.linalg.qr(projected)[0]
        values, turn = np.linalg.eigh(span.T @ matrix @ span)
        basis = span @ turn
        inside = (values > low) & (values < high)
        error = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside]) / scale
        if inside.sum() == count and error < 1e-12 and error >= last / 2:  # as exact as the solves allow
            return basis[:, inside]
        last = error
    raise ArithmeticError(f"{inside.sum()} of {count} components found between {low} and {high}")


def components(vectors: DataFrame, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of ``matrix`` in falling order and their eigenvectors as columns, a task per interval."""
    parts = intervals(matrix, wanted)
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(matrix)  # of one vector's size squared

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low, high, count in zip(frame["low"], frame["high"], frame["count"]):
                yield pd.DataFrame({"vector": list(eigenvectors_in(shared.value, low, high, count).T)})

    rows = spark.createDataFrame(parts, "low double, high double, count int").repartition(len(parts), "low")
    found = np.array([r["vector"] for r in rows.mapInPandas(solve, "vector array<double>").collect()]).T
    # Vectors of neighbouring intervals are set at right angles to each other once more.
    span = np.linalg.qr(found)[0]
    values, turn = np.linalg.eigh(span.T @ matrix @ span)
    order = np.argsort(values)[::-1][:wanted]
    return values[order], (span @ turn)[:, order]


@dataclass
class Whitening:
    """Principal components of ``n`` vectors with the given ``totals`` by dimension."""

    n: int
    totals: list
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.axes / np.sqrt(self.variances))

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        # Whole parts go first: the difference of whole numbers is exact.
        return (vectors - np.array([t // self.n for t in self.totals])) - np.array([t % self.n / self.n for t in self.totals])

    def whitened(self, vector: Column) -> Column:
        """An array of scores of variance 1, one for each component."""

        @F.pandas_udf("array<double>")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(list(self.scores(np.stack(batch.to_list()))) if len(batch) else [], dtype=object)

        return score(vector)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _second_moments(vectors: DataFrame, dims: int, change) -> np.ndarray:
    """Sum of the outer products of ``change(vector)``, of ``dims`` entries, with themselves."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                rows = change(_rows(batch))
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(dims), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for i, row in zip(frame["i"], frame["row"]):
                sums[i] = sums[i] + row if i in sums else row
        if sums:
            yield pd.DataFrame({"i": list(sums), "row": list(sums.values())})

    schema = "i int, row array<double>"
    rows = vectors.mapInArrow(partial, schema).repartition("i").mapInPandas(add_up, schema).collect()
    return np.array([r["row"] for r in sorted(rows, key=lambda r: r["i"])])


def fit_whitening(vectors: DataFrame, vector_col: str, n_components: int = 32) -> Whitening | None:
    """Fit up to ``n_components`` principal components to all vectors of ``vectors``.

    They have to be of one length, without null and non-finite entries. Entries may be whole numbers, whose totals
    are exact, or fractions. Repeated rows count again. Equally large components come in any order, and those
    without variance are left out. None for an empty table.
    """
    vectors = vectors.select(vector_col)
    kind = vectors.schema[0].dataType.elementType.simpleString()
    kind, total_type = ("double", pa.float64()) if kind in ("float", "double") else ("bigint", pa.int64())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _rows(batch).sum(axis=0, dtype=total_type.to_pandas_dtype())
        if n:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "total": pa.array(total, total_type),
                                              "n": pa.array([n] * len(total), pa.int64())})

    totals = (vectors.mapInArrow(sums, f"i int, total {kind}, n bigint").groupBy("i")
              .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").collect())
    if not totals:
        return None
    if len({r["n"] for r in totals}) > 1:
        raise ValueError("vectors of different lengths")
    n, dims = totals[0]["n"], len(totals)
    model = Whitening(n, [r["total"] for r in totals], np.zeros(0), np.zeros((dims, 0)), np.zeros(0))
    covariance = _second_moments(vectors, dims, model.centred) / n
    model.variances, model.axes = components(vectors, covariance, n_components)
    model.explained = model.variances / max(np.trace(covariance), np.finfo(float).tiny)
    if len(model.variances):
        whitened = _second_moments(vectors, len(model.variances), model.scores) / n
        model.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, vector_col: str, keep: list[Column | str]) -> DataFrame:
    """One row for each vector and component: the columns ``keep``, ``component`` (from 1), ``whitened``, ``explained``.

    The columns ``keep`` are passed on as they are. Without a model there are no rows.
    """
    if model is None:
        model = Whitening(1, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
        vectors = vectors.limit(0)
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    scored = vectors.select(*keep, F.posexplode(model.whitened(F.col(vector_col))).alias("_place", "whitened"))
    return scored.select("*", (F.col("_place") + 1).alias("component"), F.get(shares, F.col("_place")).alias("explained")).drop("_place")
