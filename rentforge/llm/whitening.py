"""Whitening of embeddings: principal directions with variances made equal.

The singular values of the centred vectors are found without ever forming their
covariance, which would square the rounding errors:

* every partition reduces its centred rows to a triangle by QR, block by block,
  and triangles are merged a few at a time until one is left;
* Householder reflections turn that triangle into a bidiagonal matrix;
* the differential quotient-difference algorithm with shifts (dqds) finds its
  singular values to high relative accuracy;
* twisted factorisations recover the direction of each wanted value.

Only the last triangle, one row and column per dimension, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentforge.llm.text import written

EPS = np.finfo(float).eps
BLOCK_ROWS = 4096
TRIANGLES_AT_ONCE = 32
# Directions whose deviation is below this share of the largest count as constant.
NO_DEVIATION = 1e-12


# ----- the small bidiagonal problem -----

def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' r V``, and ``V``, by Householder reflections."""
    a, d = r.copy(), r.shape[1]
    v = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for i in range(d):
        u = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < d - 2:
            u = reflector(a[i, i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    floor = max(np.max(diagonal ** 2, initial=0.0), np.max(upper ** 2, initial=0.0)) * EPS ** 4
    if not floor:
        return np.zeros(len(diagonal))
    q, e = np.maximum(diagonal ** 2, floor), upper ** 2
    if q[0] < q[-1]:  # the smallest value is found first, at the lower end
        q, e = _zero_shift(q[::-1], e[::-1])
    found, shifted, retries = [], 0.0, 0
    while len(q) > 1:
        if e[-1] <= EPS ** 2 * (shifted + q[-1]) or e[-1] <= EPS * EPS * q[-2] * 1e-4:
            found.append(shifted + q[-1])
            q, e = q[:-1], e[:-1]
            retries = 0
            continue
        # The smaller value of the last two rows and columns is near the smallest of all.
        a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], np.sqrt(q[-2] * e[-1])
        shift = max(0.0, (a + b) / 2 - np.hypot((a - b) / 2, c)) * (1 - 1e-3) / 4 ** retries if retries < 6 else 0.0
        step = _shifted(q, e, shift)
        if step is None:
            retries += 1
            continue
        (q, e), shifted = step, shifted + shift
    found.append(shifted + q[0])
    return np.sort(np.array(found))[::-1]


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One transform, or None if the shift went past the smallest value."""
    new_q, new_e, d = np.empty(len(q)), np.empty(len(e)), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 1.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def _zero_shift(q: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the same matrix read from its other end."""
    # Reversed, the factors come lower first; one exchange makes them upper again.
    new_q, new_e = q.copy(), e.copy()
    d = q[0]
    for i in range(len(e)):
        new_q[i] = d + e[i]
        new_e[i] = e[i] * q[i + 1] / new_q[i]
        d = d * q[i + 1] / new_q[i]
    new_q[-1] = d
    return new_q, new_e


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of ``B'B`` at ``value``, orthogonal to ``others``.

    ``B'B - value`` is factorised from the top and from the bottom; where the two
    meet with the smallest pivot, the vector is read off by multiplications alone.
    """
    n, tiny = len(diagonal), np.finfo(float).tiny / EPS
    safe = np.where(diagonal == 0, np.sqrt(tiny), diagonal)
    d, low = safe ** 2, upper / safe[:-1]
    down, up = np.empty(n), np.empty(n)                  # pivots from the top, from the bottom
    s, p = np.empty(n), np.empty(n)
    going_down, going_up = np.empty(n - 1), np.empty(n - 1)
    s[0] = -value
    for i in range(n - 1):
        down[i] = s[i] + d[i] or tiny
        going_down[i] = d[i] * low[i] / down[i]
        s[i + 1] = going_down[i] * low[i] * s[i] - value
    down[-1] = s[-1] + d[-1]
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        up[i + 1] = d[i] * low[i] ** 2 + p[i + 1] or tiny
        going_up[i] = low[i] * d[i] / up[i + 1]
        p[i] = p[i + 1] * d[i] / up[i + 1] - value
    up[0] = p[0]
    meeting = s + p + value

    def solve(rhs: np.ndarray, r: int) -> np.ndarray:
        """``x`` with (B'B - value) x = rhs, through the factors that meet in row r."""
        y = rhs.copy()
        for i in range(r):
            y[i + 1] -= going_down[i] * y[i]
        for i in range(n - 2, r - 1, -1):
            y[i] -= going_up[i] * y[i + 1]
        pivots = np.concatenate([down[:r], [meeting[r] or tiny], up[r + 1:]])
        y /= pivots
        for i in range(r - 1, -1, -1):
            y[i] -= going_down[i] * y[i + 1]
        for i in range(r, n - 1):
            y[i + 1] -= going_up[i] * y[i]
        return y

    r = int(np.nanargmin(np.abs(meeting)))
    x = np.zeros(n)
    x[r] = 1.0
    for i in range(r - 1, -1, -1):
        x[i] = -going_down[i] * x[i + 1]
    for i in range(r, n - 1):
        x[i + 1] = -going_up[i] * x[i]
    x /= np.linalg.norm(x)
    # Nearly equal values share one vector at first; a few solves turn it to what the others leave.
    if others and max(abs(o @ x) for o in others) > 1e-12:
        start = np.random.default_rng(len(others)).normal(size=n)
        for _ in range(4):
            for o in others * 2:
                start -= (o @ start) * o
            start = solve(start / np.linalg.norm(start), r)
            start /= np.abs(start).max()
        for o in others * 2:
            start -= (o @ start) * o
        x = start / np.linalg.norm(start)
    return x


def principal_directions(triangle: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest squared singular values of a triangle and their right vectors, as rows."""
    d = triangle.shape[1]
    scale = np.abs(triangle).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((0, d))
    diagonal, upper, v = bidiagonalise(triangle / scale)
    values = dqds(diagonal, upper)
    values = values[:k][values[:k] > NO_DEVIATION ** 2 * values[0]]
    vectors: list[np.ndarray] = []
    for value in values:
        vectors.append(twisted_vector(diagonal, upper, value, vectors) if d > 1 else np.ones(1))
    directions = np.array(vectors) @ v.T
    # Either sign would do; the largest entry is made positive, so that runs agree.
    largest = np.abs(directions).argmax(axis=1)
    return values * scale ** 2, directions * np.sign(directions[np.arange(len(values)), largest])[:, None]


# ----- over all vectors -----

@dataclass
class Whitening:
    """``n`` fitted vectors with their ``sums``, and the directions with their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions.T / np.sqrt(self.variances)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column whose lists have one length."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def steps(df: DataFrame, vector_col: str, out_col: str, per_unit: int = 256) -> DataFrame:
    """Vectors rounded down to whole steps, ``per_unit`` to one.

    Rows are left out if the vector is null or empty, holds a null, NaN or infinite
    entry, or has another length than most vectors (the longest of equally frequent
    lengths counts).
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    sound = df.where(F.coalesce(F.forall(vector_col, finite), F.lit(False)) & (F.size(vector_col) > 0))
    lengths = sound.groupBy(F.size(vector_col).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * per_unit))
    return sound.where(F.size(vector_col) == (lengths["d"] if lengths else 0)).withColumn(out_col, whole)


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int) -> Whitening | None:
    """Learn whitening from a one-column frame of whole-number vectors, each distinct one counted once.

    None if there is no vector. Directions without any deviation are left out.
    """
    name = vectors.columns[0]
    fitted = written(spark, vectors.select(name).distinct(), "distinct-vectors")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict({"n": [len(batch)], "s": [matrix(batch.column(0)).sum(axis=0)]})

    sums = (fitted.mapInArrow(add_up, "n long, s array<long>").select("n", F.posexplode("s").alias("at", "s"))
            .groupBy("at").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("at").collect())
    if not sums:
        return None
    n, totals = sums[0]["n"], np.array([r["s"] for r in sums])
    mean, d = totals / n, len(totals)

    def to_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        triangle = np.zeros((0, d))
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = matrix(batch.column(0).slice(at, BLOCK_ROWS)) - mean
                triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_pydict({"r": [triangle.ravel()]})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.asarray(r).reshape(-1, d) for r in pdf["r"]])
        return pd.DataFrame({"r": [np.linalg.qr(stacked, mode="r").ravel()]})

    triangles = written(spark, fitted.mapInArrow(to_triangles, "r array<double>"), "triangles")
    while triangles.count() > TRIANGLES_AT_ONCE:
        groups = -(-triangles.count() // TRIANGLES_AT_ONCE)
        dealt = triangles.withColumn("g", F.monotonically_increasing_id() % groups)
        triangles = written(spark, dealt.groupBy("g").applyInPandas(merge, "r array<double>"), "triangles")
    rows = np.vstack([np.array(r["r"]).reshape(-1, d) for r in triangles.collect()])
    triangle = np.linalg.qr(np.vstack([rows, np.zeros((d, d))]), mode="r")
    squares, directions = principal_directions(triangle, components)
    model = Whitening(n, totals, directions, squares / n, float((triangle ** 2).sum() / n))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                z = np.column_stack([np.ones(len(batch)), model.project(matrix(batch.column(0)))])
                yield pa.RecordBatch.from_pydict({"s": [(z.T @ z).ravel()]})

    if len(squares):
        inner = (fitted.mapInArrow(products, "s array<double>").select(F.posexplode("s").alias("at", "s"))
                 .groupBy("at").agg(F.sum("s").alias("s")).orderBy("at").collect())
        inner = np.array([r["s"] for r in inner]).reshape(len(squares) + 1, -1) / n
        covariance = inner[1:, 1:] - np.outer(inner[0, 1:], inner[0, 1:])
        model.identity_error = float(np.abs(covariance - np.eye(len(squares))).max())
    return model


def whiten(df: DataFrame, steps_col: str, model: Whitening) -> DataFrame:
    """Add ``deviation`` and ``whitened``, one value per direction.

    ``deviation`` is the exact sum of ``(n * x - sums)^2``; null beyond the range of a long.
    """
    def evaluate(column: pa.Array) -> pa.Array:
        x = matrix(column) if len(column) else np.zeros((0, len(model.sums)), dtype=np.int64)
        off = model.n * x - model.sums
        too_large = (off.astype(float) ** 2).sum(axis=1) > 2.0 ** 62.9
        deviation = pa.array((off * off).sum(axis=1), mask=too_large)
        return pa.StructArray.from_arrays([deviation, pa.array(list(model.project(x)), pa.list_(pa.float64()))],
                                          names=["deviation", "whitened"])

    both = F.arrow_udf(evaluate, "deviation long, whitened array<double>")(steps_col)
    return df.withColumn("_white", both).withColumns({c: F.col("_white")[c] for c in ("deviation", "whitened")}).drop("_white")
