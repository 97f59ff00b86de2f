"""Whitening of embeddings: directions in which all vectors together have unit variance.

Each task reduces its centred rows to a small triangle by QR, block after block, and the triangles
are reduced to one in the same way. That triangle has the singular values and right singular vectors
of all rows. It is made bidiagonal by Householder reflections; the dqds algorithm then finds each
singular value to high relative accuracy, and a twisted factorisation the direction that belongs to
it. The covariance matrix itself, which would square the rounding errors, is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.sources import scan_table

COMPONENTS = 32
STEPS = 64  # steps per unit of an entry
OFFSET = 1_000_000

BLOCK_ROWS = 8192
MERGED = 64  # triangles that a task reduces to one
EPS = np.finfo(float).eps
SHIFTS = [1 - 4 * EPS, 0.9, 0.5, 0.1, 0.0]  # parts of the estimated smallest value that dqds tries in turn


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of a bidiagonal B with matrix = U B Vᵀ; the matrix is square."""
    a, n = matrix.copy(), len(matrix)
    v = np.eye(n)

    def reflect(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(u)
        return u / norm if norm else u

    for k in range(n):
        u = reflect(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < n:
            u = reflect(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling, by dqds."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), [*(upper**2).tolist(), 0.0], 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        tried = 0
        while q:
            n = len(q)
            cut = next((i for i in range(n - 2, -1, -1) if e[i] <= EPS**2 * (shifted + min(q[i], q[i + 1])) or e[i] < 1e-290), None)
            if n == 1 or cut == n - 2:
                found.append(q.pop() + shifted)
                e = [*e[: n - 2], 0.0]
                continue
            if cut is not None:
                blocks.append((q[: cut + 1], [*e[:cut], 0.0], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # a shift just below the smallest value converges fast; one above it makes a quotient negative and is taken back
            shift = _estimate(q, e) * SHIFTS[tried]
            new_q, new_e, d = [], [], q[0] - shift
            for i in range(n - 1):
                if d < 0:
                    break
                new_q.append(d + e[i])
                ratio = q[i + 1] / new_q[i]
                new_e.append(e[i] * ratio)
                d = d * ratio - shift
            if d < 0:
                tried += 1
                continue
            q, e, shifted, tried = [*new_q, d], [*new_e, 0.0], shifted + shift, 0
    return np.sort(np.maximum(found, 0.0))[::-1]


def _estimate(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows and columns of BᵀB, which the smallest one approaches."""
    a, b, c = q[-2] + (e[-3] if len(q) > 2 else 0.0), q[-1] + e[-2], q[-2] * e[-2]
    return max((a * b - c) / ((a + b) / 2 + np.hypot((a - b) / 2, np.sqrt(c))), 0.0)


def singular_directions(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix as columns, by twisted factorisations.

    BᵀB less a squared singular value is factorised from both ends; the ends meet where the remaining
    pivot is smallest, and the vector is solved from there outwards. Of values too close to tell apart,
    each takes another meeting point, and their vectors are made orthogonal.
    """
    n, scale = len(diagonal), max(float(np.abs(diagonal).max(initial=0)), float(np.abs(upper).max(initial=0)), 1e-150)
    a = np.where(np.abs(diagonal) < EPS * scale, EPS * scale, diagonal)
    d, low, tiny = a**2, upper / a[:-1], (EPS * scale) ** 2 * EPS
    vectors: list[np.ndarray] = []
    for number, square in enumerate(squares):
        down, up = np.empty(n), np.empty(n)
        from_top, from_end = np.zeros(n), np.zeros(n)
        s, p = -square, d[-1] - square
        for i in range(n):
            down[i] = s
            if i < n - 1:
                pivot = s + d[i] or tiny
                from_top[i] = d[i] * low[i] / pivot
                s = from_top[i] * low[i] * s - square
        for i in range(n - 1, -1, -1):
            up[i] = p
            if i:
                pivot = d[i - 1] * low[i - 1] ** 2 + p or tiny
                from_end[i - 1] = d[i - 1] * low[i - 1] / pivot
                p = p * d[i - 1] / pivot - square
        close = [v for v, other in zip(vectors, squares, strict=False) if abs(other - square) <= 1e-6 * other]
        best = None
        for meet in np.argsort(np.abs(down + up + square))[: 1 + 4 * len(close)]:
            z = np.zeros(n)
            z[meet] = 1.0
            for i in range(meet - 1, -1, -1):
                z[i] = -from_top[i] * z[i + 1]
            for i in range(meet, n - 1):
                z[i + 1] = -from_end[i] * z[i]
            z /= np.linalg.norm(z)
            rest = z
            for _ in range(2):
                for v in close:
                    rest = rest - (v @ rest) * v
            left = np.linalg.norm(rest)
            if best is None or left > 2 * best[0]:
                best = left, rest / (left or 1.0)
            if best[0] > 0.1:
                break
        vectors.append(best[1])
    return np.array(vectors).reshape(len(squares), n).T


@dataclass(frozen=True)
class Whitening:
    """What all vectors have in common. ``sums`` are exact; ``directions`` are columns."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times each entry's distance from its mean, exact."""
        return x * self.n - np.array(self.sums, np.int64)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.n) @ self.directions / np.sqrt(self.variances)


def _integers(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(entries * STEPS).astype(np.int64) + OFFSET).reshape(len(column), -1)


def _triangles(rows: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    triangle = None
    for block in rows:
        triangle = np.linalg.qr(block if triangle is None else np.vstack([triangle, block]), mode="r")
    if triangle is not None:
        yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["r"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield _integers(batch.column(0).slice(start, BLOCK_ROWS))


def _sum_of(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str, size: int) -> np.ndarray | list[int]:
    """Sum over all rows of an array made from each block; tasks send one number per place of the array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((values(block) for block in _blocks(batches)), np.zeros(size, np.int64 if kind == "long" else float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    found = rows.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    by_place = {row.place: row.value for row in found}
    return [by_place.get(i, 0) for i in range(size)]


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of ``vectors``, a column of arrays of equal length without gaps; None if there are none.

    Directions without variance are left out, as nothing can scale them to one.
    """
    first = vectors.first()
    if first is None:
        return None
    size = len(first[0])
    *sums, n = _sum_of(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long", size + 1)
    if not size:
        return Whitening(n, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = np.array(sums, np.int64)
    centred = lambda batches: _triangles((x * n - mean) / n for x in _blocks(batches))
    parts = vectors.rdd.getNumPartitions()
    triangles = vectors.mapInArrow(centred, "r binary")
    merge = lambda batches: _triangles(np.frombuffer(r.as_py()).reshape(-1, size) for batch in batches for r in batch.column(0))
    while parts > 1:
        parts = -(-parts // MERGED)
        triangles = triangles.repartition(parts).mapInArrow(merge, "r binary")
    r = np.frombuffer(triangles.first().r).reshape(-1, size)
    square = np.zeros((size, size))
    square[: len(r)] = r  # fewer rows than entries leave a wide triangle
    diagonal, upper, v = bidiagonal(square)
    squares = squared_singular_values(diagonal, upper)
    wanted = squares[: components][squares[:components] > (size * EPS) ** 2 * max(squares[0], 1e-300) * 1e4]
    return Whitening(n, sums, v @ singular_directions(diagonal, upper, wanted), wanted / n, float((r**2).sum() / n))


def usable(vector: Column) -> Column:
    """True for vectors that are there and have only finite entries."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each usable vector in whitened coordinates: a row per vector and component, numbered from 1.

    Entries are first rounded down to 1/64. ``deviation`` is the exact squared distance from the mean
    times n squared, ``explained`` the component's share of the variance, and ``identity_error`` how
    far the whitened vectors' covariance, measured over all of them, is from the identity.

    Vectors that are NULL, or hold NULL, NaN or infinite entries, are left out, and so are those with
    another length than most (of equally many, the longest stay). Repeated rows count each time.
    Components without variance have no rows, so equal vectors, one vector and empty tables give none.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"`{key}` {dict(rows.dtypes)['key']}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = rows.filter(F.size("vector") == (common.size if common else 0))
    found = learn_whitening(rows.select("vector"), components) if common else None
    k = len(found.variances) if found else 0
    if not k:
        return spark.createDataFrame([], schema)
    model = spark.sparkContext.broadcast(found)
    moments = lambda x: (lambda w: np.append(w.sum(axis=0), w.T @ w))(model.value.whitened(x))
    measured = np.array(_sum_of(rows.select("vector"), moments, "double", k + k * k)) / found.n
    covariance = measured[k:].reshape(k, k) - np.outer(measured[:k], measured[:k])
    error = float(np.abs(covariance - np.eye(k)).max())

    @F.arrow_udf("struct<deviation:string,whitened:array<double>>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = _integers(batch)
            far = model.value.deviations(x)
            exact = far.astype(object) if np.abs(far).max(initial=0) ** 2 > 2**62 / far.shape[1] else far
            whitened = model.value.whitened(x)
            yield pa.StructArray.from_arrays(
                [pa.array([str(d) for d in (exact**2).sum(axis=1)], pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * k), pa.array(whitened.ravel()))], ["deviation", "whitened"])

    explained = F.array(*[F.lit(float(v / found.total_variance)) for v in found.variances])
    out = rows.select("key", project("vector").alias("p")).select("key", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return out.select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
                      F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", F.get(explained, "at").alias("explained"),
                      F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in whitened coordinates. A deviation too large for a long is NULL."""
    whitened = whiten(scan_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
