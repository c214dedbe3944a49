"""Whitening of vectors: uncorrelated components of unit variance.

Tasks add up the covariance of the centred vectors.  Only that matrix, as large as a vector is
long squared, reaches the driver, which finds its leading components: Householder reflections
make it tridiagonal, bisection on Sturm counts finds the largest eigenvalues, and inverse
iteration their vectors, made orthogonal to those of eigenvalues close by.  The components are
broadcast and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import table
from oficina.llm.vectors import matrix

COMPONENTS = 8
#: Eigenvalues nearer than this, against the size of the matrix, share a cluster.
CLUSTER = 1e-3
#: A component with less variance than this, against the largest, has none but rounding errors.
LEAST_VARIANCE = 1e-13


class Moments(NamedTuple):
    n: int
    total: list[int | float]
    covariance: np.ndarray


class Whitening(NamedTuple):
    moments: Moments
    variances: np.ndarray
    #: One component in each column.
    components: np.ndarray


def moments(vectors: DataFrame, column: str) -> Moments:
    """Number, sums and covariance (divisor n) of equally long vectors, centred before they are multiplied."""
    place = vectors.select(F.posexplode(column).alias("at", "value"))
    sums = place.groupBy("at").agg(F.count("*").alias("n"), F.sum("value").alias("total")).orderBy("at").collect()
    if not sums:
        return Moments(0, [], np.zeros((0, 0)))
    n, total = sums[0]["n"], [r["total"] for r in sums]
    mean = np.array([x / n for x in total], dtype=float)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros((len(mean), len(mean)))
        for batch in batches:
            away = matrix(batch.column(0)) - mean
            added += away.T @ away
        i, j = np.triu_indices(len(mean))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(added[i, j])], names=["i", "j", "value"])

    parts = vectors.select(column).mapInArrow(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = parts.toArrow()  # one row for each pair of dimensions
    i, j, covariance = found["i"].to_numpy(), found["j"].to_numpy(), np.zeros((len(mean), len(mean)))
    covariance[i, j] = covariance[j, i] = found["value"].to_numpy() / n
    return Moments(n, total, covariance)


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and Householder vectors of a symmetric matrix."""
    a, reflections = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: the number of eigenvalues below each value of ``at``."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = np.zeros(len(at), dtype=int), np.ones(len(at))
    for d, s in zip(diagonal, np.r_[0.0, side] ** 2):
        pivot = d - at - s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each bisected until doubles can't tell more."""
    reach = np.abs(np.r_[0.0, side]) + np.abs(np.r_[side, 0.0])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    rank = len(diagonal) - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        under = below(diagonal, side, middle) >= rank
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def solve(diagonal: np.ndarray, side: np.ndarray, b: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; ``tiny`` stands for zero pivots."""
    n, x = len(b), b.copy()
    main, up, up2, down = diagonal.copy(), np.r_[side, 0.0], np.zeros(n), side.copy()
    for k in range(n - 1):
        if abs(down[k]) > abs(main[k]):  # the next row becomes the pivot
            main[k], down[k] = down[k], main[k]
            up[k], main[k + 1] = main[k + 1], up[k]
            up2[k], up[k + 1] = up[k + 1], 0.0
            x[k], x[k + 1] = x[k + 1], x[k]
        main[k] = main[k] or tiny
        factor = down[k] / main[k]
        main[k + 1] -= factor * up[k]
        up[k + 1] -= factor * up2[k]
        x[k + 1] -= factor * x[k]
    main[-1] = main[-1] or tiny
    for k in range(n - 1, -1, -1):
        after = up[k] * x[k + 1] if k + 1 < n else 0.0
        x[k] = (x[k] - after - (up2[k] * x[k + 2] if k + 2 < n else 0.0)) / main[k]
    return x


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    k, size = min(k, len(a)), float(np.abs(a).max(initial=0.0))
    if not size:
        return np.zeros(k), np.eye(len(a))[:, :k]
    diagonal, side, reflections = tridiagonal(a / size)
    values, rng, found = leading_values(diagonal, side, k), np.random.default_rng(0), []
    reach = float(np.abs(diagonal).max() + np.abs(side).max(initial=0.0))
    first = 0  # of the cluster
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * reach:
            first = i
        v = rng.standard_normal(len(a))
        for _ in range(5):
            v = solve(diagonal - value, side, v / np.linalg.norm(v), np.finfo(float).eps * reach)
            for _ in range(2):  # twice: the first time leaves rounding errors
                v /= np.linalg.norm(v)
                for u in found[first:]:
                    v -= (u @ v) * u
        found.append(v / np.linalg.norm(v))
    vectors = np.stack(found, axis=1)
    for start in range(len(reflections) - 1, -1, -1):
        v = reflections[start]
        vectors[start + 1:] -= 2 * np.outer(v, v @ vectors[start + 1:])
    return values * size, vectors


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Moments and leading components of all ``vectors``, which hold numbers only and are equally long."""
    found = moments(vectors, column)
    return Whitening(found, *leading_components(found.covariance, components))


def squared_deviation(n: int, total: list[int], rows: np.ndarray) -> list[Decimal]:
    """The exact sum of (n x - total) squared over the dimensions of each integer vector."""
    most = n * (int(np.abs(rows).max(initial=0)) + max(map(abs, total), default=0) // n + 1)
    exact = np.int64 if most * most * max(1, len(total)) < 1 << 63 else object
    away = rows.astype(exact) * n - np.array(total, dtype=exact)
    return [Decimal(int(x)) for x in (away * away).sum(axis=1)]


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened``, the projections on the model's components.

    ``column`` holds whole numbers.  ``deviation`` is the squared distance from the mean, times
    n squared, exactly.  A component without variance gives null.
    """
    (n, total, _), variances, components = model
    varied = variances > LEAST_VARIANCE * variances.max(initial=0.0)
    shared = vectors.sparkSession.sparkContext.broadcast(components / np.sqrt(np.where(varied, variances, 1.0)))
    mean = np.array([x / n for x in total], dtype=float)

    @F.arrow_udf("struct<deviation decimal(38,0), whitened array<double>>")
    def project(lists: pa.Array) -> pa.Array:
        rows = matrix(lists, "i8")
        out = (rows - mean) @ shared.value
        return pa.StructArray.from_arrays(
            [pa.array(squared_deviation(n, total, rows), pa.decimal128(38, 0)),
             pa.array([[x if v else None for x, v in zip(own, varied)] for own in out.tolist()], pa.list_(pa.float64()))],
            names=["deviation", "whitened"])

    return vectors.withColumn("_own", project(column)).select("*", "_own.deviation", "_own.whitened").drop("_own")


def identity_error(whitened: DataFrame, column: str) -> float:
    """The largest absolute entry of the covariance of whitened vectors minus the identity."""
    varied = F.filter(column, lambda x: x.isNotNull())
    covariance = moments(whitened.select(varied.alias("varied")), "varied").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components in steps of 1/1024 from -100000/1024 on.

    Null and empty vectors and those with null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where("size(embedding) > 0").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("x"))


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's place on the leading components: one row for each vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), the number ``n`` of vectors,
    the exact ``deviation`` from the mean, ``whitened``, the share of the variance that the
    component explains and the ``identity_error`` of the whole result.  Repeated rows and rows
    without ``vec_id`` count like any other.  All vectors are equally long; there are at most as
    many components as dimensions, and one without variance has a null ``whitened``.
    """
    rows = whole_numbers(vectors)
    model = fit(rows, "x", components)
    if not model.moments.n:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), "
                                                 "whitened double, explained double, identity_error double")
    spread = float(np.trace(model.moments.covariance))
    shares = F.array(*[F.lit(float(max(0.0, v) / spread) if spread else 0.0) for v in model.variances])
    done = whiten(rows, "x", model)
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.moments.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(done, "whitened")).alias("identity_error"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors on their 8 leading components; ``deviation`` is null where a long can't hold it."""
    return whitened_components(table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
