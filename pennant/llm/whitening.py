"""Whitening of embeddings on principal components found by contour integration.

Vectors are held in fixed point, so that equal ones, their number and their sums
are exact whatever the order of the rows.  Spark writes each distinct vector once
and sums their covariance in tasks; only matrices of the vectors' width reach the
driver.  Shifted to tridiagonal form, that matrix tells by its inertia how many
eigenvalues lie above any value, which cuts the spectrum into intervals of a few
eigenvalues.  One task per interval integrates the resolvent of the covariance
around it: a quadrature of complex shifted solves projects a block of vectors onto
the interval's eigenvectors, a Rayleigh-Ritz step separates them, and this is
repeated until as many have converged as the inertia says there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.sources.outputs import publish
from pennant.sources.tables import read_table

#: Components kept, quadrature nodes on a half circle, and eigenvalues an interval may hold.
COMPONENTS = 16
NODES = 8
MOST = 8
#: Eigenvalues below this share of the largest possible one count as no variance.
NOTHING = 1e-12
STEPS = 60
#: Entries worked on at a time.
ENTRIES = 1 << 21


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return vector.isNotNull() & ~bad


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers: ``floor(scale * entry) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector ``x``: ``(x - total / count) @ components / sqrt(variance)``."""

    count: int
    total: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.total) / self.count

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variance)


def _matrices(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    step = max(1, ENTRIES // width)
    for batch in batches:
        for i in range(0, batch.num_rows, step):
            part = batch.slice(i, step)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, width: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of a small matrix per block of them, added up in tasks."""
    schema = f"part int, numbers array<{kind}>"
    names = ["part", "numbers"]

    def in_task(batches):
        total = 0
        for _, x in _matrices(batches, "x", width):
            total = total + add(x)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total))], names)

    def across(table):
        rows = np.array(table.column("numbers").to_pylist())
        return pa.Table.from_arrays([table.column("part").slice(0, 1), pa.array([rows.sum(0)])], names)

    rows = vectors.select("x").mapInArrow(in_task, schema).groupBy("part").applyInArrow(across, schema).collect()
    return np.array([r.numbers for r in sorted(rows)])


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a symmetric matrix brought to tridiagonal form by reflections."""
    a = a.copy()
    beside = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        x = a[k + 1 :, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(x), x[0])
        x[0] -= beside[k]
        length = np.linalg.norm(x)
        if length == 0:
            continue
        x /= length
        rest = a[k + 1 :, k + 1 :]
        p = rest @ x
        p -= x * (x @ p)
        rest -= 2 * (np.outer(x, p) + np.outer(p, x))
    return np.diag(a).copy(), beside


def above(diagonal: np.ndarray, beside: np.ndarray, value: float) -> int:
    """How many eigenvalues exceed ``value``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = 0, 1.0
    for a, b in zip(diagonal - value, np.append(0.0, beside), strict=True):
        pivot = a - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def intervals(covariance: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals with their number of eigenvalues, from the top down until they hold ``wanted``.

    A cut keeps a distance from every eigenvalue: of 2c + 1 places for it, c
    eigenvalues can lie close to c at most.
    """
    diagonal, beside = tridiagonal(covariance)
    reach = np.abs(np.append(0.0, beside)) + np.abs(np.append(beside, 0.0))
    top = float((np.abs(diagonal) + reach).max(initial=0.0)) * (1 + 1e-9)
    pending, done = [(top * NOTHING, top)] if top > 0 else [], []
    while pending and sum(c for *_, c in done) < wanted:
        low, high = pending.pop()
        count = above(diagonal, beside, low) - above(diagonal, beside, high)
        if 0 < count <= MOST or (count and high - low < 1e-9 * top):
            done.append((float(low), float(high), int(count)))
        elif count:
            places = np.linspace(low, high, 2 * count + 3)[1:-1]
            near = (high - low) / (8 * count)
            clear = [x for x in places if above(diagonal, beside, x - near) == above(diagonal, beside, x + near)]
            cut = min(clear, key=lambda x: abs(x - (low + high) / 2))
            pending += [(low, cut), (cut, high)]
    return done


def eigenpairs(a: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    place, weight = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(-0.5j * np.pi * (place - 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    one, good_enough = np.eye(len(a)), 4 * np.finfo(float).eps * len(a) * np.linalg.norm(a, 2)
    block = np.random.default_rng(1).standard_normal((len(a), min(len(a), count + count // 2 + 4)))
    for _ in range(STEPS):
        block = np.linalg.qr(block)[0]
        inside = sum(
            w / 2 * (radius * t * np.linalg.solve((middle + radius * t) * one - a, block)).real for t, w in zip(turn, weight, strict=True)
        )
        basis = np.linalg.qr(inside)[0]
        value, mix = np.linalg.eigh(basis.T @ a @ basis)
        block = basis @ mix
        wrong = np.linalg.norm(a @ block - block * value, axis=0)
        found = (value > low) & (value <= high) & (wrong <= good_enough)
        if found.sum() == count:
            return value[found], block[:, found]
    raise ArithmeticError(f"{found.sum()} of {count} eigenvalues between {low} and {high} converged")


def principal_components(spark: SparkSession, covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their eigenvectors as columns; one task per interval."""
    parts = intervals(covariance, wanted)
    if not parts:
        return np.empty(0), np.empty((len(covariance), 0))

    def solve(batches):
        for batch in batches:
            for low, high, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                value, vectors = eigenpairs(covariance, low, high, count)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(list(vectors.T))], ["value", "vector"])

    jobs = spark.createDataFrame(parts, "low double, high double, count int").repartition(len(parts))
    found = sorted(jobs.mapInArrow(solve, "value double, vector array<double>").collect(), key=lambda r: -r.value)[:wanted]
    vectors = np.array([r.vector for r in found]).T
    # either sign would do; the largest entry is made positive
    vectors *= np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(found))])
    return np.array([r.value for r in found]), vectors


def fit(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct fixed-point vector once; None without any.

    Of vectors of several widths, those of the most frequent width count (the greater
    at a tie).  Fewer components come back where fewer have any variance.
    """
    spark = df.sparkSession
    vectors = publish(spark, df.select(F.col(vector).alias("x")).where("x IS NOT NULL").distinct(), "distinct_vectors")
    widths = vectors.groupBy(F.size("x").alias("width")).count().where("width > 0").orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None
    width, n = widths["width"], widths["count"]
    vectors = vectors.where(F.size("x") == width)
    total = _total(vectors, width, lambda x: x.sum(0, keepdims=True), "long")[0]
    start = Whitening(n, total, np.empty(0), np.empty(0), np.empty(0))
    covariance = _total(vectors, width, lambda x: start.centred(x).T @ start.centred(x), "double") / n
    covariance = (covariance + covariance.T) / 2
    variance, axes = principal_components(spark, covariance, min(components, width))
    model = Whitening(n, total, axes, variance, variance / max(np.trace(covariance), np.finfo(float).tiny))
    if not len(variance):
        return model
    after = _total(vectors, width, lambda x: model.whiten(x).T @ model.whiten(x), "double") / n
    return Whitening(n, total, axes, variance, model.explained, float(np.abs(after - np.eye(len(variance))).max()))


def whiten(df: DataFrame, vector: str, model: Whitening, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all rows of the model's width, with ``deviation`` and ``whitened``.

    ``deviation`` is the exact sum of ``(count * x - total)^2`` over the entries, null
    where it exceeds a long; ``whitened`` has one number per component.
    """
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep] + ["deviation long", "whitened array<double>"])
    width = len(model.total)

    def run(batches):
        for part, x in _matrices(batches, "x", width):
            off = model.count * x - model.total
            if np.abs(off).max(initial=0) < 2**31 / np.sqrt(width):
                deviation = pa.array((off * off).sum(1))
            else:
                exact = [sum(v * v for v in row) for row in off.tolist()]
                deviation = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], deviation, pa.array(list(model.whiten(x)), pa.list_(pa.float64()))], [*keep, "deviation", "whitened"])

    return df.where(F.size(vector) == width).select(*keep, F.col(vector).alias("x")).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings of a corpus folder: one row per vector and component.

    Vectors that are null, or hold a null, NaN or infinite entry, are left out.
    """
    rows = read_table(spark, data_dir, "embeddings").where(is_complete(F.col("embedding")))
    rows = rows.select("vec_id", fixed_point(F.col("embedding")).alias("x"))
    model = fit(rows, "x")
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if model is None:
        return rows.where("false").select("vec_id", *[F.lit(0).cast(t).alias(c) for c, t in zip(columns[1:], ["int", "long", "long", "double", "double", "double"], strict=True)])
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (
        whiten(rows, "x", model, ["vec_id"])
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
            explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        )
    )
