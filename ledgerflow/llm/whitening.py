"""Whitening of embeddings by spectral divide and conquer.

The covariance of all vectors is split by polar decompositions: the polar factor of the covariance less a shift tells
the directions above the shift from those below, and either half is split again until single components are left.
Only sums cross the network; the small matrix of components is then sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import read_table

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
# Directions with less than this share of the variance are rounding errors of a flat cloud, not components.
LEAST_SHARE = 1e-11
EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by the dynamically weighted Halley iteration (QDWH).

    Every step is one QR decomposition and no inverse. ``low`` bounds the singular values from below; the weights
    follow from it and bring it to 1 in about six steps.
    """
    n, x, low = len(a), a / np.linalg.norm(a), EPS
    last = False
    while not last:
        last = 1 - low < 1e-8  # the next step triples the right digits and is the last one needed
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
    return x


def invariant_halves(a: np.ndarray, noise: float, draw: np.random.Generator) -> list[np.ndarray] | None:
    """Orthonormal bases of the directions of ``a`` above and below a shift; None if its eigenvalues differ by noise."""
    n, level = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - level * np.eye(n))
    if spread <= noise:
        return None
    shift = np.median(np.diag(a))
    while True:
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-10:
            break
        # The shift met an eigenvalue or lies outside of them all.
        shift = level + spread / n * draw.uniform(-1, 1)
    high, low = np.split(draw.standard_normal((n, n)), [above], axis=1)
    for _ in range(2):
        high, _ = np.linalg.qr(projector @ high)
        low, _ = np.linalg.qr(low - projector @ low)
        low -= high @ (high.T @ low)
    return [high, np.linalg.qr(low)[0]]


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order and their unit eigenvectors as columns."""
    draw, done, open_ = np.random.default_rng(0), [], [np.eye(len(a))]
    noise = 8 * len(a) * EPS * np.linalg.norm(a)
    while open_:
        basis = open_.pop()
        part = basis.T @ a @ basis
        halves = invariant_halves((part + part.T) / 2, noise, draw) if len(part) > 1 else None
        if halves is None:
            done.append(basis)
        else:
            open_ += [basis @ half for half in halves]
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def finite(vector: Column) -> Column:
    """Whether a vector is not null and holds neither null nor non-finite entries."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch in whole steps: floor(64 * entry)."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(batch), -1)


def sums(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches, cell by cell: tasks add up their own batches, Spark adds up the tasks."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(matrix(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cells = vectors.mapInArrow(task, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in cells.orderBy("cell").collect()])


def exact_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x of whole numbers, exactly: in blocks so short that no sum of products outgrows a double."""
    largest = max(1, int(np.abs(x).max(initial=0)))
    rows = 2**53 // largest**2
    if not rows:
        return x.T @ x
    blocks = (x[at:at + rows].astype(np.float64) for at in range(0, len(x), rows))
    return sum((b.T @ b).astype(np.int64) for b in blocks)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of all vectors (vec_id, embedding), a row for each vector and component.

    Entries are taken as whole numbers x = floor(64 * entry) + 1,000,000. Components are the eigenvectors of their
    covariance (divisor n), numbered from 1 by falling eigenvalue. Columns: vec_id, component, n (vectors), deviation
    (sum of (n * x - sum of x)^2 over the dimensions, exact; null where it outgrows a long), whitened, explained
    (share of the variance) and identity_error (largest entry of the whitened covariance less the identity).

    Vectors that are null, hold null or non-finite entries or are not of the most common length are left out.
    Repeated rows count and return each. Directions without variance are no components, so equal vectors, one vector
    or an empty table give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding").filter(finite(F.col("embedding")))
    common = (vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), F.desc("size")).first())
    size, n = common or (0, 0)
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
    if not size:
        return empty
    vectors = vectors.filter(F.size("embedding") == size)
    total = sums(vectors, lambda x: x.sum(0), "long")
    # Centred on whole numbers, products stay exact; what is left of the mean is below one half.
    centre = np.rint(total / n).astype(np.int64)
    rest = total - n * centre
    products = sums(vectors, lambda x: exact_products(x - centre).ravel(), "long").reshape(size, size)
    covariance = products / n - np.outer(rest / n, rest / n)
    values, axes = spectral_components(covariance) if products.any() else (np.zeros(size), np.eye(size))
    wide = values > LEAST_SHARE * max(values.sum(), 0)
    values, axes, variance = values[wide][:components], axes[:, wide][:, :components], values.sum()
    k = len(values)
    if not k:
        return empty
    shared = spark.sparkContext.broadcast(axes / np.sqrt(values))

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest / n) @ shared.value

    spread = sums(vectors, lambda x: (lambda w: (w.T @ w).ravel())(project(x)), "double").reshape(k, k) / n
    error = float(np.abs(spread - np.eye(k)).max())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                x = matrix(part)
                away = n * (x - centre) - rest
                fits = np.repeat((away.astype(np.float64) ** 2).sum(1) < 2**63 - 2**12, k)
                deviation = pa.array(np.repeat((away * away).sum(1), k), mask=~fits)
                yield pa.record_batch({
                    "vec_id": part.column("vec_id").take(pa.array(np.repeat(np.arange(len(part)), k))),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(part)),
                    "deviation": deviation, "whitened": project(x).ravel()})

    share = F.lit((values / variance).tolist())
    return (vectors.mapInArrow(task, "vec_id long, component int, deviation long, whitened double")
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(share, F.col("component")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings of the corpus."""
    return whiten(read_table(spark, data_dir, "embeddings"))
