"""Whiten embedding vectors: uncorrelated parts of equal variance.

The directions come from a spectral divide and conquer of the covariance. The
polar factor of the shifted matrix tells on which side of the shift its
eigenvalues lie, which splits the space into two invariant subspaces; each is
split again until single directions are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.store import saved

EPS = np.finfo(float).eps
#: Vectors are rounded down to multiples of 1 / SCALE.
SCALE = 256


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted
    Halley steps with QR decompositions. Each eigenvalue becomes its sign."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS
    while 1 - low > 8 * EPS:  # all singular values lie between low and 1
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        up = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        mid = (up - 1) ** 2 / 4
        down = up + mid - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(down) * x, np.eye(n)]))
        x = mid / down * x + (up - mid / down) / np.sqrt(down) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(low * (up + mid * low**2) / (1 + down * low**2), 1.0)
    return x


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as
    columns."""
    one, middle = np.eye(len(v)), np.diag(v).mean()
    if np.abs(v - middle * one).max() <= 4 * EPS * np.abs(v).max():
        return np.full(len(v), middle), one
    for shift in (np.median(np.diag(v)), middle):
        sign = polar_factor(v - shift * one)
        above = round((np.trace(sign) + len(v)) / 2)
        if 0 < above < len(v):
            break
    else:  # equal but for rounding
        return np.full(len(v), middle), one
    projector = (sign + one) / 2
    # The longest columns of the projector come first and span its range.
    basis = one[:, np.argsort(-projector.diagonal(), kind="stable")]
    for _ in range(2):
        inside, outside = basis[:, :above], basis[:, above:]
        basis = np.linalg.qr(np.hstack([projector @ inside, outside - projector @ outside]))[0]
    parts = [basis[:, :above], basis[:, above:]]
    solved = [principal_components((m := q.T @ v @ q) / 2 + m.T / 2) for q in parts]
    values = np.concatenate([e for e, _ in solved])
    order = np.argsort(-values, kind="stable")
    return values[order], np.hstack([q @ w for q, (_, w) in zip(parts, solved, strict=True)])[:, order]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def _totals(vectors: DataFrame, size: int, of, kind: str) -> np.ndarray:
    """The sum over all vectors of an array that ``of`` gives for some of them.
    Each task adds up its own; what reaches the driver has one such array's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch.column("x"), size)) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])

    parts = vectors.mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return parts.orderBy("place").toArrow().column("total").to_numpy()


class Whitening:
    """Centres vectors of one length, turns them and scales them. Fitted on
    distinct vectors of whole numbers."""

    def __init__(self, distinct: DataFrame, size: int, components: int):
        self.n = distinct.count()
        self.sums = _totals(distinct, size, lambda x: x.sum(axis=0), "long")
        self.centre = self.sums / self.n
        centred = lambda x: x - self.centre
        covariance = _totals(distinct, size, lambda x: centred(x).T @ centred(x), "double").reshape(size, size) / self.n
        values, directions = principal_components(covariance)
        varies = values > size * EPS * values[0]
        self.explained = (np.where(varies, values, 0) / max(np.trace(covariance), np.finfo(float).tiny))[:components]
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)
        self.turned = (directions * scale)[:, :components]
        kept = varies[:components].sum()
        if kept:
            after = _totals(distinct, size, lambda x: self.whitened(x)[:, :kept].T @ self.whitened(x)[:, :kept], "double").reshape(kept, kept)
            self.identity_error = float(np.abs(after / self.n - np.eye(kept)).max())
        else:
            self.identity_error = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) @ self.turned

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sums of (n * x - sums)**2, exact, or null beyond 64 bits."""
        rough = ((float(self.n) * x - self.sums) ** 2).sum(axis=1)
        exact = ((self.n * x - self.sums) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=rough > 9.2e18)


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``
    for each vector and each of its first ``components`` components.

    Entries are rounded down to multiples of 1/256 and counted in those. The
    ``n`` distinct vectors that result are fitted, so copies do not pull the
    components towards themselves. ``deviation`` is the squared distance from
    their sum, of n times the vector. ``explained`` is the component's share of the
    variance, and ``identity_error`` the largest entry by which the whitened
    vectors' covariance differs from the identity.

    Defined results: vectors that are null, empty or hold a null or non-finite
    entry are left out. Repeated rows and ids get their rows each. Vectors of
    different lengths are fitted apart. Where there is no variance, as with a
    single distinct vector, ``whitened`` and ``explained`` are 0. A deviation
    beyond 64 bits is null. An empty table gives an empty one.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    entries = F.col(vector_col).cast("array<double>")
    rows = saved(
        vectors.where(F.forall(entries, finite) & (F.size(entries) > 0)).select(
            F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c * SCALE).cast("long")).alias("x")
        ),
        "rounded-vectors",
    )
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    found = [vectors.sparkSession.createDataFrame([], schema)]
    for size in sorted(r[0] for r in distinct.select(F.size("x")).distinct().collect()):
        fitted = Whitening(distinct.where(F.size("x") == size), size, components)
        found.append(rows.where(F.size("x") == size).mapInArrow(_applied(vectors.sparkSession.sparkContext.broadcast(fitted), size), schema))
    return reduce(DataFrame.union, found[1:] or found).withColumnRenamed("id", id_col)


def _applied(fitted: Broadcast, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f, x = fitted.value, _matrix(batch.column("x"), size)
            whitened = f.whitened(x)
            rows, parts = (k.ravel() for k in np.indices(whitened.shape))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows)), pa.array((parts + 1).astype(np.int32)), pa.array(np.full(len(rows), f.n)),
                    f.deviations(x).take(pa.array(rows)), pa.array(whitened.ravel()), pa.array(f.explained[parts]),
                    pa.array(np.full(len(rows), f.identity_error)),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run
