"""Whitening of embeddings: principal components with unit variance, from an eigendecomposition kept up to date.

Each task keeps the count, the mean and the eigenvectors of the vectors it has seen. A new
vector changes their scatter by a matrix of rank one, so the new eigenvalues are the roots
of a secular equation and the new eigenvectors follow from them. Spectra of tasks are joined
in the same way, one eigenvector after the other, a few spectra to a task until few are left.

Rounding errors of many updates are removed at the end: all vectors are projected on the
eigenvectors found, and the small eigenproblem of the projections' covariance (Rayleigh-Ritz)
turns them into place. Vectors are whole numbers, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.sources.sinks import materialize

_EPS = np.finfo(float).eps
_JOINED = 16  # spectra that one task joins
_SPECTRUM = "n long, sums array<long>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def _merge_equal(d: np.ndarray, z: np.ndarray, rows: np.ndarray, close: float) -> None:
    """Rotate eigenvectors of equal eigenvalues, in place, so that only one of them has a part in ``z``."""
    at = 0
    for k in range(1, len(d)):
        if d[k] - d[at] > close:
            at = k
            continue
        length = np.hypot(z[at], z[k])
        if length:
            c, s = z[k] / length, z[at] / length
            rows[[at, k]] = np.array([[c, -s], [s, c]]) @ rows[[at, k]]
            z[at], z[k] = 0.0, length
        at = k


def secular_roots(d: np.ndarray, z: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + rho z z', for rising ``d``, no zero in ``z`` and rho > 0, and what each exceeds each ``d`` by.

    Each root lies between two neighbouring ``d``. It is sought as a distance from the nearer
    one by steps that fit a pole on either side, and by halving where such a step fails.
    """
    k, weights = len(d), rho * z * z
    above = np.append(d[1:], d[-1] + weights.sum())
    gap = above - d
    nearer = 1 + (weights[:, None] / (d[:, None] - (d + gap / 2))).sum(axis=0) >= 0
    nearer[-1] = True
    origin = np.where(nearer, d, above)
    poles = d[:, None] - origin
    low, high = np.where(nearer, 0.0, -gap / 2), np.where(nearer, gap / 2, 0.0)
    high[-1] = gap[-1]
    left, right, before = d - origin, above - origin, np.tri(k).T
    x = (low + high) / 2
    for _ in range(60):
        away = poles - x
        away[away == 0] = _EPS * _EPS
        terms = weights[:, None] / away
        f, slopes = 1 + terms.sum(axis=0), terms / away
        own, slope = np.einsum("ji,ji->i", slopes, before), slopes.sum(axis=0)
        size = f - 2 * np.einsum("ji,ji->i", terms, before)  # 1 and the sum of all terms without their signs
        if (np.abs(f) <= 4 * _EPS * (k * size + np.abs(x) * slope)).all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        to_left, to_right = left - x, right - x
        a, b = (to_left + to_right) * f - to_left * to_right * slope, to_left * to_right * f
        c = f - to_left * own - to_right * (slope - own)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        step = np.where((step >= low) & (step <= high), step, (low + high) / 2)
        still = np.abs(step - x) <= 2 * _EPS * np.abs(x)
        x = step
        if still.all():
            break
    return origin + x, x - poles


def _turned(d: np.ndarray, z: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + rho z z', as for :func:`secular_roots`."""
    roots, excess = secular_roots(d, z, rho)
    k = len(d)
    # These z have exactly the computed roots, which keeps the eigenvectors orthogonal.
    others = np.where(np.arange(k)[None, :] < np.arange(k)[:, None], d[None, :], np.append(d[1:], 0.0)[None, :]) - d[:, None]
    others[:, -1] = rho
    exact = np.copysign(np.sqrt(np.abs(np.prod(excess / others, axis=1))), z)
    vectors = exact[:, None] / excess
    return roots, vectors / np.linalg.norm(vectors, axis=0)


class Spectrum:
    """Count, sums, mean and the eigendecomposition of the scatter of vectors around their mean."""

    def __init__(self, size: int):
        self.n, self.sums, self.mean = 0, np.zeros(size, np.int64), np.zeros(size)
        self.eigenvalues, self.eigenvectors = np.zeros(0), np.zeros((0, size))

    def _change(self, rho: float, v: np.ndarray) -> None:
        """Add rho v v' to the scatter."""
        d, rows = self.eigenvalues, self.eigenvectors
        length = float(np.sqrt(v @ v))
        if rho <= 0 or length == 0:
            return
        z = rows @ v
        if len(d) < len(v):
            rest = v - z @ rows
            again = rows @ rest
            z, rest = z + again, rest - again @ rows
            new = float(np.sqrt(rest @ rest))
            if new > 1e-12 * length:
                d, z, rows = np.append(0.0, d), np.append(new, z), np.vstack([rest / new, rows])
        close = 8 * _EPS * max(d[-1], rho * length * length)
        if (np.diff(d) <= close).any():
            rows = rows.copy()
            _merge_equal(d, z, rows, close)
        moved = np.flatnonzero(rho * np.abs(z) * length > close)
        if len(moved) == 0:
            return
        values, turn = _turned(d[moved], z[moved], rho)
        d, rows = d.copy(), rows.copy() if len(moved) < len(d) else rows
        d[moved] = values
        if len(moved) < len(d):
            rows[moved] = turn.T @ rows[moved]
        else:
            rows = turn.T @ rows
        order = np.argsort(d, kind="stable")
        self.eigenvalues, self.eigenvectors = d[order], rows[order]

    def add(self, x: np.ndarray) -> None:
        """Take in one vector of whole numbers."""
        off = x - self.mean
        self._change(self.n / (self.n + 1), off)
        self.n += 1
        self.mean = self.mean + off / self.n
        self.sums += x

    def join(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        n, off = self.n + other.n, other.mean - self.mean
        for value, vector in zip(other.eigenvalues, other.eigenvectors, strict=True):
            self._change(float(value), vector)
        if n:
            self._change(self.n * other.n / n, off)
            self.mean = self.mean + off * (other.n / n)
        self.n, self.sums = n, self.sums + other.sums

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"n": self.n, "sums": self.sums, "mean": self.mean, "eigenvalues": self.eigenvalues, "eigenvectors": self.eigenvectors.ravel()}],
                                          schema=pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.int64())), *((c, pa.list_(pa.float64())) for c in ("mean", "eigenvalues", "eigenvectors"))]))


def _joined(rows: Iterator[dict], size: int) -> Spectrum:
    out = Spectrum(size)
    for row in rows:
        part = Spectrum(size)
        part.n, part.sums, part.mean = row["n"], np.array(row["sums"], np.int64), np.array(row["mean"])
        part.eigenvalues, part.eigenvectors = np.array(row["eigenvalues"]), np.array(row["eigenvectors"]).reshape(-1, size)
        if part.n > out.n:
            part, out = out, part
        out.join(part)
    return out


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def incremental_spectrum(spark: SparkSession, vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``vectors`` (vector array<long> of ``size`` entries)."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(size)
        for batch in batches:
            for x in _matrix(batch, size):
                own.add(x)
        if own.n:
            yield own.row()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _joined((row for batch in batches for row in batch.to_pylist()), size)
        if own.n:
            yield own.row()

    parts = materialize(spark, vectors.select("vector").mapInArrow(start, _SPECTRUM), "spectra")
    left = parts.count()
    while left > _JOINED:
        parts = materialize(spark, parts.repartition(-(-left // _JOINED)).mapInArrow(join, _SPECTRUM), "spectra")
        left = parts.count()
    return _joined((row.asDict() for row in parts.collect()), size)


class Components(NamedTuple):
    """Principal components as columns, by falling variance, and how far from uncorrelated the data is along the leading ones."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    identity_error: float

    def scales(self) -> np.ndarray:
        """What projections are multiplied by to have unit variance; NaN where the data doesn't vary."""
        flat = self.variances <= len(self.variances) * _EPS * self.variances[0]
        return np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1.0, self.variances)))


def _covariance_along(vectors: DataFrame, spectrum: Spectrum, axes: np.ndarray) -> np.ndarray:
    """The covariance of all vectors' projections on the columns of ``axes``."""
    n, sums, size = spectrum.n, spectrum.sums, len(axes)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            along = (n * _matrix(batch, size) - sums) / n @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["place", "total"])

    out = np.zeros(size * size)
    for row in vectors.select("vector").mapInArrow(squares, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        out[row["place"]] = row["total"]
    return out.reshape(size, size) / n


def principal_components(spark: SparkSession, vectors: DataFrame, size: int, leading: int) -> Components:
    """All principal components of ``vectors``; ``identity_error`` is that of the ``leading`` ones."""
    spectrum = incremental_spectrum(spark, vectors, size)
    axes = np.vstack([spectrum.eigenvectors[::-1], np.eye(size)]).T
    axes = np.linalg.qr(axes)[0]
    found = None
    for _ in range(4):
        covariance = _covariance_along(vectors, spectrum, axes)
        if found is not None:
            found = Components(spectrum.n, spectrum.sums, axes, np.diag(covariance).copy(), 0.0)
            scales = np.nan_to_num(found.scales()[:leading])
            whitened = covariance[:leading, :leading] * np.outer(scales, scales)
            found = found._replace(identity_error=float(np.abs(whitened - np.diag(scales > 0)).max(initial=0.0)))
            if found.identity_error < 1e-9:
                break
        values, turn = np.linalg.eigh(covariance)
        axes = axes @ turn[:, ::-1]
        found = found or Components(spectrum.n, spectrum.sums, axes, values[::-1], np.inf)
    return found


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) whose vector has entries, all of them finite numbers."""
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    return known.where((F.size("vector") > 0) & F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))


def _projector(found: Components, components: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    scales, size = found.scales()[:components], len(found.axes)
    axes, total = found.axes[:, :components] * scales, found.variances.sum()
    explained = found.variances[:components] / total if total else np.full(len(scales), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = found.n * _matrix(batch, size) - found.sums
            k, rows = len(scales), len(off)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, found.n)),
                pa.array(np.repeat((off * off).sum(axis=1), k)), pa.array((off / found.n @ axes).ravel(), from_pandas=True), pa.array(np.tile(explained, rows), from_pandas=True),
                pa.array(np.full(rows * k, found.identity_error))], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return project


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 8) -> DataFrame:
    """The leading whitened components of ``vectors`` (vec_id, vector array<long>), a row for each vector and component.

    Returns vec_id, component (from 1, by falling variance), n (vectors in all), deviation
    (the sum of the squares of n times the vector less the sum of all, exact while it fits a
    long), whitened, explained (the component's share of all variance) and identity_error (how
    far the covariance of the whitened components is from the identity, at most, in any entry).

    Vectors that are null, empty or hold nulls are left out, as are those of another length
    than most (the longer one if two lengths are equally common). Repeated rows count as often
    as they occur. Components along which nothing varies are null. No vectors give no rows.
    """
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where((F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull()))
    common = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], schema)
    whole = whole.where(F.size("vector") == common["size"])
    return whole.mapInArrow(_projector(principal_components(spark, whole, common["size"], components), components), schema)
