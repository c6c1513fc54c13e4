"""Whitens embeddings: uncorrelated components, each of variance one.

``fit`` reads the vectors twice. The first pass sums every dimension, the second
multiplies the centred vectors with each other; both add up per task, so that
only sums travel. The covariance matrix, whose size follows the number of
dimensions alone, is solved on the driver: eigenvectors in single precision are
corrected in double precision with matrix products (the iteration of Ogita and
Aishima), and those whose eigenvalues lie too close together for that are solved
again within their own small subspace.

Vectors that are null, or hold a null, NaN or infinite entry, are left out. So are
those whose length isn't the most frequent one (of equally frequent lengths, the
greatest counts). Whole numbers are summed exactly, so for them the result doesn't
depend on how the rows are partitioned. Repeated rows count once each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
# Eigenvalues below this share of the greatest one are rounding errors.
_NO_VARIANCE = 1e-13
_MAX_CORRECTIONS = 20
# Eigenvalues this close, as a share of the greatest, are solved in their own subspace.
_CLOSE = 1e-6


@dataclass(frozen=True)
class Moments:
    """Number of vectors, sum of each dimension, and covariance with divisor ``rows``."""

    rows: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """Components in columns, by falling variance, with what is needed to apply them."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float | None]:
        """The share of all variance that each component holds; None if there is no variance."""
        return [float(v / self.total_variance) if self.total_variance else None for v in self.variances]

    @property
    def usable(self) -> int:
        """How many components have any variance; the others can't be scaled to one."""
        return int(np.count_nonzero(self.variances > _NO_VARIANCE * max(self.variances, default=0)))


def finite(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~bad


def _whole(df: DataFrame, vector: str) -> bool:
    return df.schema[vector].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")


def _matrices(vectors: pa.ListArray, whole: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The finite vectors of a column as one matrix for each length, with their row numbers."""
    vectors = vectors.cast(pa.list_(pa.int64() if whole else pa.float64()))
    lengths = np.where(vectors.is_null(), -1, vectors.value_lengths().fill_null(-1))
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        entries = vectors.take(pa.array(rows)).flatten()
        there = entries.is_valid().to_numpy(zero_copy_only=False).reshape(-1, length).all(axis=1)
        matrix = entries.fill_null(0).to_numpy(zero_copy_only=False).reshape(-1, length)
        there &= np.isfinite(matrix).all(axis=1)
        yield rows[there], matrix[there]


def _totals(df: DataFrame, vector: str, whole: bool) -> tuple[int, np.ndarray]:
    """The number of vectors of the most frequent length, and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = defaultdict(int), {}
        for batch in batches:
            for own, matrix in _matrices(batch.column(0), whole):
                length = matrix.shape[1]
                rows[length] += len(own)
                sums[length] = sums.get(length, 0) + matrix.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"length": list(sums), "rows": [rows[x] for x in sums], "sums": list(sums.values())}, schema)

    number = "long" if whole else "double"
    schema = pa.schema([("length", pa.int32()), ("rows", pa.int64()), ("sums", pa.list_(pa.int64() if whole else pa.float64()))])
    parts = df.select(vector).mapInArrow(add, f"length int, rows long, sums array<{number}>")
    totals = parts.select("length", "rows", F.posexplode("sums").alias("dimension", "total"))
    totals = totals.groupBy("length", "dimension").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    found = totals.orderBy(F.desc("rows"), F.desc("length"), "dimension").toLocalIterator()
    first = next(found, None)
    if first is None or not first.rows:
        return 0, np.empty(0)
    sums = [first.total]
    while len(sums) < first.length:
        sums.append(next(found).total)
    return first.rows, np.array(sums)


def moments(df: DataFrame, vector: str = "embedding") -> Moments:
    """The moments of all usable vectors, centred before they are multiplied."""
    whole = _whole(df, vector)
    rows, sums = _totals(df, vector, whole)
    size = len(sums)
    if not rows:
        return Moments(0, sums, np.empty((0, 0)))
    # Whole numbers stay whole when the centre is, so their products are exact.
    centre = np.rint(sums / rows).astype(np.int64) if whole else sums / rows

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            for _, matrix in _matrices(batch.column(0), whole):
                if matrix.shape[1] == size:
                    centred = (matrix - centre).astype(np.float64)
                    products += centred.T @ centred
        for line in range(size):
            yield pa.RecordBatch.from_pydict({"line": [line], "products": [products[line, line:]]}, schema)

    schema = pa.schema([("line", pa.int32()), ("products", pa.list_(pa.float64()))])
    parts = df.select(vector).mapInArrow(multiply, "line int, products array<double>")
    totals = parts.select("line", F.posexplode("products").alias("offset", "product")).groupBy("line", "offset").agg(F.sum("product").alias("product"))
    covariance = np.zeros((size, size))
    for line, offset, product in totals.toLocalIterator():
        covariance[line, line + offset] = covariance[line + offset, line] = product
    rest = (sums - rows * centre) / rows
    return Moments(rows, sums, covariance / rows - np.outer(rest, rest))


def _clusters(values: np.ndarray, gap: float) -> Iterator[np.ndarray]:
    """Positions of two or more ascending values of which neighbours lie within ``gap``."""
    for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > gap) + 1):
        if len(group) > 1:
            yield group


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of a symmetric matrix, by falling eigenvalue."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    norm = np.linalg.norm(matrix, 2)
    last = np.inf
    for _ in range(_MAX_CORRECTIONS):
        skewed = np.eye(size) - vectors.T @ vectors
        rotated = vectors.T @ matrix @ vectors
        values = np.diag(rotated) / (1 - np.diag(skewed))
        order = np.argsort(values)
        values, vectors = values[order], vectors[:, order]
        skewed, rotated = skewed[np.ix_(order, order)], rotated[np.ix_(order, order)]
        unsure = 2 * (np.linalg.norm(rotated - np.diag(values), 2) + norm * np.linalg.norm(skewed, 2))
        unsure = max(unsure, _CLOSE * norm)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        correction = np.where(apart, (rotated + values[None, :] * skewed) / np.where(apart, gaps, 1), skewed / 2)
        vectors = vectors + vectors @ correction
        for group in _clusters(values, unsure):
            basis = np.linalg.qr(vectors[:, group])[0]
            middle = values[group].mean()
            inner = basis.T @ (matrix @ basis - middle * basis)
            vectors[:, group] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
        size_of_correction = np.abs(correction).max()
        if size_of_correction < 1e-15 or size_of_correction >= last:
            break
        last = size_of_correction
    vectors += vectors @ (np.eye(size) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def fit(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The whitening of all usable vectors; without any, it has no components."""
    found = moments(df, vector)
    values, vectors = eigenvectors(found.covariance)
    values = np.maximum(values, 0)
    return Whitening(found.rows, found.sums, vectors[:, :components], values[:components], float(np.trace(found.covariance)))


def whiten(df: DataFrame, fitted: Whitening, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """The usable rows with ``whitened``, one number per component that has variance, and ``deviation``.

    ``deviation`` is the sum over dimensions of (rows * entry - sum of the dimension)
    squared: the squared distance from the mean, times rows squared. For whole
    numbers it is exact, and null beyond the range of a long. Of the other columns
    those in ``keep`` stay (None: all but the vector). Columns of the two names are replaced.
    """
    whole = _whole(df, vector)
    added = ("whitened", "deviation")
    keep = [c for c in (df.columns if keep is None else keep) if c != vector and c not in added]
    size = len(fitted.sums)
    scaled = fitted.components[:, : fitted.usable] / np.sqrt(fitted.variances[: fitted.usable])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices(batch.column(0), whole):
                if matrix.shape[1] != size:
                    continue
                distance = fitted.rows * matrix - fitted.sums
                whitened = (distance / fitted.rows) @ scaled
                rough = np.square(distance.astype(np.float64)).sum(axis=1)
                deviation = np.square(distance).sum(axis=1)
                own = batch.take(pa.array(rows)).columns[1:]
                bounds = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.ListArray.from_arrays(bounds, whitened.ravel()), pa.array(deviation, mask=rough >= 2.0**63 if whole else None)],
                    [*keep, *added],
                )

    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in (df.schema[c] for c in keep)]
    return df.select(vector, *keep).mapInArrow(project, ", ".join([*kinds, "whitened array<double>", f"deviation {'long' if whole else 'double'}"]))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest entry of the covariance of whitened vectors, less the identity."""
    covariance = moments(whitened, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
