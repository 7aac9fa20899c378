"""Whiten vectors: rotate them to uncorrelated components of variance one.

The covariance is small and is split on one machine by spectral divide and conquer:
the polar factor of a shifted matrix tells the directions above the shift from those
below, which splits the problem in two, until every part is a single component. Polar
factors come from dynamically weighted Halley steps. The components are then sent to
the tasks, which whiten the vectors where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32


class Whitening(NamedTuple):
    """What the vectors of a table have in common.

    ``n`` vectors add up to ``sums``. A vector less the mean, times ``rotation``, has
    the whitened components, of which each explains a share of the variance.
    ``identity_error`` is the largest difference between the covariance of the whitened
    vectors and the identity.
    """

    n: int
    sums: np.ndarray
    rotation: np.ndarray
    explained: np.ndarray
    identity_error: float


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: every eigenvalue becomes 1 or -1.

    Each step ``x (a + b x'x) / (1 + c x'x)`` has the weights that lift the least
    singular value most; QR keeps it accurate while ``c`` is large.
    """
    size = len(matrix)
    x, least = matrix / np.linalg.norm(matrix), 1e-16
    for _ in range(12):
        square = least * least
        root = np.sqrt(1 + np.cbrt(4 * (1 - square)) / np.cbrt(square) ** 2)
        a = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
            new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        else:
            new = b / c * x + (a - b / c) * np.linalg.solve(np.eye(size) + c * x.T @ x, x.T).T
        moved, x, least = np.linalg.norm(new - x), (new + new.T) / 2, min(1.0, least * (a + b * square) / (1 + c * square))
        if moved < 1e-9 and 1 - least < 1e-9:
            break
    return x


def _split(part: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, or nothing if no shift separates them."""
    diagonal, size = np.diag(part), len(part)
    middle = (diagonal.min() + diagonal.max()) / 2
    for shift in (np.median(diagonal), diagonal.mean(), middle, *np.quantile(diagonal, [0.3, 0.6, 0.15, 0.85])):
        above = (polar_factor(part - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-8 * size:
            basis = np.random.default_rng(size).standard_normal((size, rank))
            for _ in range(3):
                basis, _ = np.linalg.qr(above @ basis[:, :rank], mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, the largest first, and unit eigenvectors as columns."""
    size = len(covariance)
    scale = np.linalg.norm(covariance)
    values, vectors, parts = [], [], [np.eye(size)] if size else []
    while parts:
        basis = parts.pop()
        part = basis.T @ covariance @ basis
        part = (part + part.T) / 2
        rest = np.linalg.norm(part - np.diag(np.full(len(part), np.trace(part) / len(part))))
        # equal eigenvalues have no directions of their own
        two = None if len(part) == 1 or rest <= 4e-16 * len(part) * scale else _split(part)
        if two:
            parts += [basis @ two[0], basis @ two[1]]
        else:
            values.append(np.diag(part))
            vectors.append(basis)
    if not values:
        return np.zeros(0), np.zeros((size, 0))
    found, columns = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-found, kind="stable")
    return found[order], columns[:, order]


def finite_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is not null and holds neither nulls nor non-finite entries."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return rows.where(F.col(vector).isNotNull() & F.coalesce(usable, F.lit(False)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; its whole part goes first, so a large mean costs no digits."""
    return (x - sums // n) - (sums % n) / n


def _total(vectors: DataFrame, size: int, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``partial(x)`` over all blocks ``x`` of vectors, in the shape that it has.

    Every task adds up its own vectors; Spark adds the results of the tasks, number by
    number. Only the total reaches the driver, of a size that the vectors' length sets.
    """
    empty = partial(np.zeros((0, size), np.int64))
    kind = "long" if empty.dtype == np.int64 else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = empty
        for batch in batches:
            total = total + partial(_matrix(batch.column(0), size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = dict(sums.collect())
    return np.array([found.get(k, 0) for k in range(empty.size)], empty.dtype).reshape(empty.shape)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a table ``(vector array<bigint>)`` by its ``components`` largest components.

    Whole numbers make the sums exact, whatever the order of the rows: scale real
    vectors first. All vectors count that have the most frequent length, the longest
    one of several. Components without variance are left out. Without vectors there is
    no whitening.
    """
    length = F.size("vector").alias("length")
    common = vectors.where("vector IS NOT NULL").groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return None
    size, n = common
    used = vectors.where(F.size("vector") == size)
    sums = _total(used, size, lambda x: x.sum(axis=0, dtype=np.int64))

    def products(x: np.ndarray) -> np.ndarray:
        centred = _centred(x, n, sums)
        return centred.T @ centred

    covariance = _total(used, size, products) / n
    variances, directions = principal_components(covariance)
    held = variances[:components] > 1e-14 * size * max(variances.max(initial=0), 1e-300)
    variances, directions = variances[:components][held], directions[:, :components][:, held]
    rotation = directions / np.sqrt(variances)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        whitened = _centred(x, n, sums) @ rotation
        return whitened.T @ whitened

    error = _total(used, size, whitened_products) / n - np.eye(len(variances))
    return Whitening(n, sums, rotation, variances / np.trace(covariance), float(np.abs(error).max(initial=0)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened array<double>`` and ``deviation`` to the rows of ``vectors``.

    ``deviation`` is the exact squared distance from the mean, times ``n * n``; it is
    null where it exceeds a long. Both are null for a null vector or one of another
    length than the model's. Input columns of these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    at, size, sent = vectors.columns.index("vector"), len(model.sums), vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, rotation, *_ = sent.value
        width = rotation.shape[1]
        for batch in batches:
            column = batch.column(at)
            known = (column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
            x = _matrix(column.filter(pa.array(known)), size)
            # whole numbers wrap around, so the sum is exact whenever it fits
            distances = n * x - sums
            fits = np.zeros(len(known), bool)
            fits[known] = np.square(distances.astype(float)).sum(axis=1) < 2.0**63
            exact = np.zeros(len(known), np.int64)
            exact[known] = np.square(distances).sum(axis=1)
            flat = pa.array((_centred(x, n, sums) @ rotation).ravel())
            offsets = pa.array(np.r_[0, np.cumsum(known) * width].astype(np.int32), mask=np.r_[~known, False])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, flat), pa.array(exact, mask=~fits)], names
            )

    names = [*vectors.columns, "whitened", "deviation"]
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(run, f"{kinds}, whitened array<double>, deviation long")


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each row of ``vectors(vec_id, vector)`` and component, numbered from 1.

    ``explained`` is the component's share of the variance. ``n``, ``deviation`` and
    ``identity_error`` are as in ``whiten`` and ``Whitening``. No rows without vectors.
    """
    rows = vectors.select("vec_id", "vector")
    model = fit(rows, components)
    if model is None:
        model, rows = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0), rows.limit(0)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    each = whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
