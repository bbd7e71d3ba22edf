"""Whitening of vectors from an exact integer covariance.

Entries become integers.  The products of every two dimensions are summed from
their binary digits: the digit planes of each dimension are packed across rows into
64-bit words, and the ones that two planes share count with the weight of both
digits.  The sums stay whole numbers until they are centred, so neither the order
of the rows nor their number costs precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import stored

SCALE = 64
OFFSET = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """Centre and components of a fitted list of ``n`` integer vectors.

    ``sums`` are exact, per dimension and without :data:`OFFSET`.  ``axes`` holds a unit
    eigenvector per column, by falling ``variances``.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, per dimension, in whole numbers."""
        largest = int(np.abs(vectors).max(initial=0)) * self.n + max(map(abs, self.sums), default=0)
        fits = largest**2 * max(1, len(self.sums)) < 2**63
        kind = np.int64 if fits else object
        return vectors.astype(kind) * self.n - np.array(self.sums, kind)

    def project(self, deviations: np.ndarray) -> np.ndarray:
        """Every vector's whitened coordinates."""
        return deviations.astype(float) / self.n @ self.axes / np.sqrt(self.variances)


def integer_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``: ``floor(64 * entry) + 1000000`` per entry of ``column``, replacing any column of that name.

    Rows go whose vector is null, empty, or holds a null or non-finite entry, and those
    of another length than most vectors have (of equally frequent lengths, the larger
    counts).  Entries must stay within 64-bit integers.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))
    sizes = rows.groupBy(F.size(column).alias("entries")).count().orderBy(F.desc("count"), F.desc("entries"))
    usual = sizes.first()
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)
    return rows.where(F.size(column) == (usual.entries if usual else 0)).withColumn("x", whole)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of an ``x`` column without their offset."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) - OFFSET if len(vectors) else np.zeros((0, 0), np.int64)


def digit_planes(values: np.ndarray) -> np.ndarray:
    """Binary digits of non-negative ``values (rows, dimensions)``, packed: dimensions x digits x words."""
    digits = max(1, int(values.max(initial=0)).bit_length())
    words = np.zeros((values.shape[1], digits, -(-len(values) // 64) * 8), np.uint8)
    for digit in range(digits):
        packed = np.packbits((values.T >> digit & 1).astype(bool), axis=1)
        words[:, digit, :packed.shape[1]] = packed
    return words.view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of non-negative integers, in the upper triangle."""
    planes = digit_planes(values)
    dimensions, digits, _ = planes.shape
    # Beyond 63 bits a sum needs Python's unbounded integers.
    kind = np.int64 if 2 * digits + len(values).bit_length() < 63 else object
    weights = np.array([1 << digit for digit in range(digits)], kind)
    sums = np.zeros((dimensions, dimensions), kind)
    for i in range(dimensions):
        for digit in range(digits):
            shared = np.bitwise_count(planes[i, digit] & planes[i:]).sum(axis=2, dtype=np.int64)
            sums[i, i:] += shared.astype(kind) @ weights * weights[digit]
    return sums


def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums: ``(i, j, total)`` per pair of dimensions, ``j = -1`` for plain sums, ``i = -1`` for the count."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        vectors = matrix(batch.column(0))
        if not len(vectors):
            continue
        low = vectors.min(axis=0)
        shifted = vectors - low
        low, part = low.astype(object), shifted.sum(axis=0).astype(object)
        # Undo the shift: sum (y+a)(z+b) = sum yz + a sum z + b sum y + n a b.
        products = products + (cross_products(shifted).astype(object) + np.outer(low, part) + np.outer(part, low)
                               + len(vectors) * np.outer(low, low))
        sums = sums + part + len(vectors) * low
        n += len(vectors)
    if n:
        i, j = np.triu_indices(len(sums))
        places = np.arange(len(sums))
        total = [n, *sums, *products[i, j]]
        yield pa.RecordBatch.from_pydict({
            "i": pa.array(np.concatenate([[-1], places, i]), pa.int32()),
            "j": pa.array(np.concatenate([[-1], np.full(len(sums), -1), j]), pa.int32()),
            "total": pa.array(map(str, total), pa.string())})


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit on ``vectors (x)``, each row counting once.

    Only one sum per pair of dimensions reaches the driver.  There are fewer components
    where the vectors vary in fewer directions, and none without vectors.
    """
    parts = vectors.select("x").mapInArrow(partial_sums, "i int, j int, total string")
    totals = {(r.i, r.j): int(r.total) for r in
              parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    n, size = totals.get((-1, -1), 0), sum(j == -1 for _, j in totals) - 1
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    sums = [totals[i, -1] for i in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * totals[i, j] - sums[i] * sums[j]) / n**2
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > variances.max() * size * np.finfo(float).eps]
    return Whitening(n, sums, axes[:, order], variances[order], variances[order] / np.trace(covariance))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the whitened ``vectors (x)`` are from unit covariance: the largest deviation of any entry."""
    size = len(model.variances)
    if not size:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                made = np.pad(model.project(model.deviations(matrix(batch.column(0)))), ((0, 0), (0, 1)), constant_values=1)
                total += made.T @ made
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(total.size), pa.int32()), "part": total.ravel()})

    sums = vectors.select("x").mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part")).collect()
    total = np.array([s for _, s in sorted(map(tuple, sums))]).reshape(size + 1, size + 1) / model.n
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """``(key, deviation, whitened)`` per row of ``rows (key, x)``.

    ``whitened`` lists the coordinates by component.  ``deviation`` is the exact squared
    distance of ``n * x`` from the sums; a distance beyond 64-bit integers is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = model.deviations(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array((apart * apart).sum(axis=1).tolist(), pa.int64()),
                     pa.array(list(model.project(apart)), pa.list_(pa.float64()))], names=[key, "deviation", "whitened"])

    chosen = rows.select(key, "x")
    kind = chosen.schema[key].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{key}` {kind}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 16, key: str = "vec_id",
                        column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened coordinate and what the component explains.

    Equal integer vectors count once in the fit, and all of them are returned.  See
    :func:`integer_vectors` for the rows that are left out; null and repeated keys stay.
    """
    rows = stored(integer_vectors(vectors, column).select(key, "x"), "integer-vectors")
    fitted = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fitted, components)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    made = whiten(rows, model, key).select(key, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return made.select(key, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("at")).alias("explained"),
                       F.lit(identity_error(fitted, model)).alias("identity_error"))
