"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance of the vectors is gathered in two passes, first the mean, then the
products of centred vectors; each task adds up its own share, so only small square
matrices travel. Its components come from a pivoted Cholesky factor, whose columns
one-sided Jacobi rotations make orthogonal: their squared lengths are the eigenvalues,
their directions the components. The covariance is never multiplied out again, so small
eigenvalues keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """The fit: vectors read, sums of each dimension, components as columns, their eigenvalues, and the trace."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def usable(vector: str, dimensions: int | None = None):
    """True for vectors without null, NaN or infinite entries (and of the given length)."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fits = F.size(vector) == dimensions if dimensions else F.size(vector) > 0
    return F.col(vector).isNotNull() & fits & ~odd


def _rows(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _added_up(parts: DataFrame, dimensions: int) -> np.ndarray:
    """The sums over all tasks of their rows (place, values), as one matrix."""
    summed = parts.groupBy("place").agg(vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"))
    found = summed.toArrow()
    matrix = np.zeros((dimensions + 1, dimensions))
    if found.num_rows:
        matrix[found["place"].to_numpy()] = np.stack(found["values"].to_numpy())
    return matrix


def _exact_sums(parts: DataFrame, dimensions: int) -> np.ndarray:
    """The sums of the rows (place, values) with places 0 and 1; sums of whole numbers up to 2^53 are exact.

    Summarizer works with running means, so its sums of whole numbers are not.
    """
    summed = parts.select("place", F.posexplode("values").alias("at", "value")).groupBy("place", "at").agg(F.sum("value").alias("value"))
    matrix = np.zeros((2, dimensions))
    for r in summed.collect():
        matrix[r["place"], r["at"]] = r["value"]
    return matrix


def covariance(vectors: DataFrame, column: str, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(count, sums, covariance) of the vectors in `column`, with the count as divisor.

    All vectors must have `dimensions` finite entries.
    """
    read = vectors.select(F.col(column).cast("array<double>"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(dimensions)
        for batch in batches:
            count += batch.num_rows
            total += _rows(batch, dimensions).sum(axis=0)
        values = [total, np.full(dimensions, float(count))]
        yield pa.RecordBatch.from_pydict({"place": pa.array([0, 1], pa.int32()), "values": pa.array(values, pa.list_(pa.float64()))})

    first = _exact_sums(read.mapInArrow(sums, "place int, values array<double>"), dimensions)
    count = int(first[1, 0])
    if not count:
        return 0, first[0], np.zeros((dimensions, dimensions))
    mean = first[0] / count

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = _rows(batch, dimensions) - mean
            total += centred.T @ centred
        places = pa.array(range(dimensions), pa.int32())
        yield pa.RecordBatch.from_pydict({"place": places, "values": pa.array(list(total), pa.list_(pa.float64()))})

    scatter = _added_up(read.mapInArrow(products, "place int, values array<double>"), dimensions)[:dimensions]
    return count, first[0], (scatter + scatter.T) / (2 * count)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to `matrix`, a column for each independent direction.

    Each step takes the largest variance left, so rounding cannot make a pivot
    negative before all that is left is rounding.
    """
    size = len(matrix)
    left, factor = np.diag(matrix).copy(), np.zeros_like(matrix)
    least = size * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    for rank in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :rank]
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(left[pivot])
        factor[:, rank] = column
        left -= column**2
        left[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """`factor` rotated from the right until its columns are orthogonal.

    Each round rotates disjoint pairs of columns at once; the rounds of a sweep pair
    every column with every other one.
    """
    columns = factor.copy()
    size = columns.shape[1]
    ring = np.arange(size + size % 2)
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(ring) - 1):
            half = len(ring) // 2
            p, q = ring[:half], ring[half:][::-1]
            p, q = p[(p < size) & (q < size)], q[(p < size) & (q < size)]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            worst = max(worst, float(np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0).max(initial=0.0)))
            turned = np.where(ab == 0, 1.0, ab)
            slope = (bb - aa) / (2 * turned)
            tangent = np.where(ab == 0, 0.0, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)))
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, p], columns[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            ring = np.concatenate((ring[:1], np.roll(ring[1:], 1)))
        if worst <= size * np.finfo(float).eps:
            break
    return columns


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening | None:
    """The strongest `components` of the vectors in `column`, at most one for each independent direction.

    Only vectors that `usable` accepts take part, and of these only those as long as the
    longest. None if there are none.
    """
    vectors = vectors.where(usable(column))
    dimensions = vectors.agg(F.max(F.size(column))).first()[0]
    if not dimensions:
        return None
    count, sums, spread = covariance(vectors.where(F.size(column) == dimensions), column, dimensions)
    rotated = orthogonal_columns(pivoted_cholesky(spread))
    eigenvalues = (rotated**2).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:components]
    lengths = np.sqrt(eigenvalues[order])
    return Whitening(count, sums, rotated[:, order] / lengths, eigenvalues[order], float(np.trace(spread)))


def whiten(vectors: DataFrame, fit: Whitening, column: str = "vector") -> DataFrame:
    """`vectors` with a column `whitened`: each centred vector along the components, scaled to variance 1.

    Vectors that cannot take part (see `fit_whitening`) get null, and so do rows without
    one. Repeated rows are answered each by itself; other columns pass through.
    """
    if "whitened" in vectors.columns:
        raise ValueError("the table already has a column 'whitened'")
    mean, scaled = fit.sums / fit.count, fit.components / np.sqrt(fit.eigenvalues)
    dimensions, size = scaled.shape
    names = [*vectors.columns, "whitened"]
    schema = StructType([*vectors.schema.fields, StructField("whitened", ArrayType(DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(batch.num_columns - 1)
            known = given.is_valid().to_numpy(zero_copy_only=False)
            values = (given.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions) - mean) @ scaled
            offsets = np.concatenate(([0], np.cumsum(known) * size)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()), mask=pa.array(~known))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=names)

    given = F.when(usable(column, dimensions), F.col(column).cast("array<double>"))
    return vectors.withColumn("whitened", given).mapInArrow(project, schema)
