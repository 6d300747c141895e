"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation of the centred table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import store

# Numbers of a block of vectors that a task handles at once.
BLOCK_NUMBERS = 1 << 20
# Singular values this small, as a share of the largest, are rounding errors; so are changes of them.
NEGLIGIBLE = 1e-13


class Whitening(NamedTuple):
    """A fitted transformation: unit ``components`` (rows) by falling ``variances``, over ``n`` vectors with these ``sums``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from the mean; whole numbers lose nothing before the division."""
        return (self.n * vectors - self.sums) / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the components, each with variance 1."""
        return self.centred(vectors) @ self.components.T / np.sqrt(self.variances)


def usable(table: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries and the most common length (of several, the greatest)."""
    finite = table.where(F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    sizes = finite.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(F.size(column) == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def summed(blocks: DataFrame, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of an array that ``part`` makes of each; tasks add up their own first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for values, rows in zip(batch["vectors"], batch["n"].to_pylist()):
                found = part(np.frombuffer(values.as_buffer(), kind).reshape(rows, -1))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["position", "value"])

    value = "long" if kind == "int64" and part is column_sums else "double"
    rows = blocks.mapInArrow(add, f"position int, value {value}").groupBy("position").agg(F.sum("value").alias("value")).collect()
    return np.array([row["value"] for row in sorted(rows)])


def column_sums(vectors: np.ndarray) -> np.ndarray:
    return vectors.sum(0)


def left_vectors(products: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The left vectors U of a block with ``products`` = U @ ``factor``, which is upper triangular."""
    left = np.zeros_like(products)
    for k in range(products.shape[1]):
        if factor[k, k] > 0:
            left[:, k] = (products[:, k] - left[:, :k] @ factor[:k, k]) / factor[k, k]
    return left


def new_direction(right: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """What is left of a vector beside the orthonormal rows of ``right``, as a unit vector, and its length."""
    for _ in range(2):
        start = start - right.T @ (right @ start)
    length = float(np.linalg.norm(start))
    return start / (length or 1), length


def fit_whitening(table: DataFrame, column: str = "embedding", n_components: int = 32) -> Whitening:
    """Find the directions in which the vectors of a table vary most.

    Each step multiplies the centred table with the newest right vector and its
    transpose with the left vector that follows, in one pass over the rows, and
    makes both orthogonal to all before them.  The table is the product of the left
    vectors, a small (up to rounding, bidiagonal) matrix and the right vectors, so
    that matrix's singular values and vectors are the table's.  Left vectors are as
    long as the table; each task rebuilds its part of them from its own rows.

    The steps end once the wanted values have settled, from a second random start as
    well, which finds directions of equal variance; at the latest, there are as many
    as dimensions.  Directions without variance have no component.

    Rows with a NULL vector, NULL or non-finite entries or an odd length don't count;
    repeated rows count each time.  Without rows there are no components.
    """
    rng, kind = np.random.default_rng(17), "int64" if "Long" in str(table.schema[column].dataType) else "float64"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch[column], batch.num_rows).astype(kind)
            parts = np.array_split(vectors, 1 + vectors.size // BLOCK_NUMBERS)
            yield pa.record_batch([pa.array([part.tobytes() for part in parts], pa.binary()),
                                   pa.array([len(part) for part in parts], pa.int32())], ["vectors", "n"])

    blocks = store(usable(table, column).select(column).mapInArrow(pack, "vectors binary, n int"), "vectors")
    n = blocks.agg(F.sum("n")).first()[0] or 0
    sums = summed(blocks, kind, column_sums)
    size = len(sums)
    centre = Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
    if not n:
        return centre
    total = float(summed(blocks, kind, lambda vectors: (centre.centred(vectors) ** 2).sum().reshape(1))[0])
    negligible = NEGLIGIBLE * total ** 0.5

    right, back, factor = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, 0))
    following, length = rng.standard_normal(size), 0.0
    begun, shortest, settled = 0, 0, np.zeros(0)
    for k in range(size):
        right = np.vstack([right, new_direction(right, following)[0]])

        def products(vectors: np.ndarray) -> np.ndarray:
            centred = centre.centred(vectors)
            along = centred @ right.T
            left = left_vectors(along[:, :k], factor)
            newest = along[:, k] - (length * left[:, k - 1] if k else 0)
            return np.concatenate([[newest @ newest], newest @ left, newest @ centred])

        square, again, transposed = np.split(summed(blocks, kind, products), [1, k + 1])
        rest = max(0.0, float(square[0] - again @ again)) ** 0.5
        factor = np.pad(factor, (0, 1))
        factor[:k, k] = again
        if k:
            factor[k - 1, k] += length
        if rest > negligible:
            factor[k, k] = rest
            back = np.vstack([back, (transposed - again @ back) / rest])
        else:  # the product holds nothing new
            back = np.vstack([back, np.zeros(size)])
        left_parts, values, right_parts = np.linalg.svd(factor)
        wanted = values[:n_components]
        following, length = new_direction(right, back[k])
        error = length * np.abs(left_parts[k, :n_components]).max()
        if length <= negligible or k + 1 - begun >= shortest and error <= negligible:
            if len(settled) == len(wanted) and np.abs(settled - wanted).max() <= negligible:
                break
            shortest, begun, settled = k + 1 - begun, k + 1, wanted
            following, length = rng.standard_normal(size), 0.0
    found = wanted > negligible
    return Whitening(n, sums, (right_parts[:n_components] @ right)[found], wanted[found] ** 2 / n, total / n)


def whiten(table: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """Append ``whitened``, each vector's coordinates along the components with variance 1.

    It takes the place of a column of that name; the others stay.  Rows without a
    usable vector (see ``fit_whitening``) are dropped.
    """
    columns = [name for name in table.columns if name != "whitened"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fitted.apply(matrix(batch[column], batch.num_rows))
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], [*columns, "whitened"])

    schema = StructType([table.schema[name] for name in columns] + StructType.fromDDL("whitened array<double>").fields)
    return usable(table, column).select(*(f"`{name}`" for name in columns)).mapInArrow(apply, schema)


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = matrix(batch["whitened"], batch.num_rows)
            values = np.hstack([np.ones((len(values), 1)), values])
            total = total + values.T @ values
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["position", "value"])

    rows = (whitened.select("whitened").mapInArrow(products, "position int, value double")
            .groupBy("position").agg(F.sum("value").alias("value")).collect())
    size = round(len(rows) ** 0.5)
    total = np.array([row["value"] for row in sorted(rows)]).reshape(size, size)
    if size < 2:
        return 0.0
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(size - 1)).max())
