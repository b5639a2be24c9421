"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

With X as the matrix of centred vectors, one row each, the method alternates the products Xv and
X'u. Both are made in one pass over the stored rows. The long left vectors u are never stored: each
is X times a short vector, and its products with the earlier ones follow from the short vectors
alone, so both sides are fully reorthogonalised on the driver. The singular values and vectors of
the small bidiagonal matrix then give the principal components and deviations of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from vintagekit.llm.storage import materialized
from vintagekit.session import ship_package

#: Numbers in one stored block of rows.
BLOCK = 1 << 19
#: What is smaller than the largest singular value by this factor counts as zero.
ROUNDING = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Means, unit components (one row each) and deviations of ``count`` vectors, largest deviation first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float


def usable_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector isn't null, has finite numbers only, and has the length that most such vectors have.

    Of lengths equally frequent, the greatest counts. Empty vectors are never usable.
    """
    finite = F.forall(vector_col, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    found = df.where((F.size(vector_col) > 0) & finite)
    lengths = found.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size(vector_col) == (lengths["length"] if lengths else 0))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)


def _summed(rows: DataFrame, measure: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``measure`` gives for the batches of the only column of ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch.column(0)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    parts = rows.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(parts.collect())])


def _centred_blocks(vectors: DataFrame, mean: np.ndarray) -> DataFrame:
    size = max(1, BLOCK // len(mean))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _matrix(batch.column(0), len(mean)) - mean
            for start in range(0, len(centred), size):
                yield pa.RecordBatch.from_pydict({"block": pa.array([centred[start:start + size].tobytes()], pa.binary())})

    return materialized(vectors.mapInArrow(run, "block binary"))


def _over_blocks(measure: Callable[[np.ndarray], np.ndarray], dims: int) -> Callable[[pa.Array], np.ndarray]:
    return lambda column: sum(measure(np.frombuffer(b.as_py()).reshape(-1, dims)) for b in column)


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        for other in basis:
            vector = vector - (other @ vector) * other
    return vector


def bidiagonalise(gram: Callable[[np.ndarray], tuple[float, np.ndarray]], dims: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a matrix X of ``dims`` columns and their right vectors, one row each.

    ``gram`` gives |Xc|² and X'Xc of a vector c. Where the products run out of new directions, a
    random one goes on, so repeated and zero singular values are found, too.
    """
    rng, wanted = np.random.default_rng(seed), min(wanted, dims)
    right: list[np.ndarray] = []
    left: list[tuple[np.ndarray, np.ndarray]] = []  # c and X'u of each left vector u = Xc
    matrix, link, v = np.zeros((dims, dims)), 0.0, np.zeros(dims)
    while True:
        if link == 0:
            v = _orthogonal(rng.standard_normal(dims), right)
            v /= np.linalg.norm(v)
        at = len(right)
        right.append(v)
        c = v - link * left[-1][0] if link else v
        for _ in range(2):
            for earlier, image in left:
                c = c - (image @ c) * earlier
        square, image = gram(c)
        length = square ** 0.5
        scale = max(np.abs(matrix).max(), length)
        if length > ROUNDING * scale:
            c, image = c / length, image / length
        else:
            length, c, image = 0.0, np.zeros(dims), np.zeros(dims)
        left.append((c, image))
        matrix[at, at] = length
        rest = _orthogonal(image - length * v, right)
        link = float(np.linalg.norm(rest))
        link = link if link > ROUNDING * scale else 0.0
        outer, values, inner = np.linalg.svd(matrix[:at + 1, :at + 1])
        if at + 1 == dims or (at + 1 >= wanted and link and (link * np.abs(outer[at, :wanted]) <= ROUNDING * values[0]).all()):
            return values[:wanted], inner[:wanted] @ np.array(right)
        if link:
            matrix[at, at + 1], v = link, rest / link


def fit_whitening(df: DataFrame, vector_col: str, components: int = 32, seed: int = 0) -> Whitening | None:
    """Fits at most ``components`` components to all vectors of ``df``; None without vectors.

    Vectors must be usable (see ``usable_vectors``). Repeated rows count each time. Directions without
    any variance give no component.
    """
    ship_package(df.sparkSession)
    vectors = df.select(vector_col)
    first = vectors.first()
    if first is None:
        return None
    dims = len(first[0])
    sums = _summed(vectors, lambda column: np.append(_matrix(column, dims).sum(0), len(column)))
    sums, count = sums[:-1], int(sums[-1])
    blocks = _centred_blocks(vectors, sums / count)

    def gram(c: np.ndarray) -> tuple[float, np.ndarray]:
        def products(x: np.ndarray) -> np.ndarray:
            u = x @ c
            return np.append(u @ x, u @ u)

        found = _summed(blocks, _over_blocks(products, dims))
        return found[-1], found[:-1]

    values, vectors = bidiagonalise(gram, dims, components, seed)
    keep = values > ROUNDING * max(values[0], np.abs(sums).max() / count)
    deviations, vectors = values[keep] / count ** 0.5, vectors[keep]
    scaled = vectors.T / deviations
    width = len(deviations)

    def moments(x: np.ndarray) -> np.ndarray:
        white = x @ scaled
        return np.concatenate([(white.T @ white).ravel(), white.sum(0), [np.vdot(x, x)]])

    found = _summed(blocks, _over_blocks(moments, dims)) / count
    mean = found[width * width:-1]
    off = found[:width * width].reshape(width, width) - np.outer(mean, mean) - np.eye(width)
    return Whitening(count, sums, vectors, deviations, deviations ** 2 / (found[-1] or 1), float(np.abs(off).max(initial=0)))


def whiten(df: DataFrame, fitted: Whitening, vector_col: str, whitened_col: str = "whitened") -> DataFrame:
    """``df`` with ``whitened_col``: each vector's coordinate along each component, in deviations from the mean.

    Vectors must be as in the fit. Other columns and repeated rows stay; a column of that name is replaced.
    """
    ship_package(df.sparkSession)
    kept = df.select(*[c for c in df.columns if c != whitened_col or c == vector_col])
    at, mean, scaled = kept.columns.index(vector_col), fitted.sums / fitted.count, fitted.components.T / fitted.deviations
    fields = [f for f in kept.schema.fields if f.name != whitened_col]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (_matrix(batch.column(at), len(mean)) - mean) @ scaled
            offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            column = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(batch.schema.get_field_index(n)) for n in names], column], names=[*names, whitened_col])

    return kept.mapInArrow(run, StructType([*fields, StructField(whitened_col, ArrayType(DoubleType()))]))


def squared_distance(vector: Column, fitted: Whitening) -> Column:
    """The exact sum of (count * entry - sum of that entry)² over the entries of a vector of whole numbers."""
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums])
    offset = lambda entry, total: fitted.count * entry - total
    return F.aggregate(F.zip_with(vector, sums, lambda v, s: offset(v, s) * offset(v, s)), F.lit(0).cast("long"), lambda a, b: a + b)
