"""Decorrelate embedding vectors with an exactly computed covariance.

Vectors are rounded down to multiples of 1/256, so that all sums are sums of integers. Only
variances are summed: those of each dimension and of each sum of two dimensions. As
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, they determine every covariance without a
rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import stored, table

STEPS = 256
#: Entries of this size or more count as not finite; below it, the squares of a batch fit 64 bits.
LIMIT = float(1 << 14)
COMPONENTS = 4
#: Eigenvalues below this share of the largest one are rounding errors of a vector set without that dimension.
FLAT = 1e-12

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are present and finite."""
    inside = F.forall(vector, lambda c: c.isNotNull() & (c > -LIMIT) & (c < LIMIT))
    return F.coalesce(inside & (F.size(vector) > 0), F.lit(False))


def common_size(rows: DataFrame) -> int:
    """The commonest length of the vectors in column ``x``; 0 if there are none."""
    found = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    return found["size"] if found else 0


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def column_totals(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> list:
    """Sum what ``measure`` returns for the rows of each batch, as whole numbers of any size.

    Each task adds its batches up, so one short list a task is shuffled.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(matrix(batch.column(0), size).astype(np.int64)).astype(object)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(map(str, total))], ["at", "part"])

    parts = vectors.mapInArrow(add_up, "at long, part string")
    rows = parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r["total"]) for r in sorted(rows, key=lambda r: r["at"])]


def pair_squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of every centred dimension, then of every sum of two of them, ``(0, 1), (0, 2)``..."""
    u = x - centre
    pairs = [((u[:, i + 1:] + u[:, i:i + 1]) ** 2).sum(0) for i in range(u.shape[1] - 1)]
    return np.concatenate([(u * u).sum(0), *pairs])


def covariance(squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """The covariance matrix from ``pair_squares`` over ``n`` rows.

    ``rest`` are the sums that the rows still have after centring at whole numbers. All steps
    but the last division are exact.
    """
    size = len(rest)
    out = np.empty((size, size))
    own = [n * squares[i] - rest[i] ** 2 for i in range(size)]  # variances times n * n
    pairs = iter(squares[size:])
    for i in range(size):
        out[i, i] = Fraction(own[i], n * n)
        for j in range(i + 1, size):
            both = n * next(pairs) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = Fraction(both - own[i] - own[j], 2 * n * n)
    return out


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading principal components, scaled to variance 1.

    Returns a row for each vector and component: ``(vec_id, component, n, deviation, whitened,
    explained, identity_error)``. The ``n`` distinct rounded vectors, each counted once, define
    the components, so copies have no more weight. ``deviation`` is the exact squared distance
    to their mean, times ``n * n``; it is null where it exceeds a long. ``explained`` is the
    component's share of the variance, and ``identity_error`` how far the covariance of the
    whitened distinct vectors is from the identity.

    Vectors that are null or empty, that hold a null, infinite, NaN or absurdly large entry
    (2^14 or more) or that are not as long as most others are left out. Rows that repeat an id
    are each returned. There are fewer components if the vectors vary in fewer directions, so
    an empty table or one distinct vector gives no rows. Other columns don't matter.
    """
    vector = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("int"))
    rows = embeddings.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("x"))
    size = common_size(rows)
    rows = rows.where(F.size("x") == size)
    fit, _ = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    none = embeddings.sparkSession.createDataFrame([], RESULT)
    if not n:
        return none

    sums = column_totals(fit, size, lambda x: x.sum(0))
    nearest = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, nearest)]
    centre = np.array(nearest, np.int64)
    exact = covariance(column_totals(fit, size, lambda x: pair_squares(x, centre)), rest, n)
    values, vectors = np.linalg.eigh(exact)
    order = [i for i in np.argsort(-values)[:components] if values[i] > FLAT * values[-1]]
    if not order:
        return none
    scaled, off = vectors[:, order] / np.sqrt(values[order]), np.array([r / n for r in rest])

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - off) @ scaled

    error = float(np.abs(_products(fit, size, project) / n - np.eye(len(order))).max())
    share = [float(v) for v in values[order] / np.trace(exact)]
    left = np.array(rest, object)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = matrix(batch.column(1), size).astype(np.int64), len(order)
            u = x - centre
            squares = n * n * (u * u).sum(1).astype(object) - 2 * n * (u.astype(object) @ left) + left @ left
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                pa.array([int(d) if d < 1 << 63 else None for d in squares], pa.int64()).take(each),
                pa.array(project(x).ravel()),
                pa.array(np.tile(share, len(x))),
                pa.array(np.full(len(each), error))], [c.split()[0] for c in RESULT.split(", ")])

    return rows.mapInArrow(whitened, RESULT)


def _products(vectors: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sums of products of all pairs of projected dimensions."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = project(matrix(batch.column(0), size).astype(np.int64))
            found = (y.T @ y).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found))), pa.array(found)], ["at", "part"])

    rows = vectors.mapInArrow(multiply, "at long, part double").groupBy("at").agg(F.sum("part").alias("total")).collect()
    found = np.array([r["total"] for r in sorted(rows, key=lambda r: r["at"])])
    return found.reshape(round(len(found) ** 0.5), -1)


def whitened_embeddings(spark, base_dir: str) -> DataFrame:
    """Every embedding on the four leading whitened components."""
    return whiten(table(spark, base_dir, "embeddings"))
