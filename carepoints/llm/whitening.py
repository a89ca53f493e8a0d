"""Whitening of embeddings by spectral divide and conquer.

Vectors become integers first, so that equal vectors are told apart exactly.
The covariance of the distinct vectors is a small table, whatever their number.
Its components come from polar decompositions: the polar factor of the shifted
covariance is +1 on components above the shift and -1 on those below, which
gives projectors on two smaller problems, and so on until single components are
left. They are broadcast, and every vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.session import stored

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000

_ROUNDING = np.finfo(float).eps
# Entries of a larger size count as this much: beyond it doubles are no longer whole steps apart.
_LARGEST = float(1 << 53)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley steps built on QR."""
    size = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = min(1.0, 1 / (np.sqrt(size) * np.linalg.norm(np.linalg.inv(x), 1)))
    except np.linalg.LinAlgError:
        low = _ROUNDING
    low = max(low, _ROUNDING)
    for _ in range(20):
        square = low * low
        weight = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + weight)
        top = root + np.sqrt(8 - 4 * weight + 8 * (2 - square) / (square * root)) / 2
        middle = (top - 1) ** 2 / 4
        bottom = top + middle - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(bottom) * x, np.eye(size)]))
        following = middle / bottom * x + (top - middle / bottom) / np.sqrt(bottom) * q[:size] @ q[size:].T
        low = min(1.0, low * (top + middle * square) / (1 + bottom * square))
        moved = np.linalg.norm(following - x)
        x = following
        if moved <= 10 * size * _ROUNDING:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthonormal basis whose first columns span the components of ``a`` above a shift, and their number."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / size
    start = np.random.default_rng(size).normal(size=(size, size))
    # The mean lies between the smallest and the largest eigenvalue. It moves a little if it meets one.
    for nudge in (0, 0.1, -0.1, 0.03, -0.03, 0.01, -0.01):
        above = (polar_factor(a - (mean + nudge * spread) * np.eye(size)) + np.eye(size)) / 2
        count = round(float(np.trace(above)))
        if 0 < count < size and abs(np.trace(above) - count) < 1e-6:
            break
    count = min(max(count, 1), size - 1)
    q, _ = np.linalg.qr(above @ start[:, :count], mode="complete")
    q, _ = np.linalg.qr(np.hstack([above @ q[:, :count], q[:, count:] - above @ q[:, count:]]))
    return q, count


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    The upper part of each split is taken first, so parts below the wanted components are never split.
    """
    scale, axes = np.linalg.norm(covariance), []
    parts = [(np.eye(len(covariance)), covariance)]
    while parts and len(axes) < count:
        basis, a = parts.pop()
        if np.linalg.norm(a - np.diag(np.diag(a))) <= 4 * _ROUNDING * scale:
            axes += [basis[:, i] for i in np.argsort(-np.diag(a), kind="stable")]
            continue
        q, above = _halves(a)
        for part in (q[:, above:], q[:, :above]):
            inner = part.T @ a @ part
            parts.append((basis @ part, (inner + inner.T) / 2))
    found = np.array(axes[:count]).T.reshape(len(covariance), -1)
    values = np.einsum("ij,ij->j", found, covariance @ found)
    order = np.argsort(-values, kind="stable")
    return values[order], found[:, order]


def _steps(vector: Column) -> Column:
    """The vector's entries as whole steps. NULL for a NULL vector, or one with a NULL or non-finite entry."""
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    scaled = F.transform(
        vector,
        lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS_PER_UNIT, F.lit(_LARGEST)), F.lit(-_LARGEST))) + OFFSET,
    )
    return F.when(whole & (F.size(vector) > 0), scaled)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _second_moments(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the outer products of all changed vectors. Every task sends its own sum only."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                z = change(_matrix(batch.column(0)))
                total += z.T @ z
        yield pa.RecordBatch.from_pydict({"i": np.arange(width, dtype=np.int32), "row": list(total)})

    parts = vectors.mapInArrow(summed, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    out = np.zeros((width, width))
    for i, j, x in parts.groupBy("i", "j").agg(F.sum("x")).collect():
        out[i, j] = x
    return out


def whiten(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained, identity_error.

    ``n`` is the number of distinct vectors, which alone decide the components; ``whitened`` is the vector's place along
    the component in standard deviations, and ``explained`` the component's share of all variance. ``identity_error``
    is how far the distinct vectors' whitened covariance is from the identity. ``deviation`` is the exact
    sum of (n * x - sum of x)^2 over the integer entries; NULL if 64 bits can't hold it.

    Rows whose vector is NULL, empty, or holds a NULL or non-finite entry are left out, and so are vectors of another
    length than the commonest (of equally common ones, the longest). Components without any spread are left out too, so
    a table of equal vectors, like an empty one, gives an empty result. Repeated rows and ids each get
    their own rows; other columns are ignored.
    """
    given = rows.select(F.col(id_col).alias("id"), _steps(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    distinct = stored(given.select("x").distinct(), "distinct-vectors")
    id_type = given.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, deviation long, whitened array<double>"

    lengths = given.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 1
    vectors, fit = given.where(F.size("x") == width), distinct.where(F.size("x") == width)
    n = fit.count()
    entries = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("s"))
    sums = [int(s) for _, s in sorted(entries.collect())]
    middle = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])
    left = np.array([s % n for s in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest

    values, axes, variance = np.empty(0), np.empty((width, 0)), 0.0
    if n > 1:
        covariance = _second_moments(fit, centred, width) / n
        variance = float(np.trace(covariance))
        values, axes = leading_components(covariance, min(components, width))
        spread = values > width * _ROUNDING * variance
        values, axes = values[spread], axes[:, spread]
    count, scaled = len(values), axes / np.sqrt(values)
    error = float("nan")
    if count:
        error = float(np.abs(_second_moments(fit, lambda x: centred(x) @ scaled, count) / n - np.eye(count)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            fits = n * (np.abs((x - middle).astype(float)).max(axis=1) + 1) < np.sqrt((1 << 62) / width)
            squares = ((n * np.where(fits[:, None], x - middle, 0) - left) ** 2).sum(axis=1)
            places = centred(x) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(squares, mask=~fits), pa.array(list(places), pa.list_(pa.float64()))],
                names=["id", "deviation", "whitened"],
            )

    shares = F.array(*[F.lit(float(v / variance)) for v in values]) if count else F.lit(None).cast("array<double>")
    return (
        vectors.mapInArrow(projected, schema)
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias(id_col),
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
