"""Whiten embeddings: project them on the leading components of their covariance, each with variance one.

Spark sums the vectors and their centred products.  The covariance has one row per dimension, so its
components are found on the driver and sent to all tasks with the projection.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.common import read

#: Larger components cannot be scaled to whole numbers safely; their vectors take no part.
LARGEST = float(1 << 40)
#: Eigenvalues closer than this share of the largest form a cluster, whose vectors are kept at right angles.
CLUSTER = 1e-3
INVERSE_STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors that turn a symmetric matrix tridiagonal."""
    rest = matrix.astype(float)
    diagonal, beside, mirrors = [], [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        reach = -math.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= reach
        mirror /= np.linalg.norm(mirror) or 1.0
        beside.append(reach)
        mirrors.append(mirror)
        rest = rest[1:, 1:]
        image = rest @ mirror
        turn = 2 * (image - (mirror @ image) * mirror)
        rest = rest - np.outer(mirror, turn) - np.outer(turn, mirror)
    return np.array([*diagonal, rest[0, 0]]), np.array(beside), mirrors


def values_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``at``: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny
    term = diagonal[0] - at
    below = (term < 0).astype(int)
    for here, link in zip(diagonal[1:], beside):
        term = here - at - link * (link / np.where(np.abs(term) < tiny, tiny, term))
        below += term < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection on Sturm counts."""
    links = np.abs(np.concatenate([[0.0], beside, [0.0]]))
    reach = links[:-1] + links[1:]
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    finest = np.finfo(float).eps * max(abs(low[0]), abs(high[0]))
    high += finest
    wanted = np.arange(1, count + 1)
    while np.any(high - low > 2 * finest):
        middle = (low + high) / 2
        above = len(diagonal) - values_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, beside, min(count, len(diagonal)))
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = np.abs(band).sum(axis=1).max() or 1.0
    vectors: list[np.ndarray] = []
    for number, value in enumerate(values):
        near = [v for v, other in zip(vectors, values) if abs(other - value) <= CLUSTER * size]
        shifted = band - (value + np.finfo(float).eps * size * (number + 1)) * np.eye(len(band))
        vector = np.random.default_rng(number).standard_normal(len(band))
        for _ in range(INVERSE_STEPS):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):  # once more, since the first pass may leave little of the vector
                for other in near:
                    vector -= (vector @ other) * other
                vector /= np.linalg.norm(vector)
        vectors.append(vector)
    out = np.array(vectors).T
    for first, mirror in reversed(list(enumerate(mirrors, 1))):
        out[first:] -= 2 * np.outer(mirror, mirror @ out[first:])
    return values, out


@dataclass
class Whitening:
    """What a fit learns: ``n`` vectors with ``sums`` per dimension, and a unit vector (column) per eigenvalue."""

    scale: float
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float  # over all dimensions

    def centred(self, points: np.ndarray) -> np.ndarray:
        return (self.n * points - self.sums) / self.n


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` of the vectors that take part: see ``fit``."""
    sound = f"size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) >= {LARGEST:.0f})"
    return vectors.where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))


def points_of(column: pa.Array, scale: float) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers, floor(``scale`` * x)."""
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) * scale)


def summed(table: DataFrame, column: str, measure: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sum of ``measure``, a flat array per batch of vectors, over a table; each task sends one array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch.column(0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

    parts = table.select(column).mapInArrow(add, "place int, value double")
    return np.array([r["value"] for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])


def fit(vectors: DataFrame, components: int = 8, scale: float = 1024.0) -> Whitening | None:
    """Learn the whitening of ``embedding`` vectors, turned into whole numbers floor(``scale`` * x) first.

    Vectors that are null or empty, or hold a null, non-finite or immense component, take no part; of
    several lengths, only the most frequent does (the longest of equally frequent ones).  Repeated rows
    count each.  Directions without variance are no components.  None if no vector is left.
    """
    rows = usable(vectors)
    lengths = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).head(1)
    if not lengths:
        return None
    dims, n = lengths[0]
    rows = rows.where(F.size("v") == dims)
    model = Whitening(scale, n, summed(rows, "v", lambda v: points_of(v, scale).sum(axis=0)), np.empty(0), np.empty((dims, 0)), 0.0)

    def products(column: pa.Array) -> np.ndarray:
        centred = model.centred(points_of(column, scale))
        return (centred.T @ centred).ravel()

    covariance = summed(rows, "v", products).reshape(dims, dims) / n
    values, found = leading_components(covariance, components)
    real = values > dims * np.finfo(float).eps * max(values[0], 1.0)
    return Whitening(scale, n, model.sums, values[real], found[:, real], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each usable vector's ``whitened`` coordinates, one per component, and its ``deviation``.

    ``deviation`` is the squared distance from the mean times n squared, exact; null if it exceeds a long.
    """
    onto = model.vectors / np.sqrt(model.values)
    sums = model.sums.astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = points_of(batch.column(1), model.scale)
            centred = model.centred(points)
            flat = pa.array((centred @ onto).ravel())
            ends = pa.array(np.arange(len(points) + 1) * onto.shape[1], pa.int32())
            # Whole numbers wrap around on overflow, so a sum that fits a long in the end is exact.
            far = ((model.n * points.astype(np.int64) - sums) ** 2).sum(axis=1)
            fits = (centred**2).sum(axis=1) * float(model.n) ** 2 < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(far, mask=~fits), pa.ListArray.from_arrays(ends, flat)], ["vec_id", "deviation", "whitened"]
            )

    rows = usable(vectors).where(F.size("v") == len(model.sums)).withColumn("vec_id", F.col("vec_id").cast("long"))
    return rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of whitened vectors, which are centred, and the identity."""
    size = len(model.values)

    def products(column: pa.Array) -> np.ndarray:
        points = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        return (points.T @ points).ravel()

    return float(np.abs(summed(whitened, "whitened", products).reshape(size, size) / model.n - np.eye(size)).max())


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading components, with what each explains and how white the result is."""
    vectors = read(spark, folder, "embeddings")
    model = fit(vectors)
    if model is None or not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = whiten(vectors, model)
    explained = F.array(*(F.lit(float(share)) for share in model.values / model.variance))
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"),
    )
