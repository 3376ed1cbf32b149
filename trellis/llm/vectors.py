"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """`vec_id, vector` of the rows whose `embedding` can be compared, as doubles.

    NULL and zero vectors, and those with a NULL or non-finite component, are left out.  Vectors of several
    lengths may remain, which can only be compared with their like.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select("vec_id", vector.alias("vector")).where(finite & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def by_length(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of the arrays in a column, the places that have it and their matrix."""
    lengths = pc.list_value_length(column).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, matrix(column if len(at) == len(lengths) else column.take(pa.array(at)))


def sample_matrices(rows: DataFrame, most: int) -> dict[int, np.ndarray]:
    """At most `most` vectors, chosen by a hash of their id, for fitting an index on the driver; one matrix per length."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("vector").toArrow()
    return {x.shape[1]: x for _, x in by_length(picked["vector"])}


def sample_matrix(rows: DataFrame, most: int) -> np.ndarray:
    """At most `most` vectors, chosen by a hash of their id, for fitting an index on the driver."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("vector").toArrow()
    return matrix(picked["vector"]) if picked.num_rows else np.zeros((0, 1))


def centroids(points: np.ndarray, count: int, seed: int = 3, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from random distinct points; a centroid that loses all its points keeps its place."""
    points = np.unique(points, axis=0)
    centers = points[np.random.default_rng(seed).permutation(len(points))[:count]].copy()
    for _ in range(rounds if len(centers) > 1 else 0):
        near = nearest(points, centers, 1)[:, 0]
        sums = np.zeros_like(centers)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=len(centers))
        centers = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
    return centers


def nearest(points: np.ndarray, centers: np.ndarray, count: int) -> np.ndarray:
    """The `count` nearest centres of each point, nearest first."""
    out = []
    for at in range(0, len(points), 4_096):
        distance = (centers**2).sum(axis=1) - 2 * points[at : at + 4_096] @ centers.T
        out.append(np.argsort(distance, axis=1, kind="stable")[:, :count])
    return np.concatenate(out) if out else np.zeros((0, min(count, len(centers))), dtype=np.int64)
