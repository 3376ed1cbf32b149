"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.vectors import centroids, matrix, nearest, sample_matrix, usable_vectors

SAMPLE_ROWS = 20_000  # vectors the centroids are fitted on; all vectors are indexed
CENTROIDS = 32  # per half, so the index has the square of it as cells
SHARE = 0.7  # part of all vectors that a query's cells must hold, found to give a recall above 0.9
BLOCK_ROWS = 8_192  # vectors, and queries, that meet in one task


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Cells in order of the summed distance of their two centroids, until they hold `wanted` vectors.

    The heap holds the next pair for each first centroid that has been reached, so pairs come in order
    without sorting them all.  Returns a mask shaped like `sizes`.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    taken, held = np.zeros(sizes.shape, dtype=bool), 0
    heap = [(float(first[a[0]] + second[b[0]]), 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        taken[a[i], b[j]] = True
        held += sizes[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (float(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (float(first[a[i + 1]] + second[b[0]]), i + 1, 0))
    return taken


def _best(scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The `k` best ids of each query: rough scores choose, exact ones rank, smaller ids win ties."""
    out = []
    for row, query in zip(scores, queries):
        usable = np.flatnonzero(row > -np.inf)
        if len(usable) > k:
            limit = np.partition(row[usable], len(usable) - k)[len(usable) - k]
            usable = usable[row[usable] >= limit - 1e-9 * max(1.0, abs(limit))]
        exact = (vectors[usable] * query).sum(axis=1)
        order = np.lexsort((ids[usable], -exact))[:k]
        out.append((ids[usable][order], exact[order]))
    return out


def nearest_vectors(
    rows: DataFrame, is_query: Column, k: int = 20, share: float = SHARE, centroid_count: int = CENTROIDS, sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each query row, the `k` other rows with the largest inner product that the index finds.

    `rows` has `vec_id, embedding`; `is_query` chooses the queries among them.  Centroids of both vector
    halves are fitted on a bounded sample, every vector is indexed under its pair.  A query visits pairs
    by summed distance until they hold `share` of all vectors, and these are ranked exactly.  Distance here is the negated
    inner product with a centroid, the measure of the ranking, so vectors may differ in length (norm).  Cells with
    the same first centroid are stored in blocks of about `block_rows`, so one very frequent vector is spread
    over tasks and each task returns at most `k` rows a query.  Queries are dealt into blocks of that size too.

    Returns `query_id, rank, vec_id, score`, ranks from 1, ties to the smaller `vec_id`.  Vectors are compared with
    those of their own length, and each length, of which a table has few, gets an index of its own.  Vectors that are
    NULL, zero, or hold a NULL or non-finite component neither ask nor answer.  With fewer than `k` others in reach,
    all of them are returned; an empty table gives an empty result.
    """
    vectors = usable_vectors(rows)
    lengths = [r[0] for r in vectors.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]
    found = [
        _search(vectors.where(F.size("vector") == length), is_query, k, share, centroid_count, sample_rows, block_rows) for length in lengths or [1]
    ]
    return reduce(DataFrame.union, found)


def _search(vectors: DataFrame, is_query: Column, k: int, share: float, centroid_count: int, sample_rows: int, block_rows: int) -> DataFrame:
    """`nearest_vectors` among usable vectors of one length."""
    sample = sample_matrix(vectors, sample_rows)
    half = sample.shape[1] // 2
    first, second = (centroids(s, centroid_count) for s in (sample[:, :half], sample[:, half:]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("vector"))
                a, b = nearest(x[:, :half], first, 1)[:, 0], nearest(x[:, half:], second, 1)[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(a, pa.int32()), pa.array(b, pa.int32())], names=["vec_id", "vector", "a", "b"])

    placed = vectors.mapInArrow(place, "vec_id long, vector array<double>, a int, b int")
    sizes = np.zeros((max(len(first), 1), max(len(second), 1)), dtype=np.int64)
    for cell in placed.groupBy("a", "b").count().collect():  # one row per pair of centroids
        sizes[cell["a"], cell["b"]] = cell["count"]
    parts = np.maximum(1, -(-sizes.sum(axis=1) // block_rows))
    wanted = share * sizes.sum()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"))
            out = []
            for row, v in enumerate(x):
                taken = visited_cells(-first @ v[:half], -second @ v[half:], sizes, max(wanted, k + 1))
                out += [(row, a, part, taken[a].tobytes()) for a in np.flatnonzero((taken & (sizes > 0)).any(axis=1)) for part in range(parts[a])]
            if out:
                row, a, part, cells = zip(*out)
                picked = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(a, pa.int32()), pa.array(part, pa.int32()), pa.array(cells, pa.binary())],
                                                 names=["vec_id", "vector", "a", "part", "cells"])

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        ids, found = [], []
        if queries.num_rows and block.num_rows:
            v, vec_ids, b = matrix(block["vector"]), block["vec_id"].to_numpy(), block["b"].to_numpy()
            for at in range(0, queries.num_rows, 512):
                part = queries.slice(at, 512)
                q, own = matrix(part["vector"]), part["vec_id"].to_numpy()
                cells = np.stack([np.frombuffer(c, bool) for c in part["cells"].to_pylist()])
                scores = np.where(cells[:, b] & (own[:, None] != vec_ids), q @ v.T, -np.inf)
                for i, (near, score) in zip(own, _best(scores, q, v, vec_ids, k)):
                    ids.append(i)
                    found.append([{"away": -s, "vec_id": n} for n, s in zip(near.tolist(), score.tolist())])
        return pa.table([ids, found], schema=pa.schema([("query_id", pa.int64()), ("near", pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())])))]))

    part = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*[F.lit(int(p)) for p in parts]), F.col("a") + 1)).cast("int")
    asking = vectors.where(is_query)
    turns = max(1, -(-asking.count() // block_rows))
    blocks = placed.withColumn("part", part).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    queries = asking.mapInArrow(route, "vec_id long, vector array<double>, a int, part int, cells binary")
    queries = queries.withColumn("turn", F.pmod(F.xxhash64(F.lit("turn"), "vec_id"), F.lit(turns)).cast("int"))
    near = queries.groupBy("a", "part", "turn").cogroup(blocks.groupBy("a", "part", "turn")).applyInArrow(search, "query_id long, near array<struct<away: double, vec_id: long>>")
    merged = near.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return merged.select("query_id", F.posexplode("near").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.away")).alias("score")
    )
