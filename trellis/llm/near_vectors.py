"""Near-duplicate vectors, found by range search in a flat, robustly pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.vectors import centroids, matrix, nearest, sample_matrix, usable_vectors
from trellis.operators.graph import connected_components
from trellis.sources.sinks import stage

SHARD_ROWS, MOST_SHARDS = 2_000, 16_384
SAMPLE_PER_SHARD, MOST_SAMPLED = 64, 131_072  # vectors that the centres of the shards are fitted on
OVERLAP = 3  # shards each vector is a node of
DEGREE, CANDIDATES, SLACK, WELL_KNOWN = 24, 64, 1.2, 8
BEAM, CLUSTER_ROWS = 16, 8
AUDIT_ROWS, AUDIT_RECALL = 64, 0.99
ROUNDING = 1e-5  # the walk compares in single precision, so its range is wider by this much
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("copies", pa.int64()), ("next", pa.int64())])


def prune(distances: np.ndarray, between: np.ndarray, degree: int = DEGREE, slack: float = SLACK) -> np.ndarray:
    """Choose neighbours of one node from candidates sorted by distance.

    The nearest is kept, and those that it covers, being much nearer to it than to the node, are dropped;
    then the next.  What remains points in all directions, so a search does not get stuck.
    """
    kept, left = [], np.ones(len(distances), dtype=bool)
    for i in range(len(distances)):
        if left[i]:
            kept.append(i)
            if len(kept) == degree:
                break
            left &= slack * between[i] > distances
    return np.array(kept, dtype=np.int64)


def build_graph(x: np.ndarray) -> list[np.ndarray]:
    """Pruned neighbour lists of unit vectors, with edges also added in reverse up to twice the degree."""
    n, lists = len(x), []
    count = min(CANDIDATES, n - 1)
    for at in range(0, n, 512):
        near = x[at : at + 512] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        top = np.argpartition(-near, count - 1, axis=1)[:, :count] if count else np.zeros((len(near), 0), int)
        for row, candidates in zip(near, top):
            candidates = candidates[np.argsort(-row[candidates], kind="stable")]
            vectors = x[candidates]
            lists.append(candidates[prune(1 - row[candidates], 1 - vectors @ vectors.T)])
    a, b = np.repeat(np.arange(n), [len(l) for l in lists]), np.concatenate([*lists, np.zeros(0, np.int64)]).astype(np.int64)
    own, back = a * n + b, np.setdiff1d(b * n + a, a * n + b)
    edges = np.concatenate([own, back])
    # Nodes that few lists name come first, each spread over its neighbours, so that all can be reached.
    from_ = back % n
    shuffled = np.lexsort((np.random.default_rng(n).random(len(back)), from_))
    turn = np.empty(len(back), dtype=np.int64)
    turn[shuffled] = np.arange(len(back)) - np.searchsorted(from_[shuffled], from_[shuffled])
    turn += np.where(np.bincount(b, minlength=n)[from_] < WELL_KNOWN, 0, DEGREE)
    turn = np.concatenate([np.full(len(own), -1), turn])
    order = np.lexsort((turn, edges // n))
    node = edges[order] // n
    place = np.arange(len(node)) - np.searchsorted(node, node)  # a much-liked node keeps its own list and some of the rest
    edges = edges[order][(place < 2 * DEGREE) | (turn[order] < 1)]
    return np.split(edges % n, np.searchsorted(edges // n, np.arange(1, n))) if n else []


def medoids(x: np.ndarray) -> np.ndarray:
    """One node near the centre of each of many small clusters, so no dense region holds all starts."""
    centers = centroids(x, len(x) // CLUSTER_ROWS + 1, rounds=3)
    return np.unique(np.concatenate([np.argmax(x @ centers[a : a + 512].T, axis=0) for a in range(0, len(centers), 512)]))


def neighbour_table(graph: list[np.ndarray]) -> np.ndarray:
    """Neighbour lists as rows of equal length; the number of nodes fills the rest, and stands for no node."""
    table = np.full((len(graph) + 1, max((len(g) for g in graph), default=0) or 1), len(graph), dtype=np.int64)
    for i, g in enumerate(graph):
        table[i, : len(g)] = g
    return table


def range_search(x: np.ndarray, table: np.ndarray, starts: np.ndarray, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
    """Mask of the nodes with cosine `least` or more that each query reaches.

    All queries walk at once, each from the medoids nearest to it, following its best node not yet followed, until its
    `beam` best are followed.  From nodes in range the search then spreads over neighbours in range.  The walk is in
    single precision; what it found is verified in double precision.
    """
    n, m = len(x), len(queries)
    small, asking, rows = np.vstack([x, np.zeros(x.shape[1])]).astype(np.float32), queries.astype(np.float32), np.arange(m)
    beam, wide = min(beam, n), least - ROUNDING
    seen = np.zeros((m, n + 1), dtype=bool)
    seen[:, n] = True
    near = asking @ small[starts].T
    best = np.argsort(-near, axis=1, kind="stable")[:, : beam // 2 + 1]
    ids, scores, open_ = np.full((m, beam), n), np.full((m, beam), -np.inf, np.float32), np.zeros((m, beam), dtype=bool)
    ids[:, : best.shape[1]], scores[:, : best.shape[1]], open_[:, : best.shape[1]] = starts[best], np.take_along_axis(near, best, 1), True
    seen[rows[:, None], starts[best]] = True
    active = rows
    while len(active):
        step = np.argmax(np.where(open_[active], scores[active], -np.inf), axis=1)
        open_[active, step] = False
        next_ = table[ids[active, step]]
        fresh = ~seen[active[:, None], next_]
        seen[active[:, None], next_] = True
        score = np.where(fresh, (small[next_] @ asking[active][:, :, None])[:, :, 0], -np.inf)
        all_ids, all_scores = np.concatenate([ids[active], next_], axis=1), np.concatenate([scores[active], score], axis=1)
        all_open = np.concatenate([open_[active], fresh], axis=1)
        best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        ids[active], scores[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_scores, best, 1)
        open_[active] = np.take_along_axis(all_open, best, 1) & (scores[active] > -np.inf)
        active = active[open_[active].any(axis=1)]
    in_range = scores >= wide
    q, node = np.repeat(rows, in_range.sum(axis=1)), ids[in_range]
    found = np.zeros((m, n + 1), dtype=bool)
    found[q, node] = True
    tried = found.copy()
    tried[:, n] = True
    while len(q):
        reached = np.zeros_like(found)
        for at in range(0, len(q), 50_000):
            reached[q[at : at + 50_000, None], table[node[at : at + 50_000]]] = True
        q, node = np.nonzero(reached & ~tried)
        tried |= reached
        near = [np.einsum("kd,kd->k", asking[q[a : a + 50_000]], small[node[a : a + 50_000]]) >= wide for a in range(0, len(q), 50_000)]
        near = np.concatenate(near) if near else np.zeros(0, dtype=bool)
        q, node = q[near], node[near]
        found[q, node] = True
    found = found[:, :n]
    some, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    found[np.ix_(some, columns)] &= queries[some] @ x[columns].T >= least
    return found


def audited_search(x: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, least: float, beam: int = BEAM) -> Iterator[tuple[int, np.ndarray]]:
    """`range_search` for blocks of queries, with the place of each block.

    The beam widens until the search finds what a full scan of the nodes finds for a sample of the queries.
    """
    table, starts = neighbour_table(graph), medoids(x)
    for at in range(0, len(queries), 1_000):
        part = queries[at : at + 1_000]
        picked = np.linspace(0, len(part) - 1, min(AUDIT_ROWS, len(part))).astype(int)
        truth = part[picked] @ x.T >= least
        while True:
            found = range_search(x, table, starts, part, least, beam)
            if (found[picked] & truth).sum() >= AUDIT_RECALL * truth.sum() or beam >= len(x):
                break
            beam *= 2
        yield at, found


def near_duplicate_vectors(rows: DataFrame, least: float = 0.9, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Link vectors whose cosine is `least` or more and name each linked group.

    Equal vectors become one node.  A node belongs to the shards of its nearest centres; each shard builds a
    pruned graph, and a node's lists from all its shards are united.  Every node searches the graph from the medoids of
    its shards.  Where it meets a node in range whose first shard is another one, it goes on there, until no new
    shard turns up, so groups that spread over many shards are followed to their end.  `link_recall` measures the outcome.

    A shard that a dense region, or a table of more than `MOST_SHARDS * shard_rows` distinct vectors, makes too large is
    cut into parts that each of its nodes searches, in blocks of bounded size.

    Returns one row per row of `rows` (`vec_id, embedding`; other columns are ignored): `vec_id, n_links`
    (other vectors linked directly), `component_id` (smallest `vec_id` reachable by links, itself included),
    `kept` (it is that smallest one).  Vectors link with those of their own length only, and each length, of which a table
    has few, gets a graph of its own; those that are NULL, zero, or hold a NULL or non-finite component link with
    nothing.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    vectors = _unit_vectors(rows).withColumn("value", F.xxhash64("vector"))
    nodes = vectors.groupBy("value").agg(F.min(F.struct("vec_id", "vector")).alias("one"), F.count("*").alias("copies"))
    nodes = stage(spark, nodes.select("value", F.col("one.vec_id").alias("node"), F.col("one.vector").alias("vector"), "copies"), "nodes")
    found = [
        _search(nodes.where(F.size("vector") == size), count, least, shard_rows)
        for size, count in nodes.groupBy(F.size("vector")).count().orderBy("count").collect()
    ]
    links = reduce(DataFrame.union, found) if found else spark.createDataFrame([], "a long, b long, copies long")

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("links"))
    groups = connected_components(links.where("a != b").select("a", "b")).withColumnRenamed("component", "first")
    known = nodes.select("value", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    named = vectors.select("vec_id", "value").join(known, "value").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("first", "node").alias("component_id")
    )
    out = rows.select("vec_id").join(named, "vec_id", "left")
    own = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))


def link_recall(rows: DataFrame, found: DataFrame, least: float = 0.9, sample_rows: int = 1_000) -> float:
    """Share of the links of a sample of vectors that `found`, a result of `near_duplicate_vectors`, counts.

    The sample, at most `sample_rows` vectors chosen by a hash of their id, is compared with the whole table.  With no
    links at all the share is 1.
    """
    picked = _unit_vectors(rows).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    ids, samples = picked["vec_id"].to_numpy(), picked["vector"].to_pylist()
    sizes = np.array([len(v) for v in samples])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for size in np.intersect1d(lengths, sizes):
                at, x = np.flatnonzero(sizes == size), matrix(batch.column("vector").take(pa.array(np.flatnonzero(lengths == size))))
                total[at] += (np.array([samples[i] for i in at]) @ x.T >= least).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["vec_id", "near"])

    truth = _unit_vectors(rows).mapInArrow(count, "vec_id long, near long").groupBy("vec_id").agg((F.sum("near") - 1).alias("near"))
    near, seen = truth.join(found, "vec_id").agg(F.sum("near"), F.sum(F.least("near", "n_links"))).first()
    return seen / near if near else 1.0


def _unit_vectors(rows: DataFrame) -> DataFrame:
    unit = F.transform("vector", lambda v: v / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    return usable_vectors(rows).select("vec_id", unit.alias("vector"))


def _search(nodes: DataFrame, count: int, least: float, shard_rows: int) -> DataFrame:
    """Links `a, b, copies` of nodes of one length: numbers of links where `a = b`, and enough links to connect all groups."""
    spark, most = nodes.sparkSession, 3 * shard_rows
    shards = min(MOST_SHARDS, count // shard_rows + 1)
    centers = centroids(sample_matrix(nodes.withColumnRenamed("node", "vec_id"), min(shards * SAMPLE_PER_SHARD, MOST_SAMPLED)), shards)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(nearest(matrix(batch.column(0)), centers, OVERLAP).reshape(-1))], names=["shard"])

    parts = np.ones(len(centers), dtype=np.int64)
    for row in nodes.select("vector").mapInArrow(assign, "shard long").groupBy("shard").count().collect():
        parts[row["shard"]] = -(-row["count"] // most)
    first = np.cumsum(parts) - parts  # the cells of a shard, one for each part, are numbered from here

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each node with the cells it is stored in, its home first, and the cells it searches."""
        for batch in batches:
            if batch.num_rows:
                near = nearest(matrix(batch.column("vector")), centers, OVERLAP)
                cells = first[near] + batch.column("value").to_numpy()[:, None] % parts[near]
                asks = [np.concatenate([np.arange(first[s], first[s] + parts[s]) for s in row]) for row in near]
                columns = [*(batch.column(c) for c in ("node", "vector", "copies")), pa.array(cells[:, 0]), pa.array(list(cells)), pa.array(asks)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "vector", "copies", "home", "cells", "asks"])

    placed = nodes.mapInArrow(place, "node long, vector array<double>, copies long, home long, cells array<long>, asks array<long>")
    members = placed.select("node", "vector", "copies", "home", "cells", F.explode("cells").alias("cell"))

    def build(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        lists = pa.array([ids[g] for g in build_graph(matrix(table["vector"]))], pa.list_(pa.int64()))
        return pa.table({"node": ids, "cells": table["cells"], "near": lists})

    lists = members.groupBy("cell").applyInArrow(build, "node long, cells array<long>, near array<long>")
    lists = lists.groupBy("node").agg(F.first("cells").alias("cells"), F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    lists = stage(spark, lists.select("node", "near", F.explode("cells").alias("cell")), "neighbours")
    graph = members.drop("cells").unionByName(lists, allowMissingColumns=True)

    asked = placed.select("node", "vector", F.explode("asks").alias("cell"))
    done, found = asked.select("node", "cell"), []
    while True:
        turns = asked.groupBy("cell").agg(F.ceil(F.count("*") / most).alias("turns"))
        questions = asked.join(turns, "cell").withColumn("turn", F.pmod(F.xxhash64("node"), "turns"))
        questions = questions.toDF(*questions.columns).groupBy("cell", "turn")  # new column identities, as both sides stem from one table
        cells = graph.join(turns, "cell").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1))).groupBy("cell", "turn")
        step = questions.cogroup(cells).applyInArrow(lambda q, c: _search_cell(q, c, least), "a long, b long, copies long, next long")
        found.append(stage(spark, step, "vector_links"))
        further = found[-1].where("next IS NOT NULL").select(F.col("a").alias("node"), F.col("next").alias("cell")).distinct()
        further = stage(spark, further.join(done, ["node", "cell"], "left_anti"), "further_cells")
        if further.isEmpty():
            return reduce(DataFrame.union, found).where("next IS NULL").select("a", "b", "copies")
        done, asked = done.union(further), further.join(nodes.select("node", "vector"), "node").select("node", "vector", "cell")


def _search_cell(questions: pa.Table, cell: pa.Table, least: float) -> pa.Table:
    """What vectors find in one cell: the number of nodes at home here, connecting links, and cells to go on to."""
    if not questions.num_rows or not cell.num_rows:
        return _FOUND.empty_table()
    here, lists = cell.filter(pc.is_null(cell["near"])), cell.filter(pc.is_valid(cell["near"]))
    here, lists = here.sort_by("node"), lists.sort_by("node")  # the same nodes in the same order
    ids, home, copies, x = here["node"].to_numpy(), here["home"].to_numpy(), here["copies"].to_numpy(), matrix(here["vector"])
    near = lists["near"].combine_chunks()
    flat, ends = near.flatten().to_numpy(), np.cumsum(pc.list_value_length(near).to_numpy())
    at = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
    inside = ids[at] == flat  # neighbours that are nodes of other cells only are met there
    graph = [a[i] for a, i in zip(np.split(at, ends[:-1]), np.split(inside, ends[:-1]))]
    own, number = questions["node"].to_numpy(), cell["cell"][0].as_py()
    at_home, out = home == number, []
    for start, found in audited_search(x, graph, matrix(questions["vector"]), least):
        asking = own[start : start + len(found)]
        place = np.minimum(np.searchsorted(ids, asking), len(ids) - 1)
        same = np.flatnonzero(ids[place] == asking)
        found[same, place[same]] = False  # a vector is no link of its own
        counts = found[:, at_home] @ copies[at_home]
        some = np.flatnonzero(counts)
        out.append((asking[some], asking[some], counts[some], np.full(len(some), -1)))
        a, b = _tree(found, np.flatnonzero(found.any(axis=1)), asking, ids)
        out.append((a, b, np.zeros(len(a), np.int64), np.full(len(a), -1)))
        for other in np.unique(home[found.any(axis=0) & ~at_home]):
            sent = asking[found[:, home == other].any(axis=1)]
            out.append((sent, sent, np.zeros(len(sent), np.int64), np.full(len(sent), other)))
    a, b, count, further = (np.concatenate([o[i] for o in out]) for i in range(4))
    return pa.table([a, b, count, pa.array(further, mask=further < 0)], schema=_FOUND)


def _tree(found: np.ndarray, reach: np.ndarray, own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same vectors as all links in `found`, at most one per row and column."""
    left_rows, left_columns = np.zeros(len(own), dtype=bool), np.ones(len(ids), dtype=bool)
    left_rows[reach] = True
    a, b = [], []
    for root in reach:
        if not left_rows[root]:
            continue
        left_rows[root], frontier = False, [root]
        while frontier:
            row = frontier.pop()
            columns = np.flatnonzero(found[row] & left_columns)
            left_columns[columns] = False
            a += [own[row]] * len(columns)
            b += ids[columns].tolist()
            rows = np.flatnonzero(found[:, columns].any(axis=1) & left_rows) if len(columns) else []
            for r in rows:
                a.append(own[r])
                b.append(ids[columns[found[r, columns].argmax()]])
            left_rows[rows] = False
            frontier += list(rows)
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
