"""Vector operators against brute force, with copies, ties and vectors that cannot be compared."""

import numpy as np
from pyspark.sql import functions as F

from trellis.llm.near_vectors import audited_search, build_graph, link_recall, near_duplicate_vectors
from trellis.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _table(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[100:160] = x[100] + rng.normal(scale=0.01, size=(60, 16))  # a dense region
    x[200:240] = x[200]  # equal vectors
    odd = [None, [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(1_000 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA), x.astype(float)


def test_near_duplicates(spark):
    table, x = _table(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    for size in (2_000, 40):
        rows = {r.vec_id: r for r in near_duplicate_vectors(table, 0.9, shard_rows=size).collect()}
        assert len(rows) == 606 and all(rows[i].n_links == 0 and rows[i].kept for i in range(1_000, 1_006))
        assert [rows[i].n_links for i in range(600)] == (linked.sum(axis=1) - 1).tolist()
        assert {rows[i].component_id for i in range(100, 160)} == {100} and {rows[i].component_id for i in range(200, 240)} == {200}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_a_group_over_many_shards_keeps_its_links(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(900, 32))
    x[:600] = x[0] + rng.normal(scale=0.25, size=(600, 32))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = near_duplicate_vectors(table, 0.9, shard_rows=60).orderBy("vec_id").collect()
    assert links.max() > 300 and [r.n_links for r in rows] == links.tolist()


def test_links_across_shards_are_found_and_measured(spark):
    """Pairs right at the border of the range, and a chain of neighbours that runs through many shards."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3_000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=(1_000, 24))
    aside -= (aside * x[:1_000]).sum(axis=1, keepdims=True) * x[:1_000]
    x[1_000:2_000] = 0.93 * x[:1_000] + (1 - 0.93**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    turn = np.linspace(0, 2, 60)[:, None]
    x[2_000:2_060] = np.cos(turn) * np.eye(24)[0] + np.sin(turn) * np.eye(24)[1]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table, 0.9, shard_rows=150).cache()
    rows = {r.vec_id: r for r in found.collect()}
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    seen = np.array([rows[i].n_links for i in range(len(x))])
    assert (seen <= links).all() and seen.sum() >= 0.97 * links.sum()
    assert {rows[i].component_id for i in range(2_000, 2_060)} == {rows[2_000].component_id}
    assert abs(link_recall(table, found, 0.9, sample_rows=len(x)) - seen.sum() / links.sum()) < 1e-9
    assert link_recall(table.limit(0), found) == 1.0


def test_range_search_reaches_a_whole_dense_region():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(800, 16))
    x[:500] = x[0] + rng.normal(scale=0.2, size=(500, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    truth = x @ x.T >= 0.9
    found = np.concatenate([f for _, f in audited_search(x, build_graph(x), x, 0.9)])
    assert not (found & ~truth).any() and found.sum() >= 0.99 * truth.sum()


def test_nearest_vectors(spark):
    table, x = _table(spark)
    rows = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).collect()
    near = {}
    for r in sorted(rows, key=lambda r: r.rank):
        near.setdefault(r.query_id, []).append(r)
    hits = 0
    for i in range(0, 600, 20):
        scores = (x * x[i]).sum(axis=1)
        best = sorted((j for j in range(600) if j != i), key=lambda j: (-scores[j], j))[:20]
        assert [r.rank for r in near[i]] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in near[i])
        assert [(-r.score, r.vec_id) for r in near[i]] == sorted((-r.score, r.vec_id) for r in near[i])
        hits += len(set(best) & {r.vec_id for r in near[i]})
    assert set(near) == set(range(0, 600, 20)) and hits >= 0.9 * 600
    in_blocks = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20, block_rows=11).collect()  # 30 queries in three blocks
    assert sorted(r[:3] for r in in_blocks) == sorted(r[:3] for r in rows)
    assert nearest_vectors(table.limit(3), F.col("vec_id") == 0).count() == 2
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_inner_products_of_vectors_with_very_different_norms(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1_500, 16)) * np.exp(rng.normal(size=(1_500, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    near = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    assert sum(len(near[i] & set(np.argsort(-scores[i])[:20].tolist())) for i in near) >= 0.9 * 20 * len(near)


def test_vectors_of_two_lengths(spark):
    rng = np.random.default_rng(4)
    x = [*rng.normal(size=(60, 8)).tolist(), *rng.normal(size=(30, 5)).tolist()]
    x[61], x[3] = x[60], x[2]
    table = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert (rows[61].component_id, rows[61].n_links, rows[3].component_id) == (60, 1, 2)
    near = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=200).collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    assert near == {q: {i for i in (range(60) if q < 60 else range(60, 90)) if i != q} for q in (0, 20, 40, 60, 80)}
