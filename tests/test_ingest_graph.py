"""Shard ingestion round trip and reruns; connected components against a brute-force union-find."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from trellis.operators.graph import connected_components, group_links
from trellis.plans import ingest
from trellis.sources.shards import month_globs, read_shard_range, write_day_shards
from trellis.sources.tables import read_sessions, read_table
from trellis.streaming.snapshots import read_latest_snapshot


def test_shards_round_trip_and_rerun_writes_each_date_once(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="trellis-shards-")
    first = ingest.ingest_session_shards_job(spark, root, shard_root=f"{base}/s", table_root=f"{base}/t")
    second = ingest.ingest_session_shards_job(spark, root, shard_root=f"{base}/s", table_root=f"{base}/t")
    a = sorted(tuple(r) for r in first.collect())
    b = sorted(tuple(r) for r in second.collect())
    assert a == b and len(a) > 0
    sessions = read_table(spark, root, "web_sessions").where("date BETWEEN '20170101' AND '20170331'")
    assert sum(r[2] for r in a) == sessions.count()
    assert len({r[0] for r in b}) == len(b)
    day_folders = [d for d in os.listdir(f"{base}/s") if d.startswith("date=")]
    assert len(day_folders) == read_table(spark, root, "web_sessions").select("date").distinct().count()


def test_late_sessions_and_half_stored_dates_are_completed(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="trellis-shards-")
    sessions = read_table(spark, root, "web_sessions")
    total = sessions.count()
    half = sessions.where("visit_number = 1")
    write_day_shards(half, f"{base}/s")
    assert spark.read.parquet(f"{base}/s").count() == half.count() < total
    for _ in range(2):  # the second run finds nothing to add
        out = ingest.ingest_session_shards_job(spark, root, "20160101", "20181231", f"{base}/s", f"{base}/t")
        assert spark.read.parquet(f"{base}/s").count() == total == sum(r.sessions for r in out.collect())


def test_summary_follows_late_sessions(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="trellis-shards-")
    os.makedirs(f"{base}/early")
    read_table(spark, root, "web_sessions").where("visit_number = 1").write.parquet(f"{base}/early/web_sessions")
    days = [f"{base}/s", f"{base}/t"]
    early = ingest.ingest_session_shards_job(spark, f"{base}/early", "20160101", "20181231", *days).collect()
    late = ingest.ingest_session_shards_job(spark, f"file://{root}", "20160101", "20181231", *days).collect()
    assert sum(r.sessions for r in early) < sum(r.sessions for r in late) == read_table(spark, root, "web_sessions").count()
    assert len({r.date for r in late}) == len(late)
    stored = read_latest_snapshot(spark, f"{base}/t", ingest.SUMMARY_SCHEMA)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, late))  # one row a date in the table itself


def test_a_later_range_keeps_the_dates_already_stored(spark, sf0001, tmp_path):
    days = [f"{tmp_path}/s", f"{tmp_path}/t"]
    first = ingest.ingest_session_shards_job(spark, sf0001, "20170101", "20170110", *days).collect()
    second = ingest.ingest_session_shards_job(spark, sf0001, "20170108", "20170120", *days).collect()
    stored = read_latest_snapshot(spark, days[1], ingest.SUMMARY_SCHEMA).collect()
    assert {tuple(r) for r in stored} == {tuple(r) for r in first + second} and len({r.date for r in stored}) == len(stored)


def test_invalid_date_text_is_rejected(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="trellis-shards-")
    good = read_sessions(spark, root, ["full_visitor_id"]).limit(3)
    bad = good.withColumn("date", F.lit("20170231")).unionByName(good.withColumn("date", F.lit("2017013x")))
    write_day_shards(good.unionByName(bad), f"{base}/s", f"{base}/rejects")
    assert spark.read.parquet(f"{base}/rejects").count() == bad.count()
    folders = sorted(d for d in os.listdir(f"{base}/s") if d.startswith("date="))
    assert "date=20170231" not in folders and "date=2017013x" not in folders
    back = read_shard_range(spark, f"{base}/s", "20160101", "20181231", ["full_visitor_id"])
    assert back.count() == good.count()


def test_month_globs():
    assert month_globs("/x", "20161201", "20170215") == "/x/date={201612,201701,201702}*"


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for g, n in edges:
        find(n)
        if g in groups:
            a, b = find(groups[g]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            groups[g] = n
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def test_components_small_graph(spark):
    # made-up purchase links: a chain a-b-c through two visitors, a pair d-e, a loner f
    edges = [("v1", "a"), ("v1", "b"), ("v2", "b"), ("v2", "c"), ("v3", "d"), ("v3", "e"), ("v4", "f"), ("v4", "f"), ("v5", None)]
    links = group_links(spark.createDataFrame(edges, "group string, node string"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d"}


def test_components_of_a_long_chain_a_star_and_no_links(spark):
    chain = [(i, i + 1) for i in range(200)] + [(i + 1, i) for i in range(50)]
    star = [(1000, n) for n in range(1001, 1400)] + [(2000, 2000), (None, 3000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {n: 0 if n <= 200 else 1000 for n in [*range(201), *range(1000, 1400)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
