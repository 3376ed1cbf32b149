"""Streaming jobs: files arrive in pieces, out of order and repeated; stops and restarts change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import assert_same_rows
from trellis.streaming.snapshots import read_latest_snapshot, snapshot_writer
from trellis.sources.tables import read_table, stream_table
from trellis.streaming import jobs as J


def _feed(df, folder, pieces, seed):
    """Split `df` into `pieces` files written into `folder` one at a time (a generator)."""
    parts = df.randomSplit([1.0] * pieces, seed=seed)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"_part{i}"))
        tmp = os.path.join(folder, f"_part{i}")
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                os.rename(os.path.join(tmp, f), os.path.join(folder, f"piece-{i}.parquet"))
        yield i


@pytest.fixture()
def dirs():
    base = tempfile.mkdtemp(prefix="trellis-stream-")
    src = os.path.join(base, "source")
    os.makedirs(src)
    return src, os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _run_in_pieces(spark, job, table_df, dirs, pieces=3):
    src, out, ck = dirs
    results = []
    for _ in _feed(table_df, src, pieces, seed=7):
        results.append(job(spark, "", source=src, out=out, checkpoint=ck, files_per_trigger=1))
    again = job(spark, "", source=src, out=out, checkpoint=ck)
    return results[-1], again


def test_daily_case_totals_count_late_repeats_once(spark, dirs):
    root = data_root("sf0.01")
    cases = read_table(spark, root, "daily_cases")
    repeated = cases.unionByName(cases.sample(fraction=0.2, seed=3))
    final, again = _run_in_pieces(spark, J.stream_daily_case_totals_job, repeated, dirs, pieces=4)
    distinct = cases.dropDuplicates(["location", "date"])
    expected = distinct.groupBy("location").agg(
        F.max("date"), F.max_by("total_cases", "date"), F.sum("new_cases"), F.count("*")
    )
    assert_same_rows(final, [tuple(r) for r in expected.collect()])
    assert_same_rows(again, [tuple(r) for r in expected.collect()])


def test_unfinished_snapshot_is_not_read(spark, tmp_path):
    out, rows = str(tmp_path), spark.range(10)
    snapshot_writer(out)(rows, 3)
    rows.limit(4).write.parquet(f"{out}/results/4-0")  # a later attempt that was cut off before its commit
    assert read_latest_snapshot(spark, out, rows.schema).count() == 10
    assert read_latest_snapshot(spark, f"{out}/none", rows.schema).count() == 0


def test_only_changed_keys_are_written_and_the_newest_committed_row_counts(spark, dirs):
    src, out, ck = dirs
    sessions = read_table(spark, data_root("sf0.001"), "web_sessions").where("date BETWEEN '20170101' AND '20170110'")
    for days in ("date < '20170108'", "date >= '20170107'"):
        sessions.where(days).coalesce(1).write.mode("append").parquet(src)
        result = J.stream_revenue_by_source_daily_job(spark, "", source=src, out=out, checkpoint=ck)
    changes = spark.read.parquet(f"{out}/changes")
    written = {r.batch: r.first for r in changes.groupBy("batch").agg(F.min("date").alias("first")).collect()}
    assert sorted(written.values()) == ["20170101", "20170107"]
    changes.where("batch = 0").drop("batch", "attempt").write.parquet(f"{out}/changes/batch=99/attempt=cut-off")  # never committed
    again = J.stream_revenue_by_source_daily_job(spark, "", source=src, out=out, checkpoint=ck)
    twice = sessions.union(sessions.where("date = '20170107'")).groupBy("date", "traffic_source.source").agg(F.sum("totals.transactions"))
    expected = [tuple(r) for r in twice.collect()]
    for got in (result, again):
        assert_same_rows(got.select("date", "source", "transactions"), expected)


def test_a_single_file_can_be_streamed_by_its_uri(spark, sf0001, tmp_path):
    query = stream_table(spark, f"file://{sf0001}/daily_cases.parquet", "daily_cases", ["location"]).writeStream.format("memory").queryName("one_file")
    query.option("checkpointLocation", str(tmp_path)).trigger(availableNow=True).start().awaitTermination(60)
    assert spark.table("one_file").count() == read_table(spark, sf0001, "daily_cases", ["location"]).count() > 0
