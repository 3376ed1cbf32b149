"""Session ingestion: day shards in, a range read back, a table partitioned by session date out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.functions.columns import element_count, parse_compact_date
from trellis.session import fresh_path, output_root
from trellis.sources.shards import read_shard_range, write_day_shards
from trellis.sources.sinks import stage
from trellis.sources.tables import read_table
from trellis.streaming.snapshots import latest_commit, read_latest_snapshot, snapshot_writer

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField("products", T.LongType()),
    ]
)


def shard_summary(sessions: DataFrame) -> DataFrame:
    """Sessions, hit elements and product elements per shard date, counted without exploding."""
    products = F.aggregate(
        "hits", F.lit(0).cast("long"), lambda acc, h: acc + element_count(h["product"]).cast("long")
    )
    return sessions.groupBy("date").agg(
        F.count("*").alias("sessions"),
        F.sum(element_count(F.col("hits"))).cast("long").alias("hits"),
        F.sum(products).cast("long").alias("products"),
    ).select("date", parse_compact_date(F.col("date")).alias("session_date"), "sessions", "hits", "products")


def store_summary(fresh: DataFrame, table_root: str) -> None:
    """Put the counts of `fresh` in place of those stored for the same dates, and keep all other dates.

    The table has one row per day, so each run writes a new version of it whole, partitioned by session date.
    Readers see the newest complete version; a run that stops halfway leaves the one before in place.
    """
    spark = fresh.sparkSession
    kept = read_latest_snapshot(spark, table_root, SUMMARY_SCHEMA).join(fresh.select("date"), "date", "left_anti")
    last = latest_commit(spark, table_root)
    table = kept.unionByName(fresh).repartition("session_date")
    snapshot_writer(table_root, partition_by=("session_date",))(table, last["batch"] + 1 if last else 0)


def ingest_session_shards_job(
    spark: SparkSession,
    root: str,
    start: str = "20170101",
    end: str = "20170331",
    shard_root: str | None = None,
    table_root: str | None = None,
    reject_root: str | None = None,
) -> DataFrame:
    """Store sessions as day shards, read back `[start, end]`, write per-date counts partitioned by session date.

    Passing the same `shard_root` and `table_root` again resumes an earlier
    run: only missing sessions are added, also to dates already stored.  Sessions
    whose date text names no day go to `reject_root` (default: beside the shards).
    `table_root` holds versions of the table of counts, read with `read_latest_snapshot`.
    """
    base = fresh_path(output_root(spark), "ingest_session_shards")
    shard_root = shard_root or f"{base}/shards"
    table_root = table_root or f"{base}/by_session_date"
    write_day_shards(read_table(spark, root, "web_sessions"), shard_root, reject_root or f"{shard_root}-rejects")
    ranged = read_shard_range(spark, shard_root, start, end, ["hits.product.sku"])
    store_summary(stage(spark, shard_summary(ranged), "shard_summary"), table_root)
    return read_latest_snapshot(spark, table_root, SUMMARY_SCHEMA).where(F.col("date").between(start, end)).orderBy("date")


INGEST_SESSION_SHARDS_SQL = """
SELECT date, CAST(strptime(date, '%Y%m%d') AS DATE) AS session_date, COUNT(*) AS sessions,
       CAST(SUM(len(hits)) AS BIGINT) AS hits,
       CAST(SUM(COALESCE(list_sum([len(h.product) FOR h IN hits]), 0)) AS BIGINT) AS products
FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331'
GROUP BY date ORDER BY date
"""
