"""Date-sharded session storage: one folder per day, range reads, and idempotent appends.

Shards are Hive-style folders `date=YYYYMMDD` under one root, so a range read
is a partition filter on `date` and Spark lists only the matching folders.
Writers compare what a root holds with the source and append only the rows that
are missing.  A run after a stop, or after more sessions arrived, thus completes
each date without repeating a row, and no stored file is changed or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.columns import parse_compact_date
from trellis.sources.schemas import WEB_SESSIONS, prune
from trellis.sources.tables import path_exists


def valid_compact_date(text: F.Column) -> F.Column:
    """`text` is exactly eight digits naming a real calendar day."""
    return text.rlike(r"^[0-9]{8}$") & parse_compact_date(text).isNotNull()


def append_missing_rows(df: DataFrame, root: str, column: str) -> None:
    """Append the rows of `df` that `root`, partitioned by `column`, does not hold yet, repeats counted.

    A count and a sum of row hashes per partition tell which partitions are incomplete; only those are
    compared row by row.  Rows are clustered by the partition value with a rebalance hint over the
    session's shuffle partitions, so each value is written by few tasks and a heavy one is still split.
    """
    spark = df.sparkSession
    if path_exists(spark, root):
        stored = spark.read.schema(df.schema).parquet(root).select(*df.columns)
        content = [F.count("*").alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("hashes")]
        same = df.groupBy(column).agg(*content).intersect(stored.groupBy(column).agg(*content)).select(column)
        df = df.join(same, column, "left_anti").select(*df.columns).exceptAll(stored.join(same, column, "left_anti").select(*df.columns))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.hint("rebalance", parts, column).write.mode("append").partitionBy(column).parquet(root)


def write_day_shards(sessions: DataFrame, shard_root: str, reject_root: str | None = None) -> None:
    """Store sessions as one folder per valid `date`; those with other date text go unchanged to `reject_root`."""
    valid = F.coalesce(valid_compact_date(F.col("date")), F.lit(False))
    append_missing_rows(sessions.where(valid), shard_root, "date")
    if reject_root:
        append_missing_rows(sessions.where(~valid).withColumn("reason", F.lit("invalid_date")), reject_root, "reason")


def month_globs(shard_root: str, start: str, end: str) -> str:
    """One glob naming the shard folders of every month from `start` to `end` (`YYYYMMDD` text)."""
    y, m = int(start[:4]), int(start[4:6])
    last = (int(end[:4]), int(end[4:6]))
    months = []
    while (y, m) <= last:
        months.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{shard_root}/date={{{','.join(months)}}}*"


def read_shard_range(
    spark: SparkSession, shard_root: str, start: str, end: str, fields: list[str] | None = None
) -> DataFrame:
    """Sessions of the shards whose date lies in `[start, end]`, as one table with the declared schema.

    Only the folders of the months in the range are listed (a glob per
    month), and the exact day range is a partition filter on top, so shards
    outside the range are never opened; shard names that are not valid dates
    are rejected.
    """
    schema = WEB_SESSIONS if fields is None else prune(WEB_SESSIONS, ["date", *fields])
    months = month_globs(shard_root, start, end)
    if not spark._jvm.org.apache.spark.deploy.SparkHadoopUtil.get().globPath(spark._jvm.org.apache.hadoop.fs.Path(months)).nonEmpty():
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", shard_root).parquet(months)
    return df.where((F.col("date") >= start) & (F.col("date") <= end) & valid_compact_date(F.col("date")))
