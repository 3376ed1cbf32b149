"""Exactly-once result tables for streaming aggregates.

Small results are stored whole, large ones as their changes.

A streaming aggregate in complete mode emits its whole result after every
micro-batch.  `snapshot_writer` stores each emission in a folder of its own and
then adds a line to the table of commits.  Readers take the latest commit and
open only the folder it names, so an attempt that was cut off is never seen,
and a micro-batch replayed after a failure adds a second, equal result.

In update mode a micro-batch emits only the keys that it changed.  `changes_writer` stores these, with the
same table of commits, and `read_latest_rows` takes the newest row of each key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.sources.tables import path_exists

COMMIT = "batch long, attempt string"


def _commit(spark: SparkSession, out: str, batch_id: int, attempt: str) -> None:
    spark.createDataFrame([(batch_id, attempt)], COMMIT).coalesce(1).write.mode("append").parquet(f"{out}/commits")


def snapshot_writer(
    out: str, finish: Callable[[DataFrame], DataFrame] | None = None, partition_by: tuple[str, ...] = ()
) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function writing each complete result under `out`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        attempt = uuid.uuid4().hex
        result.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{out}/results/{batch_id}-{attempt}")
        _commit(batch.sparkSession, out, batch_id, attempt)

    return write


def changes_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function storing the rows that each micro-batch changed under `out`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{out}/changes/batch={batch_id}/attempt={attempt}")
        _commit(batch.sparkSession, out, batch_id, attempt)

    return write


def read_latest_rows(spark: SparkSession, out: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest committed row of each key under `out`; empty with `schema` when no batch has run."""
    if not path_exists(spark, f"{out}/commits"):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    done = spark.read.schema(COMMIT).parquet(f"{out}/commits")
    changes = spark.read.schema(stored).parquet(f"{out}/changes").join(done, ["batch", "attempt"], "left_semi")
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), "batch").alias("row")).select("row.*")


def latest_commit(spark: SparkSession, out: str) -> Row | None:
    """Batch number and attempt of the newest complete result under `out`, if there is one."""
    commits = f"{out}/commits"
    if not path_exists(spark, commits):
        return None
    return spark.read.schema(COMMIT).parquet(commits).orderBy(F.desc("batch"), "attempt").first()


def read_latest_snapshot(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The newest complete result under `out`; empty with `schema` when no batch has run."""
    latest = latest_commit(spark, out)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/results/{latest['batch']}-{latest['attempt']}").select(*schema.fieldNames())
