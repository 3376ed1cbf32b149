"""Result sink: write a report as a Parquet table and hand back the written table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from trellis.session import checkpoint_root, fresh_path, output_root


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    order_by: list[Column] | None = None,
    out: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write `df` under `out` (default: the session's output folder) and read it back.

    Each run writes into a new folder, so a report is never half-replaced and
    no earlier result is deleted.  The returned frame reads the written files,
    which cuts the lineage of the computation; `order_by` re-applies the
    report's row order, which files do not keep.
    """
    path = fresh_path(out or output_root(spark), name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    result = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        result = result.select(*df.columns)
    if order_by:
        result = result.orderBy(*order_by)
    return result


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the shared checkpoint folder and read it back.

    The computation runs once and its lineage ends here, so a lost executor costs a read, not a rerun.
    """
    path = fresh_path(f"{checkpoint_root(spark)}/stages", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
