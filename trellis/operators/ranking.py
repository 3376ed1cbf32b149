"""Top-k with ties: keep the rows holding the k highest distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_dense(df: DataFrame, value: str, k: int, partition_by: list[str] | None = None, rank: str = "rk") -> DataFrame:
    """Rows whose dense rank of `value` (highest first, NULL last) is at most `k`.

    With `partition_by`, ranks restart in each group; Spark pushes the rank
    filter below the shuffle (a per-partition group limit), so only the
    candidates of each group move.  Without it the ranking is global and is
    planned so that no single task sees all rows: the k highest distinct
    values are found with a distributed top-k over the distinct values, ranked
    among themselves (k rows), and joined back to the rows that hold them.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
        return df.withColumn(rank, F.dense_rank().over(w)).where(F.col(rank) <= k)
    top = (
        df.select(value)
        .distinct()
        .orderBy(F.col(value).desc_nulls_last())
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(F.col(value).desc_nulls_last())))
        .withColumnRenamed(value, "_top_value")
    )
    joined = df.join(F.broadcast(top), df[value].eqNullSafe(top["_top_value"]), "inner")
    return joined.drop("_top_value")
