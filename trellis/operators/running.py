"""Running totals where rows sharing an order value share a total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the key's rows ordered on or before this row.

    Rows sharing an order value share one total (a range frame); NULL values
    are skipped and the total is NULL until a value has been seen.

    Equal rows are folded into one with a count before the shuffle by key, and
    copied again afterwards, so the input is computed once.  However often its
    rows are repeated, a key reaches its task as its distinct rows only.
    """
    total_type = df.select(F.sum(value)).schema.fields[0].dataType
    folded = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = folded.withColumn(out, F.sum(F.col(value) * F.col("_copies")).over(w).cast(total_type))
    return totals.withColumn("_copies", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).drop("_copies")
