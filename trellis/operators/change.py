"""Period-over-period change: against the previous period present, or the previous calendar period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous_present(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add `out`: `value` of the same key's latest earlier row present (gaps skipped)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn(out, F.lag(value).over(w))


def with_previous_calendar(df: DataFrame, keys: list[str], period: Column, value: str, out: str) -> DataFrame:
    """Add `out`: `value` of the same key at exactly `period - 1`, NULL when absent.

    `period` is an integer period index (a year, or a month number within a
    year) unique per key; a range frame one step back finds the previous
    calendar period without a self-join.
    """
    w = Window.partitionBy(*keys).orderBy(period).rangeBetween(-1, -1)
    return df.withColumn(out, F.max(value).over(w))
