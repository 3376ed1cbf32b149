"""Cohorts: each entity's first active period and its activity relative to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_activity(activity: DataFrame, entity: str, period: str) -> DataFrame:
    """Distinct (entity, period) rows with `cohort` (first period) and `offset`.

    The first period comes from a window minimum over the entity, which
    replaces a join of the activity with its own summary.  A NULL entity
    belongs to no cohort: its `cohort` and `offset` are NULL.
    """
    active = activity.select(entity, period).distinct()
    first = F.min(period).over(Window.partitionBy(entity))
    cohort = F.when(F.col(entity).isNotNull(), first)
    return (
        active.withColumn("cohort", cohort)
        .withColumn("offset", F.col(period) - F.col("cohort"))
    )
