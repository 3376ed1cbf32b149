"""Phases of each country's epidemic, divided where its growth changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from trellis.plans.forecast import repaired_case_series
from trellis.sources.sinks import publish
from trellis.sources.tables import read_table


def case_waves(repaired: DataFrame, least_days: int = 14, penalty: float = 2.0) -> DataFrame:
    """Phases of growth and decline of each country, from `repaired_case_series`.

    A phase is a straight line through the logarithms of the weekly mean of cases.  The division has the least
    sum of squared deviations plus `penalty` per phase, found over all divisions by dynamic programming.  Each task
    holds the days of one country at a time.
    """

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        y = np.log1p(days["repaired_cases"].rolling(7, min_periods=1).mean().to_numpy(float))
        n, t = len(y), np.arange(len(y), dtype=float)
        y_mean = y.mean()
        sums = np.concatenate([np.zeros((1, 5)), np.cumsum(np.stack([t, y - y_mean, t * t, t * (y - y_mean), (y - y_mean) ** 2], axis=1), axis=0)])

        def line(first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
            """Misfit and slope of the best line over the days from each `first` to `end`, without `end`."""
            count = end - first
            st, sy, stt, sty, syy = (sums[end] - sums[first]).T
            spread, joint = stt - st * st / count, sty - st * sy / count
            slope = np.divide(joint, spread, out=np.zeros_like(joint), where=spread > 0)
            return np.maximum(syy - sy * sy / count - slope * joint, 0), slope

        best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        best[0] = 0
        for end in range(min(n, least_days), n + 1):
            first = np.arange(0, max(end - least_days, 0) + 1)
            cost = best[first] + line(first, end)[0] + penalty
            cut[end], best[end] = cost.argmin(), cost.min()
        ends = [n]
        while cut[ends[-1]]:
            ends.append(int(cut[ends[-1]]))
        rows = []
        for first, end in zip([*ends[1:], 0][::-1], ends[::-1]):
            slope = round(float(line(np.array([first]), end)[1][0]), 6) + 0.0 if end - first > 1 else None
            rows.append((days["location"][0], days["date"][first], days["date"][end - 1], slope, int(days["repaired_cases"][first:end].sum())))
        return pd.DataFrame(rows, columns=["location", "phase_start", "phase_end", "daily_growth", "cases"])

    schema = "location string, phase_start date, phase_end date, daily_growth double, cases long"
    return repaired.select("location", "date", "repaired_cases").groupBy("location").applyInPandas(divide, schema)


def case_waves_job(spark: SparkSession, root: str) -> DataFrame:
    cases = read_table(spark, root, "daily_cases", ["continent", "location", "date", "new_cases"])
    return publish(spark, case_waves(repaired_case_series(cases)), "case_waves")
