"""Reusable operators against their direct window forms."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from trellis.operators.running import with_running_sum


def _direct_running_sum(df, keys, order, value, out):
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_running_sum_matches_range_window_with_ties_nulls_and_hot_key(spark):
    # made-up rows: a key with many rows on few days, ties, NULL values, a NULL key and a NULL order value
    rows = [("hot", d % 3, d) for d in range(300)]
    rows += [("a", 1, 5), ("a", 1, 2), ("a", 2, None), ("a", 3, 4), ("b", 1, None), ("b", 2, 3)]
    rows += [(None, 1, 7), (None, 1, 1), ("a", None, 9), ("a", None, 1)]
    df = spark.createDataFrame(rows, "k string, d int, v long")
    got = with_running_sum(df, ["k"], "d", "v", "run")
    want = _direct_running_sum(df, ["k"], "d", "v", "run")
    assert got.schema == want.schema
    assert _rows(got) == _rows(want)


def test_running_sum_keeps_the_decimal_type_of_a_plain_sum(spark):
    rows = [("x", 1, Decimal("1.25")), ("x", 2, Decimal("2.50")), ("y", 1, None)]
    df = spark.createDataFrame(rows, "k string, d int, v decimal(10,2)")
    got = with_running_sum(df, ["k"], "d", "v", "run")
    want = _direct_running_sum(df, ["k"], "d", "v", "run")
    assert got.schema == want.schema
    assert _rows(got) == _rows(want)


def test_running_sum_windows_only_per_key_and_order_sums(spark):
    df = spark.createDataFrame([("a", 1, 1)], "k string, d int, v long")
    text = with_running_sum(df, ["k"], "d", "v", "run")._jdf.queryExecution().executedPlan().toString()
    # the window's input is the aggregate of the rows, never the rows themselves
    window_at = text.index("Window [")
    assert "HashAggregate" in text[window_at:]
