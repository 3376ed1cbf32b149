import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.functions.columns import (
    decimal_key,
    element_count,
    in_months,
    in_year,
    month_year_label,
    parse_compact_date,
    ratio,
    round_ratio,
    year_text,
    year_week_text,
)
from trellis.sources.schemas import WEB_SESSIONS, prune


def test_round_ratio_edges(spark):
    rows = [(201, 200, 2), (-1, 8, 2), (-1, 1000, 2), (1, 0, 2), (None, 3, 1), (7, 100, 4), (5, 2, 0), (-5, 2, 0), (1, -8, 2)]
    df = spark.createDataFrame(rows, "n long, d long, k int")
    got = [
        df.where((F.col("n").eqNullSafe(n)) & (F.col("d") == d)).select(round_ratio(F.col("n"), F.col("d"), k)).first()[0]
        for n, d, k in rows
    ]
    assert got == [1.01, -0.13, 0.0, None, None, 0.07, 3.0, -3.0, -0.13]
    assert str(got[2]) == "0.0"  # never -0.0


def test_round_ratio_matches_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    pairs = [(n, d) for n in range(-60, 61, 7) for d in (1, 3, 7, 8, 16, 200, 999)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", round_ratio(F.col("n"), F.col("d"), 2).alias("r"))
    for n, d, r in df.collect():
        expected = float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r == expected, (n, d, r, expected)


def test_ratio_null_and_zero(spark):
    df = spark.createDataFrame([(1, 0), (None, 2), (3, 4)], "a long, b long")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [None, None, 0.75]


def test_year_week_matches_strftime(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 365 * 40, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", year_week_text(F.col("d")).alias("w"))
    for d, w in df.collect():
        assert w == d.strftime("%Y%W"), d
    got = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2017, 6, 5),)], "d date").select(year_week_text(F.col("d")))
    assert [r[0] for r in got.collect()] == ["201700", "201723"]


def test_labels_and_year_ranges(spark):
    ts = [dt.datetime(2011, 9, 5, 13, 0), dt.datetime(2014, 12, 31, 23, 59, 59), dt.datetime(2015, 1, 1)]
    df = spark.createDataFrame([(t,) for t in ts], T.StructType([T.StructField("ts", T.TimestampNTZType())]))
    out = df.select(
        month_year_label(F.col("ts")), year_text(F.col("ts")), in_year(F.col("ts"), 2014), in_months(F.col("ts"), (2014, 12), 1)
    ).collect()
    assert [tuple(r) for r in out] == [
        ("Sep 2011", "2011", False, False),
        ("Dec 2014", "2014", True, True),
        ("Jan 2015", "2015", False, False),
    ]


def test_decimal_key_and_compact_dates(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("12.5",), ("abc",), (None,), (" 7 ",)], "k string")
    assert [r[0] for r in df.select(decimal_key(F.col("k"))).collect()] == [12, 12, None, None, None, 7]
    dates = spark.createDataFrame([("20170131",), ("20170231",), ("2017013",), ("abcdefgh",)], "t string")
    assert [r[0] for r in dates.select(parse_compact_date(F.col("t"))).collect()][:2] == [dt.date(2017, 1, 31), None]


def test_prune_keeps_only_named_paths():
    pruned = prune(WEB_SESSIONS, ["date", "totals.visits", "hits.product.revenue"])
    assert pruned.simpleString() == (
        "struct<date:string,totals:struct<visits:bigint>,hits:array<struct<product:array<struct<revenue:bigint>>>>>"
    )
    with pytest.raises(KeyError):
        prune(WEB_SESSIONS, ["totals.nope"])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_element_count_of_null_array_is_zero(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
        assert [r[0] for r in df.select(element_count(F.col("a"))).collect()] == [2, 0, 0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
