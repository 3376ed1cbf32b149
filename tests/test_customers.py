"""Order checks worked out by hand, and properties of the customer segments."""

import datetime as dt
import re
from decimal import Decimal

import numpy as np

from trellis.plans import customers as C


def test_order_states(spark):
    lines = spark.createDataFrame(
        [(1, Decimal("2.5")), (1, Decimal("1.00004")), (2, Decimal("3")), (3, Decimal("4"))], "sales_order_id long, line_total decimal(38,6)"
    )
    header = spark.createDataFrame([(1, Decimal("3.5")), (2, Decimal("3.1")), (4, Decimal("0"))], "sales_order_id long, sub_total decimal(19,4)")
    got = {r.sales_order_id: (r.lines, r.lines_total, r.state) for r in C.order_states(lines, header).collect()}
    assert got == {
        1: (2, Decimal("3.50004"), "ok"), 2: (1, Decimal("3"), "differs"), 3: (1, Decimal("4"), "no header"), 4: (0, None, "no lines"),
    }


def _orders(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, order_date timestamp_ntz, status long, total_due decimal(19,4)")


def test_customers_belong_to_the_nearest_segment(spark):
    rng = np.random.default_rng(3)
    start, rows = dt.datetime(2014, 1, 1), []
    for customer in range(200):
        for _ in range(int(rng.integers(1, 9))):
            rows.append((customer, start + dt.timedelta(days=int(rng.integers(0, 300))), 5, Decimal(int(rng.integers(1, 5000)))))
    rows += [(None, start, 5, Decimal(1)), (999, start, 1, Decimal(1))]  # no customer, not shipped
    got = C.customer_segments(_orders(spark, rows), k=4).toPandas()
    assert len(got) == 200 and set(got.segment) == {1, 2, 3, 4}
    assert got.groupby("segment").value.mean().is_monotonic_decreasing
    x = np.stack([-(got.last_order.max() - got.last_order).dt.days, np.log(got.orders), np.log1p(got.value)], axis=1)
    x = (x - x.mean(0)) / x.std(0)
    means = np.stack([x[got.segment == s].mean(0) for s in range(1, 5)])
    nearest = np.linalg.norm(x[:, None] - means, axis=2).argmin(1) + 1
    assert (nearest != got.segment).mean() <= 0.01


def test_few_customers(spark):
    same = [(i, dt.datetime(2014, 1, 1), 5, Decimal(7)) for i in range(3)]
    assert {r.segment for r in C.customer_segments(_orders(spark, same)).collect()} == {1}
    assert C.customer_segments(_orders(spark, [])).count() == 0


def test_checked_lines_are_exchanged_by_order_only(spark, monkeypatch):
    lines = spark.createDataFrame(
        [(1, 1, Decimal("2")), (1, 1, Decimal("2")), (1, 2, Decimal("3")), (2, 3, Decimal("4")), (3, 4, Decimal("5"))],
        "sales_order_id long, sales_order_detail_id long, line_total decimal(38,6)",
    )
    header = spark.createDataFrame([(1, Decimal("5")), (2, Decimal("9")), (4, Decimal("0"))], "sales_order_id long, sub_total decimal(19,4)")
    monkeypatch.setattr(C, "stage", lambda spark, df, name: df)
    found = C.checked_lines(lines, header)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(sales_order_id" in plan and not re.search(r"hashpartitioning\([^()]*sales_order_detail_id", plan)
    assert sorted((r.sales_order_detail_id, r.passed) for r in found.collect()) == [(1, True), (2, True), (3, False), (4, False)]
