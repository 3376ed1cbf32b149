"""Baskets, stock, work orders and reorder times against direct re-computations over small tables with odd rows."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trellis.plans import customers, production
from trellis.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_stock_at_order(spark, scale, request):
    root = request.getfixturevalue(scale)
    lines, made = read_table(spark, root, "sales_order_detail"), read_table(spark, root, "work_order")
    got = {r.sales_order_detail_id: tuple(r)[1:] for r in production.stock_at_order(lines, made).collect()}
    stock = defaultdict(list)
    for r in made.collect():
        stock[r.product_id].append((r.modified_date.date(), r.stocked_qty))
    by_product = defaultdict(list)
    for r in {r.sales_order_detail_id: r for r in lines.collect()}.values():
        by_product[r.product_id].append((r.modified_date.date(), r.sales_order_detail_id, r.order_qty))
    assert len(got) == sum(map(len, by_product.values()))
    for product, rows in by_product.items():
        arrivals, sold, arrived, at = sorted(stock[product]), 0, 0, 0
        for day, line, quantity in sorted(rows):
            while at < len(arrivals) and arrivals[at][0] <= day:
                arrived, at = arrived + arrivals[at][1], at + 1
            before = arrived - sold if arrivals else None
            assert got[line] == (product, day, quantity, before, None if before is None else before >= quantity)
            sold += quantity


def test_work_orders_in_progress(spark):
    day = lambda n, hour=0: datetime(2020, 1, 1, hour) + timedelta(n)
    rng = random.Random(5)
    rows = [(rng.randint(1, 3), rng.randint(1, 9), day(s, 5), rng.choice([None, day(s + rng.randint(-1, 9), 7)]), day(s + rng.randint(-3, 6))) for s in [rng.randint(0, 20) for _ in range(60)]]
    table = spark.createDataFrame(rows, "product_id long, order_qty long, start_date timestamp_ntz, end_date timestamp_ntz, due_date timestamp_ntz")
    last = max(t for r in rows for t in r[2:4] if t).date()
    expected = defaultdict(lambda: [0, 0, 0])
    for product, quantity, start, end, due in rows:
        at = start.date()
        while at <= last and (end is None or at < end.date()):
            total = expected[at, product]
            expected[at, product] = [total[0] + 1, total[1] + quantity, total[2] + (due.date() < at)]
            at += timedelta(1)
    assert {(r.day, r.product_id): list(r)[2:] for r in production.work_orders_in_progress(table).collect()} == dict(expected)
    assert production.work_orders_in_progress(table.limit(0)).count() == 0


def test_time_to_next_order(spark):
    day = lambda n: datetime(2020, 1, 1, 9) + timedelta(n)
    # customer 1 orders twice on one day; 2 once; 3 ends with the latest day; 4 is not shipped; NULL customers don't count
    given = [(1, 0), (1, 0), (1, 5), (2, 1), (3, 2), (3, 7), (3, 10), (None, 30)]
    rows = [(c, day(n), 5) for c, n in given] + [(4, day(60), 4)]
    got = customers.time_to_next_order(spark.createDataFrame(rows, "customer_id long, order_date timestamp_ntz, status long")).orderBy("days").collect()
    # waits: 5 (ended), 5 (open), 9 (open), 5 (ended), 3 (ended), 0 (open)
    assert [(r.days, r.waiting, r.reordered) for r in got] == [(3, 5, 1), (5, 4, 2)]
    assert [round(r.still_waiting, 9) for r in got] == [0.8, 0.4]
    alone = spark.createDataFrame([(1, day(0), 5), (1, day(4), 5)], "customer_id long, order_date timestamp_ntz, status long")
    assert [tuple(r) for r in customers.time_to_next_order(alone).collect()] == [(4, 1, 1, 0.0)]


def test_customer_value_forecast(spark, sf001):
    header = read_table(spark, sf001, "sales_order_header", ["customer_id", "order_date", "status", "total_due"])
    rows = {r.customer_id: r for r in customers.customer_value_forecast(header).collect()}
    error = lambda name: sum((r[name] - r.actual_value) ** 2 for r in rows.values())
    assert error("expected_value") < error("previous_value") and all(r.expected_value >= 0 for r in rows.values())
    early = customers.customer_value_forecast(header.where(F.col("order_date") < "2014-01-01")).collect()
    assert {r.customer_id: round(r.expected_value, 4) for r in early} == {c: round(r.expected_value, 4) for c, r in rows.items()}
    since, until = date(2014, 1, 1), date(2014, 7, 1)
    actual = defaultdict(float)
    for r in header.where("status = 5").collect():
        if since <= r.order_date.date() < until:
            actual[r.customer_id] += float(r.total_due)
    assert all(math.isclose(r.actual_value, actual[c], abs_tol=1e-6) for c, r in rows.items())
