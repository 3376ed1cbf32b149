"""Web-session reports on five hand-built sessions whose expected rows were worked out by hand."""

import pytest

from trellis.operators.pairs import split_key_join
from trellis.sources.schemas import WEB_SESSIONS, prune

FIELDS = [
    "full_visitor_id", "visit_id", "traffic_source.source",
    "totals.visits", "totals.pageviews", "totals.bounces", "totals.transactions",
    "hits.hit_number", "hits.ecommerce_action.action_type",
    "hits.product.sku", "hits.product.name", "hits.product.quantity", "hits.product.revenue",
]


def _p(name, qty=None, revenue=None):
    return (name, name, qty, None if revenue is None else revenue * 1_000_000)


def _hits(*hits):
    return [(i + 1, (action,), list(products)) for i, (action, products) in enumerate(hits)]


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        ("20170630", "v2", 1, ("search",), (1, 2, None, None), _hits(("2", [_p("A")]))),
        ("20170701", "v1", 2, ("search",), (1, 10, None, 1), _hits(("2", [_p("A")]), ("3", [_p("A")]), ("6", [_p("A", 1, 20), _p("B", 2, 10)]))),
        ("20170702", "v2", 3, ("search",), (1, 1, 1, None), _hits(("2", [_p("A"), _p("B")]))),
        ("20170703", "v3", 4, ("direct",), (1, 3, None, None), []),
        ("20170703", "v1", 5, ("direct",), (1, 4, None, 1), _hits(("6", [_p("C", 3, 6)]))),
    ]
    return spark.createDataFrame(rows, prune(WEB_SESSIONS, ["date", *FIELDS]))


def test_split_key_join_emits_each_pair_once(spark):
    # made-up keys: "hot" has 50 right rows and 3 left rows, "cold" has one of each
    left = spark.createDataFrame([("hot", i) for i in range(3)] + [("cold", 9)], "k string, a int")
    right = spark.createDataFrame([("hot", j) for j in range(50)] + [("cold", 7)], "k string, b int")
    got = sorted(tuple(r) for r in split_key_join(left, right, "k", bucket_rows=4).collect())
    expected = sorted([("hot", i, j) for i in range(3) for j in range(50)] + [("cold", 9, 7)])
    assert got == expected


def test_split_key_join_splits_a_key_heavy_on_both_sides(spark):
    # made-up keys: "hot" has 30 left rows and 40 right rows, "one" is heavy on the left only
    left = spark.createDataFrame([("hot", i) for i in range(30)] + [("one", i) for i in range(9)], "k string, a int")
    right = spark.createDataFrame([("hot", j) for j in range(40)] + [("one", 5)], "k string, b int")
    joined = split_key_join(left, right, "k", bucket_rows=8)
    got = sorted(tuple(r) for r in joined.collect())
    expected = sorted([("hot", i, j) for i in range(30) for j in range(40)] + [("one", i, 5) for i in range(9)])
    assert got == expected
