"""Page steps, source credits and open carts on small sessions whose results are worked out by hand."""

import pytest

from trellis.plans import journeys as Jo
from trellis.sources.schemas import WEB_SESSIONS
from trellis.streaming import jobs as J

DAY = 86_400


def _hit(number, kind="PAGE", page=None, action="0", products=()):
    items = [{"sku": sku, "quantity": quantity, "revenue": revenue} for sku, quantity, revenue in products]
    return {"hit_number": number, "type": kind, "page_path": page, "ecommerce_action": {"action_type": action}, "product": items}


def _sessions(spark, rows):
    """Made-up sessions from (visitor, start, source, hits)."""
    full = [
        {"date": "20170101", "full_visitor_id": v, "visit_id": i, "visit_number": 1, "visit_start_time": at, "channel_grouping": "x",
         "traffic_source": {"source": source}, "device": {}, "totals": {"visits": 1}, "hits": hits}
        for i, (v, at, source, hits) in enumerate(rows)
    ]
    return spark.createDataFrame(full, WEB_SESSIONS)


def test_page_steps_follow_hit_numbers_and_end_in_exit(spark):
    first = [_hit(3, page="/b"), _hit(1, page="/a"), _hit(2, kind="EVENT", page="/x"), _hit(4, page="/b"), _hit(5)]
    sessions = _sessions(spark, [("u", 1, None, first), ("v", 2, None, [_hit(2, page="/b"), _hit(None, page="/a")]), ("w", 3, None, [])])
    got = {(r.page, r.next_page): (r.views, round(r.share, 6)) for r in Jo.page_transitions(sessions).collect()}
    assert got == {("/a", "/b"): (2, 1.0), ("/b", "/b"): (1, 0.333333), ("/b", "(exit)"): (2, 0.666667)}
    assert Jo.page_transitions(sessions.limit(0)).count() == 0


def test_revenue_is_credited_to_first_last_and_all_sources(spark):
    buy = lambda revenue: [_hit(1, action="6", products=[("s", 1, revenue * 1_000_000), ("t", 1, None)])]
    rows = [
        ("u", 10, "news", []), ("u", 2 * DAY, "mail", []), ("u", 2 * DAY + 5, None, buy(12)), ("u", 5 * DAY, "mail", buy(8)),
        ("u", 6 * DAY, "late", []),  # after the last purchase: no touch
        ("v", 50, None, buy(5)), ("w", 50, "idle", []),
    ]
    sessions = _sessions(spark, rows)
    sessions = sessions.union(sessions.where("visit_id = 2"))  # a repeated session counts once
    got = {r.source: (r.first_revenue, r.last_revenue, round(r.linear_revenue, 6)) for r in Jo.revenue_attribution(sessions).collect()}
    # 12 is shared by three touches, 8 by four
    assert got == {"news": (20.0, 0.0, 6.0), "mail": (0.0, 20.0, 8.0), "(direct)": (5.0, 5.0, 11.0)}


@pytest.mark.parametrize("backwards", [False, True])
def test_carts_stay_open_until_removed_or_bought(spark, tmp_path, backwards):
    rows = [
        ("u", 10, None, [_hit(1, action="3", products=[("a", 2, None), ("b", 1, None), ("c", None, None), (None, 1, None)])]),
        ("u", 20, None, [_hit(1, action="6", products=[("a", 2, 5)]), _hit(2, action="3", products=[("b", 4, None), ("b", 3, None)])]),
        ("v", 10, None, [_hit(1, action="3", products=[("a", 1, None)]), _hit(1, action="4", products=[("a", 1, None)])]),
    ]
    folders = {"source": str(tmp_path / "in"), "out": str(tmp_path / "out"), "checkpoint": str(tmp_path / "state")}
    for row in [*(rows[::-1] if backwards else rows), rows[0]]:  # each arrives in a run of its own, one of them twice
        _sessions(spark, [row]).write.mode("append").parquet(folders["source"])
        result = J.stream_abandoned_carts_job(spark, "", **folders)
    assert sorted(tuple(r) for r in result.collect()) == [("u", "b", 20, 4), ("u", "c", 10, None)]
