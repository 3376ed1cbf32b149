"""Cart reminders: each absence gives one, whatever the order within a day, repeats and restarts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trellis.sources.tables import read_table
from trellis.streaming.reminders import DAY, _judge_visits, stream_cart_reminders_job


def _expected(sessions) -> list[tuple]:
    """Reminders computed visit by visit from all sessions at once."""
    visitors, latest = {}, max(s.visit_start_time for s in sessions)
    for s in sessions:
        events = visitors.setdefault(s.full_visitor_id, {}).setdefault(s.visit_start_time, set())
        for h in s.hits or []:
            action = h.ecommerce_action.action_type if h.ecommerce_action else None
            if action in ("3", "4", "6"):
                events |= {(-1 if h.hit_number is None else h.hit_number, action != "3", p.sku) for p in h.product or [] if p.sku is not None}
    found = []
    for visitor, visits in visitors.items():
        cart = {}
        for at in sorted(visits):
            for _, cleared, sku in sorted(visits[at]):
                cart[sku] = not cleared
            away = not any(at < other <= at + DAY for other in visits)
            if any(cart.values()) and away and at + DAY <= latest - DAY:
                found.append((visitor, at, at + DAY, sum(cart.values())))
    return sorted(found, key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reminders_of_a_table_equal_a_direct_computation(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(map(tuple, stream_cart_reminders_job(spark, root).collect()), key=str)
    assert got == _expected(read_table(spark, root, "web_sessions").collect()) and got


def test_weeks_that_arrive_one_by_one_with_repeats_and_restarts(spark, sf0001, tmp_path):
    sessions = read_table(spark, sf0001, "web_sessions").where("date BETWEEN '20170101' AND '20170331'")
    source, places = f"{tmp_path}/in", {"out": f"{tmp_path}/out", "checkpoint": f"{tmp_path}/state"}
    weeks = [(f"201701{a:02d}", f"201701{a + 9:02d}") for a in (1, 11, 21)] + [("20170131", "20170228"), ("20170301", "20170331")]
    for first, last in weeks:
        part = sessions.where(F.col("date").between(first, last))
        part.union(part.sample(0.3, seed=1)).orderBy(F.rand(2)).coalesce(1).write.mode("append").parquet(source)
        got = stream_cart_reminders_job(spark, "", source=source, **places)
    again = stream_cart_reminders_job(spark, "", source=source, **places)
    expected = _expected(sessions.collect())
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, again.collect()), key=str) == expected and expected


class _State:
    """The state of one group, as a state function sees it."""

    exists, held, timer = False, None, None

    def __init__(self, watermark):
        self.watermark = watermark

    def getCurrentWatermarkMs(self):
        return self.watermark * 1000

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.timer = at


def test_one_call_judges_many_visitors():
    added = [{"sku": "a", "place": 1, "cleared": False}]
    visits = pd.DataFrame([(f"v{i}", i, added if i % 2 else None) for i in range(100)], columns=["full_visitor_id", "visit_start_time", "events"])
    state = _State(DAY + 49)
    (sent,) = _judge_visits((7,), iter([visits]), state)
    assert [tuple(r) for r in sent.itertuples(index=False)] == [(f"v{i}", i, i + DAY, 1) for i in range(1, 50, 2)]
    assert state.timer == (DAY + 50) * 1000 - 1
    state.watermark = 3 * DAY
    (sent,) = _judge_visits((7,), iter([]), state)
    assert list(sent.full_visitor_id) == [f"v{i}" for i in range(51, 100, 2)]
