"""Reminders for visitors who leave products in the cart and stay away for a day, each sent once.

Visitors share keyed states with a timer, a fixed number of them, because each call of a state function costs
far more than the visits of one visitor.  The watermark stays one day behind the latest session, so once it passes a reminder's due time, every session up to that time has arrived and the decision is
final.  Sessions of one day may therefore arrive in any order and repeatedly, as long as the days come in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trellis.plans.web import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART
from trellis.sources.tables import stream_table, table_path
from trellis.streaming.jobs import append_stream

DAY = 86_400
REMINDERS = "full_visitor_id string, last_visit long, due_at long, products long"
GROUPS = 4_096  # states that visitors are dealt to; a stream keeps this number for as long as its checkpoint lasts
# of each visitor: products in the cart after the visits already judged, and the visits still waiting for their due time
STATE = (
    "visitors array<struct<visitor: string, cart: array<string>, "
    "visits: array<struct<at: long, events: array<struct<sku: string, place: long, cleared: boolean>>>>>>"
)
FIELDS = ["full_visitor_id", "visit_start_time", "hits.hit_number", "hits.ecommerce_action.action_type", "hits.product.sku"]


def _cart_events() -> Column:
    """Products that a session adds, removes or buys, with the number of the hit (missing: -1, before all others)."""
    action = lambda h: h["ecommerce_action"]["action_type"]
    hits = F.filter("hits", lambda h: action(h).isin(ADD_TO_CART, REMOVE_FROM_CART, PURCHASE) & h["product"].isNotNull())
    return F.flatten(F.transform(hits, lambda h: F.transform(
        F.filter(h["product"], lambda p: p["sku"].isNotNull()),
        lambda p: F.struct(
            p["sku"].alias("sku"), F.coalesce(h["hit_number"], F.lit(-1)).cast("long").alias("place"), (action(h) != ADD_TO_CART).alias("cleared")
        ),
    )))


def _judge_visits(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the new sessions of a group of visitors to the waiting ones and send the reminders whose due time has passed."""
    visitors = {}
    for visitor, cart, waiting in state.get[0] if state.exists else ():
        visitors[visitor] = set(cart), {at: {sku: (place, cleared) for sku, place, cleared in events} for at, events in waiting}
    for chunk in chunks:
        for visitor, at, events in zip(chunk["full_visitor_id"], chunk["visit_start_time"], chunk["events"]):
            latest = visitors.setdefault(visitor, (set(), {}))[1].setdefault(int(at), {})
            for e in events if events is not None else ():
                event = (int(e["place"]), bool(e["cleared"]))
                latest[e["sku"]] = max(latest.get(e["sku"], event), event)

    complete_until = state.getCurrentWatermarkMs() // 1000
    found, held, due = [], [], []
    for visitor, (cart, visits) in visitors.items():
        times = sorted(visits)
        for at, following in zip(times, [*times[1:], None]):
            if at + DAY > complete_until:
                break
            for sku, (_, cleared) in visits.pop(at).items():
                (cart.discard if cleared else cart.add)(sku)
            if cart and (following is None or following > at + DAY):
                found.append((visitor, at, at + DAY, len(cart)))
        if visits or cart:
            held.append((visitor, sorted(cart), [(at, [(sku, *event) for sku, event in events.items()]) for at, events in sorted(visits.items())]))
        if visits:
            due.append(min(visits) + DAY)

    if held:
        state.update((held,))
        if due:  # a timer fires once the watermark is past it
            state.setTimeoutTimestamp(min(due) * 1000 - 1)
    elif state.exists:
        state.remove()
    if found:
        yield pd.DataFrame(found, columns=["full_visitor_id", "last_visit", "due_at", "products"])


def cart_reminders(sessions: DataFrame) -> DataFrame:
    """Reminders due a day after each visit that leaves products in the cart and is not followed by another until then.

    `sessions` is a stream in order of date.  Sessions without a start time have no place in it and are left out.
    The state holds a visitor's cart and the visits of about two days, and a session reaches it as its cart events only.
    """
    visits = sessions.where("visit_start_time IS NOT NULL").select(
        F.pmod(F.xxhash64("full_visitor_id"), F.lit(GROUPS)).alias("group"),
        "full_visitor_id", "visit_start_time", _cart_events().alias("events"), F.timestamp_seconds("visit_start_time").alias("at"),
    )
    return visits.withWatermark("at", f"{DAY} seconds").groupBy("group").applyInPandasWithState(
        _judge_visits, REMINDERS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def stream_cart_reminders_job(
    spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None,
    checkpoint: str | None = None, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each reminder once to a Parquet table; the last day before the latest session is still undecided."""
    sessions = stream_table(spark, source or table_path(root, "web_sessions"), "web_sessions", ["date", *FIELDS], files_per_trigger)
    return append_stream(spark, "stream_cart_reminders", cart_reminders(sessions), out, checkpoint, trigger)
