"""Where visitors go within a session, and which traffic sources lead them to a purchase."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.functions.columns import least_count
from trellis.plans.web import MICROS, session_revenue
from trellis.sources.sinks import publish, stage
from trellis.sources.tables import read_sessions, read_table

EXIT = "(exit)"
DIRECT = "(direct)"
MIN_SHARE = 0.01
MOST_SOURCES = 2_000
SKETCH_BITS = 14  # standard error of an estimate: 0.8 percent
PAGE_FIELDS = ["hits.hit_number", "hits.type", "hits.page_path", "hits.ecommerce_action.action_type", "hits.product.revenue"]


def _ordered_hits() -> Column:
    """A session's hits by number, equal or missing numbers in list order, with the page viewed and whether it is a purchase."""
    sold = lambda h: (h["ecommerce_action"]["action_type"] == "6") & F.exists(h["product"], lambda p: p["revenue"].isNotNull())
    return F.array_sort(F.transform("hits", lambda h, i: F.struct(
        h["hit_number"].isNotNull().alias("numbered"), h["hit_number"].alias("number"), i.alias("i"),
        F.when(h["type"] == "PAGE", h["page_path"]).alias("page"), F.coalesce(sold(h), F.lit(False)).alias("sold"),
    )))


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Steps from each page to the next page viewed in the same session, or to `(exit)`, with their share.

    Pages are put in order inside the session row, so sessions are never exploded hit by hit and only
    counted steps are shuffled.
    """
    viewed = F.transform(F.filter(_ordered_hits(), lambda h: h["page"].isNotNull()), lambda h: h["page"])
    pages = sessions.select(viewed.alias("pages")).where(F.size("pages") > 0)
    following = F.concat(F.slice("pages", F.lit(2), F.size("pages")), F.array(F.lit(EXIT)))
    steps = pages.select(F.explode(F.arrays_zip(F.col("pages").alias("page"), following.alias("next_page"))).alias("step"))
    counts = stage(sessions.sparkSession, steps.select("step.*").groupBy("page", "next_page").agg(F.count("*").alias("views")), "page_steps")
    totals = counts.groupBy("page").agg(F.sum("views").alias("total"))
    return counts.join(totals, "page").select("page", "next_page", "views", (F.col("views") / F.col("total")).alias("share"))


def session_content() -> Column:
    """A hash of a whole session row, by which repeated rows are known."""
    return F.sha2(F.to_json(F.struct("*")), 256)


def _touches(sessions: DataFrame) -> DataFrame:
    """Visitor, start, source and revenue of each session; fully identical rows count once.

    Sessions that already carry `content`, their `session_content`, need only the columns named here.
    """
    content = F.col("content") if "content" in sessions.columns else session_content()
    return sessions.select(
        F.col("full_visitor_id").alias("visitor"), F.col("visit_start_time").alias("at"),
        F.coalesce("traffic_source.source", F.lit(DIRECT)).alias("source"),
        F.greatest(F.coalesce(session_revenue(), F.lit(0)), F.lit(0)).alias("revenue"),
        content.alias("content"),
    ).distinct()


def revenue_attribution(sessions: DataFrame) -> DataFrame:
    """Product revenue credited to the first, to the last known, and in equal parts to all sources before a purchase.

    Every session of a visitor up to a purchase is a touch of it.  Credits are running totals along the
    visitor's sessions, so purchases are never paired with their touches.  The totals are taken within
    days and then over days, which spreads a visitor with very many sessions over many tasks.
    `sessions` holds all columns, since only fully identical rows count as repeats.
    """
    spark = sessions.sparkSession
    rows = _touches(sessions)
    day = F.floor(F.col("at") / 86_400).alias("day")
    touches = rows.groupBy("visitor", day, "at", "source").agg(F.count("*").alias("touches"), F.sum("revenue").alias("revenue"))
    touches = stage(spark, touches, "touches")

    known = F.min(F.when(F.col("source") != DIRECT, F.col("source")))
    times = touches.groupBy("visitor", "day", "at").agg(
        F.sum("touches").alias("touches"), F.sum("revenue").alias("revenue"), known.alias("known"), F.min("source").alias("any")
    )
    days = times.groupBy("visitor", "day").agg(
        F.sum("touches").alias("touches"), F.min(F.struct("at", "any")).alias("first"),
        F.max(F.when(F.col("known").isNotNull(), F.struct("at", "known"))).alias("last"),
    )
    earlier = Window.partitionBy("visitor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "visitor", "day", F.coalesce(F.sum("touches").over(earlier), F.lit(0)).alias("touches_before"),
        F.max("last").over(earlier)["known"].alias("known_before"), F.min("first").over(Window.partitionBy("visitor"))["any"].alias("first"),
    )
    so_far = Window.partitionBy("visitor", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credits = times.join(days, ["visitor", "day"]).select(
        "visitor", "day", "at", "revenue", "first",
        F.coalesce(F.last("known", ignorenulls=True).over(so_far), "known_before", F.lit(DIRECT)).alias("last"),
        (F.col("revenue") / (F.sum("touches").over(so_far) + F.col("touches_before"))).alias("part"),
    )
    credits = stage(spark, credits, "credits")

    later = Window.partitionBy("visitor").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    day_parts = credits.groupBy("visitor", "day").agg(F.sum("part").alias("part"))
    day_parts = day_parts.select("visitor", "day", F.coalesce(F.sum("part").over(later), F.lit(0.0)).alias("part_after"))
    from_here = Window.partitionBy("visitor", "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = credits.join(day_parts, ["visitor", "day"]).select(
        "visitor", "at", (F.sum("part").over(from_here) + F.col("part_after")).alias("credit")
    )
    zero = F.lit(0).cast("long")
    linear = touches.join(parts.where("credit > 0"), ["visitor", "at"]).select(
        "source", zero.alias("first"), zero.alias("last"), (F.col("touches") * F.col("credit")).alias("linear")
    )
    bought = credits.where("revenue > 0")
    none = F.lit(0.0)
    first = bought.select(F.col("first").alias("source"), F.col("revenue").alias("first"), zero.alias("last"), none.alias("linear"))
    last = bought.select(F.col("last").alias("source"), zero.alias("first"), F.col("revenue").alias("last"), none.alias("linear"))
    return linear.union(first).union(last).groupBy("source").agg(
        *[(F.sum(c) / MICROS).alias(f"{c}_revenue") for c in ("first", "last", "linear")]
    )


def purchase_paths(sessions: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sequences of two or more pages that at least `min_share` of the sessions view in that order, and how many of these buy.

    Only pages before a session's first purchase count.  Paths grow page by page.  For each path the sessions
    that hold it are kept as what they view after its earliest place, and equal remainders are one row with a
    count, so frequent beginnings cost a few rows however many sessions share them.
    """
    spark, hits = sessions.sparkSession, F.col("hits")
    sale = F.array_position(F.transform(hits, lambda h: h["sold"]), True)
    before = F.slice(hits, F.lit(1), F.when(sale > 0, sale - 1).otherwise(F.size(hits)).cast("int"))
    viewed = F.transform(F.filter(before, lambda h: h["page"].isNotNull()), lambda h: h["page"])
    rows = sessions.select(F.coalesce(_ordered_hits(), F.array()).alias("hits")).select(viewed.alias("rest"), (sale > 0).cast("long").alias("sales")).where(F.size("rest") > 0)
    counted = [F.sum("sessions").alias("sessions"), F.sum("sales").alias("sales")]
    held = stage(spark, rows.groupBy("rest").agg(F.count("*").alias("sessions"), F.sum("sales").alias("sales")), "viewed_pages")
    least = least_count(min_share, held.agg(F.sum("sessions")).first()[0] or 0)
    # pages that are rare by themselves are in no frequent path; the others are at most 1 / min_share for each page of a mean session
    pages = held.select(F.explode(F.array_distinct("rest")).alias("page"), "sessions").groupBy("page").agg(F.sum("sessions").alias("sessions"))
    common = [r["page"] for r in pages.where(F.col("sessions") >= least).collect()]
    held = held.select(F.array().cast("array<string>").alias("path"), F.filter("rest", lambda p: p.isin(common)).alias("rest"), "sessions", "sales")
    found = []
    while True:
        grown = held.select("*", F.explode(F.array_distinct("rest")).alias("page"))
        after = F.slice("rest", (F.array_position("rest", F.col("page")) + 1).cast("int"), F.size("rest"))
        grown = grown.select(F.concat("path", F.array("page")).alias("path"), after.alias("rest"), "sessions", "sales")
        grown = stage(spark, grown.groupBy("path", "rest").agg(*counted), "longer_paths")
        frequent = stage(spark, grown.groupBy("path").agg(*counted).where(F.col("sessions") >= least), "frequent_paths")
        if found and frequent.isEmpty():
            break
        found.append(frequent)
        held = grown.where(F.size("rest") > 0).join(frequent.select("path"), "path", "left_semi")
    share = (F.col("sales") / F.col("sessions")).alias("purchase_share")
    paths = reduce(DataFrame.union, found).where(F.size("path") > 1)
    return paths.select(F.array_join("path", " > ").alias("path"), F.size("path").cast("long").alias("steps"), "sessions", share)


def journey_steps(sessions: DataFrame) -> DataFrame:
    """How often visitors step from one place to another: `origin, target, ending, steps`.

    A purchase ends a journey, and so does a visitor's last session.  `origin` is NULL at the start of a journey,
    `target` at its end, where `ending` is `sale` or `none`.  Sessions are put in order within days, and days
    within a visitor, so a visitor with very many sessions is spread over tasks.
    """
    day = F.floor(F.col("at") / 86_400).alias("day")
    rows = stage(sessions.sparkSession, _touches(sessions).select("visitor", day, "at", "source", "revenue", "content"), "dated_touches")
    order = ["at", "source", "revenue", "content"]
    within, over = Window.partitionBy("visitor", "day").orderBy(*order), Window.partitionBy("visitor").orderBy("day")
    last = F.max(F.struct(*order))
    days = rows.groupBy("visitor", "day").agg(last.alias("last"))
    days = days.select("visitor", "day", F.lag("last").over(over).alias("previous"), F.lead("day").over(over).isNull().alias("final"))
    visits = rows.join(days, ["visitor", "day"]).withColumn("before", F.coalesce(F.lag(F.struct(*order)).over(within), "previous"))
    visits = visits.withColumn("ends", (F.col("revenue") > 0) | (F.col("final") & F.lead("at").over(within).isNull()))
    nothing = F.lit(None).cast("string")
    origin = F.when(F.col("before.revenue") == 0, F.col("before.source"))
    arrive = F.struct(origin.alias("origin"), F.col("source").alias("target"), nothing.alias("ending"))
    leave = F.struct(F.col("source").alias("origin"), nothing.alias("target"), F.when(F.col("revenue") > 0, "sale").otherwise("none").alias("ending"))
    steps = visits.select(F.explode(F.when(F.col("ends"), F.array(arrive, leave)).otherwise(F.array(arrive))).alias("step"), "revenue")
    return steps.select("step.*", F.when(F.col("step.ending") == "sale", F.col("revenue")).alias("revenue")).groupBy("origin", "target", "ending").agg(
        F.count("*").alias("steps"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def source_removal_effect(sessions: DataFrame) -> DataFrame:
    """Share of sales that would be lost if everyone who arrives through a source left instead, and revenue in that proportion.

    Sources are the places of a Markov chain whose steps are counted over all sessions.  Only the counts, one row
    per pair of sources, reach the driver, which solves the chain for all sources at once.
    """
    spark = sessions.sparkSession
    steps = stage(spark, journey_steps(sessions), "journey_steps")
    names = [r["target"] for r in steps.where("target IS NOT NULL").select("target").distinct().orderBy("target").limit(MOST_SOURCES + 1).collect()]
    if len(names) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} traffic sources: group them first")
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    chance, revenue = np.zeros((n + 1, n + 1)), 0  # last row: the start; last column: a sale
    totals = np.zeros(n + 1)
    for r in steps.collect():
        row = at.get(r["origin"], n)
        totals[row] += r["steps"]
        revenue += r["revenue"]
        if r["ending"] != "none":
            chance[row, at.get(r["target"], n)] += r["steps"]
    chance /= np.maximum(totals, 1)[:, None]
    visits = np.linalg.inv(np.eye(n) - chance[:n, :n])  # expected visits to each source from each source
    sale, reached = visits @ chance[:n, n], chance[n, :n] @ visits / np.diag(visits)
    lost = reached * sale  # chance to come through a source and buy afterwards
    bought = float(chance[n, :n] @ sale)
    effect = lost / bought if bought > 0 else np.zeros(n)
    credit = effect / effect.sum() * revenue / MICROS if bought > 0 else effect
    rows = [(name, round(float(e), 6), round(float(c), 6)) for name, e, c in zip(names, effect, credit)]
    return spark.createDataFrame(rows, "source string, removal_effect double, revenue double")


def daily_visitor_sketches(sessions: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct visitors per day and source, of a few KB up to 128 KB."""
    source = F.coalesce("traffic_source.source", F.lit(DIRECT)).alias("source")
    return sessions.groupBy("date", source).agg(F.theta_sketch_agg("full_visitor_id", SKETCH_BITS).alias("visitors"))


def visitor_overlap(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Estimated visitors that each two sources share between two days, from `daily_visitor_sketches` alone.

    The result has a row for every pair of sources; only their merged summaries, one per source, are paired.
    """
    merged = sketches.where(F.col("date").between(start, end)).groupBy("source").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors"))
    merged = stage(sketches.sparkSession, merged, "source_visitors")
    one, two = merged.toDF("source", "a"), merged.toDF("other_source", "b")
    count = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("double").alias(name)
    return one.join(two, F.col("source") < F.col("other_source")).select(
        "source", "other_source", count("a", "visitors"), count("b", "other_visitors"),
        count(F.theta_union("a", "b", SKETCH_BITS), "visitors_either"), count(F.theta_intersection("a", "b"), "visitors_both"),
    )


def page_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    sessions = read_sessions(spark, root, PAGE_FIELDS)
    return publish(spark, page_transitions(sessions), "page_transitions")


def revenue_attribution_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, revenue_attribution(read_table(spark, root, "web_sessions")), "revenue_attribution_by_source")


def purchase_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, purchase_paths(read_sessions(spark, root, PAGE_FIELDS)), "purchase_paths")


def source_removal_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, source_removal_effect(read_table(spark, root, "web_sessions")), "source_removal_effect")


def visitor_overlap_job(spark: SparkSession, root: str, start: str = "20170101", end: str = "20170331") -> DataFrame:
    """Store the daily summaries as `visitor_sketches`, then answer from them."""
    sessions = read_sessions(spark, root, ["full_visitor_id", "traffic_source.source"])
    sketches = publish(spark, daily_visitor_sketches(sessions), "visitor_sketches")
    return publish(spark, visitor_overlap(sketches, start, end), "visitor_overlap")
