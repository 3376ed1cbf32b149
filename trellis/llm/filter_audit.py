"""How filters of a corpus interact: what each removes in any order, from one table of failing rows per filter."""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.session import checkpoint_root
from trellis.sources.sinks import publish, stage

WORD = r"[^\x20\x09-\x0D]+"
LOSSES = {"good_lost": "quality", "toxic_lost": "toxic"}


def text_filters(least_words: int = 200, distinct_percent: int = 50, capital_percent: int = 2, marks: str = "#$%&*|") -> dict[str, Column]:
    """Conditions on `text` under which a document fails: too short, too repetitive, too many capitals, odd marks."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < least_words,
        "B": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > capital_percent * F.length("text"),
        "D": F.col("text").rlike("[" + "".join("\\" + m for m in marks) + "]"),
    }


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str | None = "E") -> DataFrame:
    """What every filter removes in every order of all filters, for each source.

    `filters` names conditions on `text` under which a document fails, by one letter each.  `repeats` names one more
    filter, failed by documents whose text equals that of a smaller `doc_id` anywhere in the table.

    A single scan writes one table of failing rows per filter.  For each set of filters that may come first,
    a semi-join of a filter's failing rows with theirs gives what is redundant, an anti-join what the filter
    removes itself.  Rows that pass all filters are only counted.  Tables that grow with the corpus are joined by
    merging: their files are small for the rows that they hold, so Spark would collect them on the driver.

    `docs` has `doc_id, text, source`, `labels` has `doc_id, quality, toxic`; other columns are ignored.  A NULL
    text reads as empty, a NULL source as the empty string.  Every row counts, those that share a `doc_id` too; a
    NULL `doc_id` is never a repeat and has no labels.  A document with several labels is good or toxic if one of
    them says so.  Returns one row per source (`part`), `filter_order` and `step`, with the counts `kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley`.  An empty table gives an empty result.
    """
    spark, names = docs.sparkSession, [*filters, *([repeats] if repeats else [])]
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"))
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in filters.items()]))
    rows = stage(spark, text.select("doc_id", "part", F.monotonically_increasing_id().alias("row"), failed.alias("failed"), F.sha2("text", 256).alias("digest")), "filter_rows")

    fails = rows.select("doc_id", "part", "row", F.explode("failed").alias("filter"))
    if repeats:
        # the first of each text is told by its id, so no task has to hold all copies of a text
        first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").hint("merge")
        again = rows.where("doc_id IS NOT NULL").join(first, ["doc_id", "digest"], "left_anti")
        fails = fails.unionByName(again.select("doc_id", "part", "row", F.lit(repeats).alias("filter")))
    marked = labels.groupBy("doc_id").agg(*[F.max(F.col(c) == 1).alias(name) for name, c in LOSSES.items()])
    fails = fails.join(marked.hint("merge"), "doc_id", "left").select("part", "row", "filter", *[F.coalesce(name, F.lit(False)).alias(name) for name in LOSSES])
    fails = publish(spark, fails, "failing_rows", out=f"{checkpoint_root(spark)}/stages", partition_by=["filter"])

    sets = [("".join(s), f) for f in names for n in range(len(names)) for s in combinations([x for x in names if x != f], n)]
    before = F.explode(F.filter(F.array(*[F.struct(F.lit(s).alias("earlier"), F.lit(f).alias("f")) for s, f in sets]), lambda s: s["f"] == F.col("filter")))
    due = fails.withColumn("set", before).select("part", "row", "filter", *LOSSES, F.col("set.earlier").alias("earlier"))
    prefixes = sorted({s for s, _ in sets if s})
    gone = fails.select("row", F.explode(F.filter(F.array(*[F.lit(s) for s in prefixes]), lambda s: F.contains(s, F.col("filter")))).alias("earlier")).hint("merge")

    keys = ["part", "filter", "earlier"]
    removed = due.join(gone, ["row", "earlier"], "left_anti").groupBy(*keys).agg(F.count("*").alias("removed"), *[F.count_if(name).alias(name) for name in LOSSES])
    redundant = due.join(gone, ["row", "earlier"], "left_semi").groupBy(*keys).agg(F.count("*").alias("redundant"))
    counts = stage(spark, removed.join(redundant, keys, "full"), "filter_counts")

    # a set of earlier filters stands for all orders in which it comes first
    weight = F.element_at(F.array(*[F.lit(factorial(n) * factorial(len(names) - 1 - n)) for n in range(len(names))]), F.length("earlier") + 1)
    whole = counts.groupBy("part", "filter").agg(
        F.sum(F.col("removed") * weight).alias("shapley"), F.max(F.when(F.length("earlier") == len(names) - 1, F.col("removed"))).alias("unique_fails")
    )
    orders = [
        F.struct(F.lit("".join(p)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(f).alias("filter"), F.lit("".join(x for x in names if x in p[:i])).alias("earlier"))
        for p in permutations(names) for i, f in enumerate(p)
    ]
    steps = rows.groupBy("part").agg(F.count("*").alias("rows")).withColumn("at", F.explode(F.array(*orders))).select("part", "rows", "at.*")
    steps = steps.join(counts, keys, "left").join(whole, ["part", "filter"], "left").na.fill(0)
    return steps.select("part", "filter_order", "step", "rows", "removed", "redundant", "unique_fails", *LOSSES, "shapley").transform(_with_kept)


def _with_kept(steps: DataFrame) -> DataFrame:
    """Rows left after each step; the steps of one order are few."""
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return steps.select("part", "filter_order", "step", (F.col("rows") - so_far).alias("kept"), "removed", "redundant", "unique_fails", *LOSSES, "shapley")
