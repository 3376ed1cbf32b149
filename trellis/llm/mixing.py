"""Mix documents from many sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.sources.sinks import stage

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 64  # random offsets tried per source; the one that comes nearest to the target is taken


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source, from one row per source (`source, source_size`).

    `weights` repeat over the sources in code point order, NULL last.  All targets together are `share`
    of all words, split by weight; a target stops at `most` times its source's size and the excess goes
    to the others by weight, until none is above.  Sources filled first have the least room per unit of
    weight, so one pass in that order finds the common level at which the others stop.  One task orders the
    sources, which are few beside the documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    room = sizes.withColumn("weight", weight).withColumn("room", most * F.col("source_size"))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = room.withColumn("level", left / weight_left).withColumn("full", F.col("level") * F.col("weight") > F.col("room"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return level.select("source", "source_size", F.least("room", F.coalesce(common * F.col("weight"), "room")).alias("target"))


def _copies(expected: Column, rank: Column, offset: Column) -> Column:
    """Whole numbers crossed when a running total moves from `rank - 1` to `rank` times `expected`."""
    return (F.floor(expected * rank + offset) - F.floor(expected * (rank - 1) + offset)).cast("long")


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17, offsets: int = OFFSETS
) -> DataFrame:
    """How often to emit each document so that every source gives its target number of words.

    A document's expected copies are its source's target over its source's size.  They are summed along
    the source, in order of document size so that long and short documents are thinned alike, and a
    document is emitted once for each whole number that the sum plus one random offset passes.  A
    document is thus never emitted more than `most` times, rounded up.  The sum is taken in two steps, over
    small groups and within them, so a source with a third of all documents is spread over many tasks.

    Returns one row per row of `docs` (`doc_id, text, source`; other columns are ignored): `doc_id, source,
    size, source_size, target, copies, taken` with `taken = copies * size`.  A NULL or empty text has
    size 0 and stays or goes like others; documents without a source form a source of their own.  Equal
    tables and seeds give equal results.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = stage(docs.sparkSession, rows, "document_sizes")  # the texts are read once
    rows = rows.withColumn("step", F.floor(2 * F.log2(F.col("size") + 1)).cast("int"))
    keys = ["source", "step", "part"]
    same = lambda a, b, names: [a[n].eqNullSafe(b[n]) for n in names]

    parts = rows.groupBy("source", "step").agg(F.ceil(F.cbrt(F.count("*"))).cast("int").alias("parts"))
    rows = rows.join(parts, same(rows, parts, ["source", "step"])).select(rows["*"], "parts")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).drop("parts")
    groups = rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("source").orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    groups = groups.join(targets, same(groups, targets, ["source"])).select(groups["*"], "source_size", "target")

    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("size", "doc_id"))
    rows = rows.withColumn("rank", rank)
    rows = rows.join(groups, same(rows, groups, keys)).select(
        "doc_id", rows["source"], "size", "source_size", "target", (F.col("rank") + F.col("before")).alias("rank")
    )
    rows = rows.withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))

    start = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1_000_003)) / 1_000_003
    offset = lambda i: F.pmod(start + i / offsets, F.lit(1.0))
    tried = rows.groupBy("source").agg(
        F.max("target").alias("target"),
        *[F.sum(F.col("size") * _copies(F.col("expected"), F.col("rank"), offset(i))).alias(f"taken_{i}") for i in range(offsets)],
    )
    error = [F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")).alias("error"), offset(i).alias("offset")) for i in range(offsets)]
    best = tried.select("source", F.array_min(F.array(*error))["offset"].alias("offset"))
    chosen = rows.join(best, same(rows, best, ["source"])).select(rows["*"], "offset")
    return chosen.withColumn("copies", _copies(F.col("expected"), F.col("rank"), F.col("offset"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
