"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.sources.sinks import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (`a, b`; direction and repeats do not matter) with its component.

    Each round draws a new random order of the nodes, and every node merges into the first node within
    two links of it.  Links inside a merged node vanish and equal links collapse, so the list shrinks
    by a constant factor a round, also on long chains and around nodes with very many links.  The
    choices are minima, which combine before the shuffle.  Each round's choices and remaining links
    are written as tables, which keeps the lineage short.

    Returns `node, component`, one row per node that has a link to another node; `component` is the
    smallest node of the component.  Rows with a NULL end and links of a node with itself are ignored.
    """
    spark = links.sparkSession
    left = stage(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .where("a != b AND a IS NOT NULL").distinct(), "links")
    choices = []
    while not left.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(choices)), node).alias("order"), F.col(node).alias("node"))
        both = left.union(left.select("b", "a")).toDF("node", "other")
        near = both.groupBy("node").agg(F.min(order("other")).alias("best")).select("node", F.least("best", order("node")).alias("best"))
        near = stage(spark, near, "nearest")
        choice = both.join(near.toDF("other", "best"), "other").groupBy("node").agg(F.min("best").alias("best"))
        choice = stage(spark, choice.select("node", F.col("best.node").alias("into")), "choices")
        choices.append(choice)
        moved = left.join(choice.toDF("a", "_a"), "a").join(choice.toDF("b", "_b"), "b")
        moved = moved.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
        left = stage(spark, moved.where("a != b").distinct(), "links")
    if not choices:
        return left.toDF("node", "component")
    root = choices[-1].toDF("node", "root")
    for choice in reversed(choices[:-1]):
        root = choice.join(root.toDF("into", "root"), "into", "left").select("node", F.coalesce("root", "into").alias("root"))
    root = stage(spark, root, "roots")
    # written first: a join of two plain shuffles can be split where one component holds many nodes
    least = stage(spark, root.groupBy("root").agg(F.min("node").alias("component")), "least")
    return root.join(least, "root").select("node", "component")


def group_links(members: DataFrame) -> DataFrame:
    """Links `a, b` that join the nodes of each group of `members` (`group, node`) through its smallest node."""
    least = members.groupBy("group").agg(F.min("node").alias("a"))
    return members.join(least, "group").select("a", F.col("node").alias("b")).distinct()
