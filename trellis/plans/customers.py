"""Checks of orders against their lines, and customer segments from the order history."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.sources.sinks import publish, stage
from trellis.sources.tables import read_table

ROUNDING = "0.0001"  # headers are rounded to four places
SHIPPED = 5
SEGMENTS = 5


def order_states(lines: DataFrame, header: DataFrame) -> DataFrame:
    """One row per order of either table: its lines, their exact total, the header's, and whether they agree.

    `lines` holds no repeated rows.  `state` is `no header`, `no lines`, `differs` or `ok`.
    """
    totals = lines.groupBy("sales_order_id").agg(F.count("*").alias("lines"), F.sum("line_total").cast("decimal(38,6)").alias("lines_total"))
    heads = header.groupBy("sales_order_id").agg(F.max("sub_total").alias("sub_total"), F.lit(True).alias("headed"))
    both = totals.join(heads, "sales_order_id", "full")
    apart = F.abs(F.col("lines_total") - F.col("sub_total")) > F.lit(ROUNDING).cast("decimal(5,4)")
    state = (
        F.when(F.col("headed").isNull(), "no header").when(F.col("lines").isNull(), "no lines").when(apart, "differs").otherwise("ok")
    )
    return both.select("sales_order_id", F.coalesce("lines", F.lit(0)).alias("lines"), "lines_total", "sub_total", state.alias("state"))


def checked_lines(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Every different line once, with whether its order `passed` all checks, as a stored table.

    Whole lines are exchanged a single time, by order: equal lines, an order's total and its verdict all meet there.
    """
    lines = lines.repartition("sales_order_id").distinct()
    passed = order_states(lines, header).select("sales_order_id", (F.col("state") == "ok").alias("passed"))
    found = lines.join(passed, "sales_order_id", "left").select(*lines.columns, F.coalesce("passed", F.lit(False)).alias("passed"))
    return stage(lines.sparkSession, found, "order_lines")


def customer_segments(header: DataFrame, k: int = SEGMENTS, status: int = SHIPPED, seed: int = 7) -> DataFrame:
    """Customers in `k` segments by time since the last order, number of orders and their value (k-means).

    The measures are put on one scale first.  Customers with equal measures form one weighted point, so
    they share a segment and the fit works on distinct points.  Segment 1 has the highest mean value.
    With fewer than `k` distinct customers there are as many segments as distinct ones.
    """
    spark = header.sparkSession
    orders = header.where((F.col("status") == status) & F.col("customer_id").isNotNull())
    found = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("orders"), F.sum("total_due").cast("double").alias("value")
    )
    found = stage(spark, found, "customers")
    latest = found.agg(F.max("last_order")).first()[0]
    measures = {
        "recency": F.datediff(F.lit(latest), "last_order").cast("double"),
        "frequency": F.log("orders"),
        "worth": F.log1p(F.greatest("value", F.lit(0.0))),
    }
    known = found.select("*", *[c.alias(n) for n, c in measures.items()])
    spread = known.agg(*[f(n).alias(f"{n}_{f.__name__}") for n in measures for f in (F.avg, F.stddev_pop)]).first()

    def scaled(name: str) -> Column:
        deviation = spread[f"{name}_stddev_pop"] or 0.0
        return ((F.col(name) - spread[f"{name}_avg"]) / deviation if deviation > 1e-9 else F.lit(0.0)).alias(name)

    columns = ["customer_id", "last_order", "orders", "value"]
    rows = VectorAssembler(inputCols=list(measures), outputCol="features").transform(known.select(*columns, *[scaled(n) for n in measures]))
    points = stage(spark, rows.groupBy(*measures).agg(F.first("features").alias("features"), F.count("*").cast("double").alias("weight")), "points")
    distinct = points.count()
    if distinct < 2:
        return found.select(*columns, F.lit(1).cast("long").alias("segment"))
    for attempt in range(10):  # a start that leaves a segment empty is drawn again
        model = KMeans(k=min(k, distinct), seed=seed + attempt, weightCol="weight", maxIter=200, tol=1e-6).fit(points)
        if all(model.summary.clusterSizes):
            break
    placed = stage(spark, model.transform(rows).select(*columns, "prediction"), "placed")
    means = placed.groupBy("prediction").agg(F.avg("value").alias("mean"))
    numbers = means.select("prediction", F.row_number().over(Window.orderBy(F.desc("mean"), "prediction")).cast("long").alias("segment"))
    return placed.join(F.broadcast(numbers), "prediction").select(*columns, "segment")


def time_to_next_order(header: DataFrame, status: int = SHIPPED) -> DataFrame:
    """How many waits for a customer's next order last at least, and end after, a number of days.

    Every day with orders opens a wait.  A customer's last wait has not ended; it counts for as long as it has
    been observed, so the share still waiting is not too low.  That share is the running product over the days
    at which waits end.  Only the counts per number of days, at most one per day of history, meet in one task.
    """
    counted = (F.col("status") == status) & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    days = stage(header.sparkSession, header.where(counted).select("customer_id", F.to_date("order_date").alias("day")).distinct(), "order_days")
    latest = days.agg(F.max("day")).first()[0]
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = days.select(F.datediff(F.coalesce(following, F.lit(latest)), "day").cast("long").alias("days"), following.isNotNull().alias("ended"))
    counts = waits.groupBy("days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("reordered"))
    longer, shorter = Window.orderBy(F.desc("days")), Window.orderBy("days")
    ends = counts.withColumn("waiting", F.sum("waits").over(longer)).where("reordered > 0")
    stayed = (F.col("waiting") - F.col("reordered")) / F.col("waiting")
    none_left = F.min("stayed").over(shorter) == 0
    share = F.when(none_left, 0.0).otherwise(F.exp(F.sum(F.log("stayed")).over(shorter)))
    return ends.withColumn("stayed", stayed).select("days", "waiting", "reordered", share.alias("still_waiting"))


def customer_value_forecast(header: DataFrame, cutoff: str = "2014-01-01", status: int = SHIPPED) -> DataFrame:
    """Each customer's order value in the half-year from `cutoff`: expected, the half-year before, and actual.

    The expectation is linear in what a customer spent in three earlier periods.  Its weights are fitted on
    the same customers half a year earlier, so nothing from the cutoff on enters it.
    """
    spark, half = header.sparkSession, "INTERVAL 6 MONTHS"
    day = f"TIMESTAMP_NTZ '{cutoff} 00:00:00'"
    orders = header.where((F.col("status") == status) & F.col("customer_id").isNotNull())

    def value(start: str | None, end: str) -> Column:
        inside = f"order_date < {end}" + (f" AND order_date >= {start}" if start else "")
        return F.coalesce(F.sum(F.when(F.expr(inside), F.col("total_due"))), F.lit(0)).cast("double")

    def periods(end: str) -> list[Column]:
        """Values of the half-year before `end`, of the one before it, and of all earlier time."""
        cuts = [end, f"{end} - {half}", f"{end} - {half} - {half}", None]
        return [value(b, a) for a, b in zip(cuts, cuts[1:])]

    past = [c.alias(f"now_{i}") for i, c in enumerate(periods(day))] + [c.alias(f"then_{i}") for i, c in enumerate(periods(f"{day} - {half}"))]
    first = F.min("order_date")
    known = orders.groupBy("customer_id").agg(*past, value(day, f"{day} + {half}").alias("actual_value"), first.alias("first"))
    known = stage(spark, known.where(F.expr(f"first < {day}")), "customer_values")

    columns = ["customer_id", "previous_value", "actual_value"]
    rows = lambda name: VectorAssembler(inputCols=[f"{name}_{i}" for i in range(3)], outputCol="features").transform(known.withColumnRenamed("now_0", "previous_value") if name == "then" else known.withColumn("previous_value", F.col("now_0")))
    learned = rows("then").where(F.expr(f"first < {day} - {half}"))
    if learned.isEmpty():  # no history to learn from: half of what was spent is a cautious guess
        return known.select("customer_id", (F.col("now_0") / 2).alias("expected_value"), F.col("now_0").alias("previous_value"), "actual_value")
    model = LinearRegression(labelCol="previous_value", regParam=0.01, elasticNetParam=0.0).fit(learned)
    found = model.transform(rows("now"))
    return found.select("customer_id", F.greatest("prediction", F.lit(0.0)).alias("expected_value"), *columns[1:])


def reconcile_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Write lines of orders that pass as `order_lines_clean` and all others as `order_lines_quarantine`; return the states."""
    header = read_table(spark, root, "sales_order_header", ["sales_order_id", "sub_total"])
    lines = checked_lines(read_table(spark, root, "sales_order_detail"), header)
    states = publish(spark, order_states(lines, header), "reconcile_orders")
    publish(spark, lines.where("passed").drop("passed"), "order_lines_clean")
    publish(spark, lines.where("NOT passed").drop("passed"), "order_lines_quarantine")
    return states


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    header = read_table(spark, root, "sales_order_header", ["customer_id", "order_date", "status", "total_due"])
    return publish(spark, customer_segments(header), "customer_segments")


def time_to_next_order_job(spark: SparkSession, root: str) -> DataFrame:
    header = read_table(spark, root, "sales_order_header", ["customer_id", "order_date", "status"])
    return publish(spark, time_to_next_order(header), "time_to_next_order")


def customer_value_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    header = read_table(spark, root, "sales_order_header", ["customer_id", "order_date", "status", "total_due"])
    return publish(spark, customer_value_forecast(header), "customer_value_forecast")
