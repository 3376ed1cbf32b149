"""Stock behind each order line, and the daily load of work orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.sources.sinks import publish, stage
from trellis.sources.tables import read_table


def stock_at_order(lines: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Stock of each line's product just before the line, in order of day and line number.

    Stock is what work orders had put on the shelf by the end of that day, less all earlier lines.  Running
    totals are taken over a product's days first and then within each day, so a product with a tenth of
    all lines is spread over as many tasks as it has days.
    """
    lines = lines.distinct().select("sales_order_detail_id", "product_id", F.to_date("modified_date").alias("ordered_on"), "order_qty")
    lines = stage(lines.sparkSession, lines, "dated_lines")
    made = work_orders.select("product_id", F.to_date("modified_date").alias("ordered_on"), F.col("stocked_qty").alias("made"), F.lit(0).cast("long").alias("sold"))
    sold = lines.select("product_id", "ordered_on", F.lit(None).cast("long").alias("made"), F.col("order_qty").alias("sold"))
    days = made.union(sold).groupBy("product_id", "ordered_on").agg(F.sum("made").alias("made"), F.sum("sold").alias("sold"))

    product = Window.partitionBy("product_id")
    so_far = product.orderBy("ordered_on")
    stocked = F.coalesce(F.sum("made").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    owed = F.coalesce(F.sum("sold").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("product_id", "ordered_on", F.when(F.count("made").over(product) > 0, stocked - owed).alias("opening"))

    earlier = Window.partitionBy("product_id", "ordered_on").orderBy("sales_order_detail_id").rowsBetween(Window.unboundedPreceding, -1)
    today = lines.withColumn("earlier", F.coalesce(F.sum("order_qty").over(earlier), F.lit(0)))
    before = (F.col("opening") - F.col("earlier")).alias("stock_before")
    found = today.join(days, ["product_id", "ordered_on"]).select("sales_order_detail_id", "product_id", "ordered_on", "order_qty", before)
    return found.withColumn("covered", F.col("stock_before") >= F.col("order_qty"))


def work_orders_in_progress(work_orders: DataFrame) -> DataFrame:
    """Work orders in progress for each day and product, their quantity, and how many are past their due date.

    An order adds to the totals on the day it starts and takes itself out on the day it ends.  Totals between
    two such days are equal, so orders are never spread over all their days.
    """
    day = lambda name: F.to_date(name)
    orders = work_orders.select("product_id", "order_qty", day("start_date").alias("start"), day("end_date").alias("end"), day("due_date").alias("due"))
    last = orders.agg(F.max(F.greatest("start", "end"))).first()[0]
    after = F.date_add(F.lit(last).cast("date"), 1)
    orders = orders.withColumn("end", F.coalesce("end", after)).where(F.col("end") > F.col("start"))
    late = F.greatest("start", F.date_add("due", 1))
    quantity, end, none = F.col("order_qty"), F.col("end"), F.lit(0).cast("long")
    one = none + 1

    def change(day: Column, orders: Column, quantity: Column, overdue: Column) -> Column:
        return F.struct(day.alias("day"), orders.alias("orders"), quantity.alias("quantity"), overdue.alias("overdue"))

    changes = F.array(change(F.col("start"), one, quantity, none), change(F.least(late, end), none, none, one), change(end, -one, -quantity, -one))
    moved = orders.select("product_id", F.explode(changes).alias("change")).select("product_id", "change.*")
    sums = ["orders", "quantity", "overdue"]
    daily = moved.groupBy("product_id", "day").agg(*[F.sum(c).alias(c) for c in sums])
    along = Window.partitionBy("product_id").orderBy("day")
    level = daily.select("product_id", "day", F.coalesce(F.lead("day").over(along), after).alias("until"), *[F.sum(c).over(along).alias(c) for c in sums])
    days = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return level.where("orders > 0 AND until > day").select(days.alias("day"), "product_id", *sums)


def stock_at_order_job(spark: SparkSession, root: str) -> DataFrame:
    made = read_table(spark, root, "work_order", ["product_id", "stocked_qty", "modified_date"])
    return publish(spark, stock_at_order(read_table(spark, root, "sales_order_detail"), made), "stock_at_order")


def work_orders_in_progress_job(spark: SparkSession, root: str) -> DataFrame:
    columns = ["product_id", "order_qty", "start_date", "end_date", "due_date"]
    return publish(spark, work_orders_in_progress(read_table(spark, root, "work_order", columns)), "work_orders_in_progress")
