"""Continuously maintained versions of the reports, fed by files arriving in a table folder.

Each job reads its table as a file stream with the declared schema, keeps
its state in a checkpoint folder, and writes a result table whose final
content equals the batch report over everything that has arrived.  Calling a
job again with the same `checkpoint` and `out` resumes where it stopped: only
new files are read and nothing is counted twice.  Without them a job runs
from scratch in fresh folders under the session's checkpoint and output
folders.  The default trigger processes everything available and stops, the
natural mode for scheduled runs; `trigger` accepts any `DataStreamWriter`
trigger keyword for long-running use.

State sizes: the aggregates keep one row per month, per (day, source) or per
location.  The two deduplicating jobs keep one key per distinct row for ever,
because a repeat may arrive at any later time; on a cluster point
`spark.sql.streaming.stateStore.providerClass` at the RocksDB provider so
that state lives on local disk rather than on the heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.columns import round_ratio, year_month_text
from trellis.plans.web import ADD_TO_CART, MICROS, PURCHASE, REMOVE_FROM_CART, VIEW
from trellis.session import checkpoint_root, fresh_path, output_root
from trellis.sources.tables import path_exists, stream_table, table_path
from trellis.streaming.snapshots import changes_writer, read_latest_rows, read_latest_snapshot, snapshot_writer


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    return (
        out or fresh_path(output_root(spark), name),
        checkpoint or fresh_path(f"{checkpoint_root(spark)}/streams", name),
    )


def _run(query_writer, trigger: dict | None) -> None:
    query = query_writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _run_aggregate(
    spark: SparkSession, name: str, agg: DataFrame, finish, out: str | None, checkpoint: str | None, trigger: dict | None
) -> DataFrame:
    out, checkpoint = _folders(spark, name, out, checkpoint)
    writer = (
        agg.writeStream.queryName(f"{name}_{abs(hash(out)) % 10**8}")
        .outputMode("complete")
        .foreachBatch(snapshot_writer(out, finish))
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, trigger)
    schema = finish(spark.createDataFrame([], agg.schema)).schema if finish else agg.schema
    return read_latest_snapshot(spark, out, schema)


def _run_changes(
    spark: SparkSession, name: str, agg: DataFrame, keys: list[str], out: str | None, checkpoint: str | None, trigger: dict | None
) -> DataFrame:
    """Like `_run_aggregate` for results with many keys: each micro-batch writes only the keys it changed."""
    out, checkpoint = _folders(spark, name, out, checkpoint)
    _run(agg.writeStream.outputMode("update").foreachBatch(changes_writer(out)).option("checkpointLocation", checkpoint), trigger)
    return read_latest_rows(spark, out, agg.schema, keys)


def append_stream(
    spark: SparkSession, name: str, rows: DataFrame, out: str | None, checkpoint: str | None, trigger: dict | None
) -> DataFrame:
    """Append a stream's rows to a Parquet table, each micro-batch once, and return the table."""
    out, checkpoint = _folders(spark, name, out, checkpoint)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    _run(writer, trigger)
    return spark.read.schema(rows.schema).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], rows.schema)


# ---------------------------------------------------------------- web sessions


def _sessions(spark: SparkSession, root: str, source: str | None, fields: list[str], files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, source or table_path(root, "web_sessions"), "web_sessions", ["date", *fields], files_per_trigger)


def stream_monthly_traffic_job(
    spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None,
    checkpoint: str | None = None, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Running monthly visits, pageviews and transactions over every session that has arrived."""
    s = _sessions(spark, root, source, ["totals.visits", "totals.pageviews", "totals.transactions"], files_per_trigger)
    agg = s.groupBy(year_month_text(F.col("date")).alias("month")).agg(
        F.sum("totals.visits").alias("visits"),
        F.sum("totals.pageviews").alias("pageviews"),
        F.sum("totals.transactions").alias("transactions"),
    )
    result = _run_aggregate(spark, "stream_monthly_traffic", agg, None, out, checkpoint, trigger)
    return result.orderBy("month")


def _funnel_finish(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("num_product_view").isNotNull()).select(
        "month",
        "num_product_view",
        "num_addtocart",
        "num_purchase",
        round_ratio(F.col("num_addtocart") * 100, F.col("num_product_view"), 2).alias("addtocart_rate"),
        round_ratio(F.col("num_purchase") * 100, F.col("num_product_view"), 2).alias("purchase_rate"),
    )


def stream_conversion_funnel_job(
    spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None,
    checkpoint: str | None = None, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """The monthly product-row funnel, kept as running stage counts; rates are derived per snapshot."""
    s = _sessions(
        spark, root, source, ["hits.ecommerce_action.action_type", "hits.product.sku", "hits.product.revenue"], files_per_trigger
    )
    hits = s.select(year_month_text(F.col("date")).alias("month"), F.explode("hits").alias("h"))
    rows = hits.select("month", F.col("h.ecommerce_action.action_type").alias("action"), F.explode("h.product").alias("p"))
    has_sku = F.col("p.sku").isNotNull().cast("long")
    action: Column = F.col("action")
    agg = rows.groupBy("month").agg(
        F.sum(F.when(action == VIEW, has_sku)).alias("num_product_view"),
        F.sum(F.when(action == ADD_TO_CART, has_sku)).alias("num_addtocart"),
        F.sum(F.when((action == PURCHASE) & F.col("p.revenue").isNotNull(), has_sku)).alias("num_purchase"),
    )
    result = _run_aggregate(spark, "stream_conversion_funnel", agg, _funnel_finish, out, checkpoint, trigger)
    return result.orderBy("month")


def stream_revenue_by_source_daily_job(
    spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None,
    checkpoint: str | None = None, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily product revenue and session transactions per traffic source.

    Revenue is summed per session with array functions, so sessions are never
    exploded; a session without known revenue contributes NULL, which keeps a
    (day, source) without any revenue at NULL.
    """
    s = _sessions(spark, root, source, ["traffic_source.source", "totals.transactions", "hits.product.revenue"], files_per_trigger)
    known = F.filter(F.flatten(F.transform("hits", lambda h: F.coalesce(h["product"]["revenue"], F.array().cast("array<bigint>")))), lambda r: r.isNotNull())
    session_revenue = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("long"), lambda a, r: a + r))
    agg = s.groupBy("date", F.col("traffic_source.source").alias("source")).agg(
        (F.sum(session_revenue) / MICROS).alias("revenue"), F.sum("totals.transactions").alias("transactions")
    )
    result = _run_changes(spark, "stream_revenue_by_source_daily", agg, ["date", "source"], out, checkpoint, trigger)
    return result.orderBy("date", F.col("source").asc_nulls_first())


def _open_carts(latest: DataFrame) -> DataFrame:
    return latest.where("NOT event.cleared").select(
        "full_visitor_id", "sku", F.col("event.at").alias("added_at"), F.col("event.quantity").alias("quantity")
    )


def stream_abandoned_carts_job(
    spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None,
    checkpoint: str | None = None, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Products whose latest cart event of a visitor is an addition: neither removed nor bought since.

    The state is the latest event per visitor and product, a maximum, so sessions may arrive in any order
    and more than once.  At the same place a removal or purchase comes after an addition.
    """
    fields = ["full_visitor_id", "visit_start_time", "hits.hit_number", "hits.ecommerce_action.action_type", "hits.product.sku", "hits.product.quantity"]
    s = _sessions(spark, root, source, fields, files_per_trigger)
    hits = s.select("full_visitor_id", "visit_start_time", F.explode("hits").alias("h"))
    hits = hits.where(F.col("h.ecommerce_action.action_type").isin(ADD_TO_CART, REMOVE_FROM_CART, PURCHASE))
    events = hits.select("full_visitor_id", "visit_start_time", "h", F.explode("h.product").alias("p")).where("p.sku IS NOT NULL")
    event = F.struct(
        F.col("visit_start_time").alias("at"), F.col("h.hit_number").alias("hit_number"),
        (F.col("h.ecommerce_action.action_type") != ADD_TO_CART).alias("cleared"), F.col("p.quantity").alias("quantity"),
    )
    agg = events.groupBy("full_visitor_id", F.col("p.sku").alias("sku")).agg(F.max(event).alias("event"))
    return _open_carts(_run_changes(spark, "stream_abandoned_carts", agg, ["full_visitor_id", "sku"], out, checkpoint, trigger))


# ---------------------------------------------------------------- daily cases


def stream_daily_case_totals_job(
    spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None,
    checkpoint: str | None = None, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Latest state per location from daily reports; repeated reports count once whenever they arrive."""
    cols = ["location", "date", "total_cases", "new_cases"]
    s = stream_table(spark, source or table_path(root, "daily_cases"), "daily_cases", cols, files_per_trigger)
    distinct_reports = s.dropDuplicates(["location", "date"])
    agg = distinct_reports.groupBy("location").agg(
        F.max("date").alias("last_date"),
        F.max_by("total_cases", "date").alias("total_cases_last"),
        F.sum("new_cases").alias("new_cases_sum"),
        F.count("*").alias("reports"),
    )
    result = _run_aggregate(spark, "stream_daily_case_totals", agg, None, out, checkpoint, trigger)
    return result.orderBy("location")


# ---------------------------------------------------------------- order lines


def stream_order_line_dedupe_job(
    spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None,
    checkpoint: str | None = None, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each order line once to a clean Parquet table, whenever its copies arrive.

    Streaming deduplication on the line id remembers every id it has passed
    on; Spark's file sink commits each micro-batch through its metadata log,
    so a replayed batch is never appended twice.
    """
    lines = stream_table(spark, source or table_path(root, "sales_order_detail"), "sales_order_detail", None, files_per_trigger)
    return append_stream(spark, "stream_order_line_dedupe", lines.dropDuplicates(["sales_order_detail_id"]), out, checkpoint, trigger)


# ---------------------------------------------------------------- reference SQL (DuckDB), final table state

STREAM_MONTHLY_TRAFFIC_SQL = """
SELECT substr(date, 1, 6) AS month, CAST(SUM(totals.visits) AS BIGINT) AS visits,
       CAST(SUM(totals.pageviews) AS BIGINT) AS pageviews, CAST(SUM(totals.transactions) AS BIGINT) AS transactions
FROM web_sessions GROUP BY 1 ORDER BY 1
"""

STREAM_CONVERSION_FUNNEL_SQL = """
WITH hit_rows AS (SELECT substr(date, 1, 6) AS month, UNNEST(hits) AS h FROM web_sessions),
product_rows AS (SELECT month, h.ecommerce_action.action_type AS action, UNNEST(h.product) AS p FROM hit_rows),
c AS (
  SELECT month,
         SUM(CASE WHEN action = '2' THEN CAST(p.sku IS NOT NULL AS BIGINT) END) AS v,
         SUM(CASE WHEN action = '3' THEN CAST(p.sku IS NOT NULL AS BIGINT) END) AS a,
         SUM(CASE WHEN action = '6' AND p.revenue IS NOT NULL THEN CAST(p.sku IS NOT NULL AS BIGINT) END) AS b
  FROM product_rows GROUP BY 1
)
SELECT month, CAST(v AS BIGINT) AS num_product_view, CAST(a AS BIGINT) AS num_addtocart, CAST(b AS BIGINT) AS num_purchase,
       CASE WHEN v <> 0 THEN ((2 * a * 100 * 100 + v) // (2 * v)) / 100.0 END AS addtocart_rate,
       CASE WHEN v <> 0 THEN ((2 * b * 100 * 100 + v) // (2 * v)) / 100.0 END AS purchase_rate
FROM c WHERE v IS NOT NULL ORDER BY month
"""

STREAM_REVENUE_BY_SOURCE_DAILY_SQL = """
WITH s AS (
  SELECT date, traffic_source.source AS source, totals.transactions AS transactions,
         list_sum(list_filter(flatten([[p.revenue FOR p IN h.product] FOR h IN hits]), lambda r: r IS NOT NULL)) AS revenue
  FROM web_sessions
)
SELECT date, source, SUM(revenue) / 1000000 AS revenue, CAST(SUM(transactions) AS BIGINT) AS transactions
FROM s GROUP BY 1, 2
"""

STREAM_DAILY_CASE_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT location, date, total_cases, new_cases FROM daily_cases)
SELECT location, MAX(date) AS last_date, arg_max(total_cases, date) AS total_cases_last,
       CAST(SUM(new_cases) AS BIGINT) AS new_cases_sum, COUNT(*) AS reports
FROM d GROUP BY location
"""

STREAM_ORDER_LINE_DEDUPE_SQL = "SELECT DISTINCT * FROM sales_order_detail"
