"""Scheduled runs that produce a whole family of reports from one read of their tables.

Each run writes its reports side by side in one new folder and returns a
summary with one row per report: its name, row count and location.

* Sales: order lines are joined once with everything the reports need
  (subcategory, product name, territory, offer) and written as a Parquet
  stage table; every line-based report reads only its columns from there.
  The one large join (lines with order headers) therefore runs once.
* Epidemic: both daily tables are small per location and day; they are read
  once and cached for the fifteen reports.
* Web: sessions are read once and stored with the parts that reports use,
  partitioned by month.  They are flattened once into a product-row table,
  also partitioned by month.  Every report reads its columns and months from
  one of these two, so a lost executor costs a re-read of a stage table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.plans import epidemic as E
from trellis.plans import journeys as J
from trellis.plans import sales as S
from trellis.plans import web as W
from trellis.session import fresh_path, output_root
from trellis.sources.tables import read_table


def _write_all(
    spark: SparkSession, out: str, reports: dict[str, Callable[[], DataFrame]], parallel: int = 4
) -> DataFrame:
    """Write every report under `out`, several at a time, and summarise them.

    Reports are independent Spark jobs over shared inputs; submitting a few
    at once from driver threads overlaps their planning and small final
    stages instead of leaving executors idle between them.  Row counts of
    all written reports come from one job at the end.
    """

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str]:
        name, build = item
        path = f"{out}/{name}"
        build().write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = list(pool.map(write, reports.items()))
    counts = [
        spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("report"), F.col("count").alias("rows"), F.lit(path).alias("path"))
        for name, path in written
    ]
    return spark.createDataFrame(reduce(DataFrame.unionByName, counts).collect(), "report string, rows long, path string")


def sales_report_batch_job(spark: SparkSession, root: str, year_stock: int = 2011, year_orders: int = 2014) -> DataFrame:
    """All eight sales, stock and purchasing reports; each table is read once, the order lines joined once."""
    out = fresh_path(output_root(spark), "sales_report_batch")

    def shared(name: str, columns: list[str]) -> DataFrame:
        """A table that several reports use, read once and stored with their columns."""
        table = read_table(spark, root, name, columns)
        table.write.parquet(f"{out}/_{name}")
        return spark.read.schema(table.schema).parquet(f"{out}/_{name}")

    detail = read_table(
        spark, root, "sales_order_detail",
        ["sales_order_id", "product_id", "special_offer_id", "order_qty", "unit_price", "line_total", "modified_date"],
    )
    header = shared("sales_order_header", ["sales_order_id", "customer_id", "territory_id", "status", "modified_date"])
    product = shared("product", ["product_id", "name", "product_subcategory_id"])
    subcategory = read_table(spark, root, "product_subcategory", ["product_subcategory_id", "name"])
    offer = read_table(spark, root, "special_offer", ["special_offer_id", "type", "discount_pct"])
    work_order = shared("work_order", ["product_id", "stocked_qty", "modified_date"])
    purchase = read_table(spark, root, "purchase_order_header", ["purchase_order_id", "status", "total_due", "modified_date"])

    enriched = (
        S.with_subcategory(detail, product, subcategory)
        .join(product.select("product_id", F.col("name").alias("product_name")), "product_id", "left")
        .join(header.select("sales_order_id", "territory_id"), "sales_order_id", "left")
        .join(
            offer.select("special_offer_id", F.col("type").alias("offer_type"), F.col("discount_pct").cast("decimal(5,4)").alias("discount_pct")),
            "special_offer_id",
            "left",
        )
    )
    stage = f"{out}/_order_lines"
    enriched.write.parquet(stage)
    lines = spark.read.schema(enriched.schema).parquet(stage)
    names = product.select("product_id", "name")

    reports = {
        "sales_by_subcategory_month": lambda: S.subcategory_month_summary(lines),
        "top_yoy_growth": lambda: S.rank_growth(S.yearly_by_subcategory(lines)).drop("rk"),
        "top_territories_per_year": lambda: S.rank_territories(lines),
        "discount_cost": lambda: S.discount_cost_of_lines(lines.where(F.col("offer_type").like(S.SEASONAL))),
        "cohort_retention": lambda: S.cohort_retention(header, year_orders),
        "stock_mom_trend": lambda: S.stock_mom_trend(names, work_order, year_stock),
        "stock_to_sales_ratio": lambda: S.stock_to_sales_ratio(lines, names, work_order, year_stock),
        "purchase_orders_by_status": lambda: S.purchase_orders_by_status(purchase, year_orders),
    }
    return _write_all(spark, out, reports)


def epidemic_report_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """All daily epidemic reports from one cached read of the two daily tables."""
    out = fresh_path(output_root(spark), "epidemic_report_batch")
    cases = read_table(spark, root, "daily_cases").cache()
    vaccinations = read_table(spark, root, "daily_vaccinations").cache()
    try:
        loaded, unmatched = E.load_daily_series(cases, vaccinations)
        reports = {
            "case_timeline": lambda: E.case_timeline(cases),
            "case_fatality_rate": lambda: E.case_fatality_rate(cases),
            "infection_rate": lambda: E.infection_rate(cases),
            "peak_infection_rate": lambda: E.peak_infection_rate(cases),
            "peak_deaths_by_location": lambda: E.peak_deaths_by_location(cases),
            "peak_deaths_by_continent": lambda: E.peak_deaths_by_continent(cases),
            "global_totals": lambda: E.global_totals(cases),
            "vaccination_progress": lambda: E.vaccination_progress(cases, vaccinations),
            "daily_case_change": lambda: E.daily_case_change(cases),
            "running_new_cases": lambda: E.running_new_cases(cases),
            "deaths_per_population": lambda: E.deaths_per_population(cases),
            "continent_daily_totals": lambda: E.continent_daily_totals(cases),
            "country_daily_metrics": lambda: E.country_daily_metrics(cases, vaccinations),
            "peak_day_per_location": lambda: E.peak_day_per_location(cases),
            "load_daily_series": lambda: loaded.withColumn(
                "unmatched_vaccination_rows", F.lit(unmatched.first()[0]).cast("long")
            ),
        }
        return _write_all(spark, out, reports)
    finally:
        cases.unpersist()
        vaccinations.unpersist()


def _in(rows: DataFrame, rng: tuple[str, str]) -> DataFrame:
    start, end = rng
    return rows.where(
        (F.col("month") >= start[:6]) & (F.col("month") <= end[:6]) & (F.col("date") >= start) & (F.col("date") <= end)
    )


def _report_sessions(sessions: DataFrame) -> DataFrame:
    """The parts of a session that the web reports use, with its month and a hash of the whole row."""
    hits = F.transform("hits", lambda h: F.struct(
        h["hit_number"].alias("hit_number"), h["type"].alias("type"), h["page_path"].alias("page_path"),
        F.struct(h["ecommerce_action"]["action_type"].alias("action_type")).alias("ecommerce_action"),
        F.transform(h["product"], lambda p: F.struct(*[p[c].alias(c) for c in ("sku", "name", "quantity", "revenue")])).alias("product"),
    ))
    columns = ["date", "full_visitor_id", "visit_id", "visit_start_time", "traffic_source", "totals"]
    return sessions.select(F.substring("date", 1, 6).alias("month"), *columns, hits.alias("hits"), J.session_content().alias("content"))


def web_report_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """All web-session reports from one read of the sessions and one flattening of their products."""
    out = fresh_path(output_root(spark), "web_report_batch")

    def by_month(df: DataFrame, name: str) -> DataFrame:
        df.write.partitionBy("month").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    stored = by_month(_report_sessions(read_table(spark, root, "web_sessions")), "_sessions")
    sessions = stored.drop("month")
    rows = by_month(W.session_product_rows(sessions), "_product_rows")

    def span(rng: tuple[str, str]) -> DataFrame:
        return _in(stored, rng).drop("month")

    reports = {
        "monthly_traffic": lambda: W.monthly_traffic(span(W.Q1)),
        "bounce_rate_by_source": lambda: W.bounce_rate_by_source(span(W.JULY)),
        "bounce_rate_by_source_month": lambda: W.bounce_rate_by_source_month(sessions),
        "daily_unique_visitors": lambda: W.daily_unique_visitors(sessions),
        "revenue_by_source_period": lambda: W.revenue_by_source_period(_in(rows, W.JUNE)),
        "pageviews_by_purchaser_type": lambda: W.pageviews_by_purchaser_type(_in(rows, W.JUNE_JULY)),
        "transactions_per_purchaser": lambda: W.transactions_per_purchaser(_in(rows, W.JULY)),
        "revenue_per_visit": lambda: W.revenue_per_visit(_in(rows, W.JULY)),
        "also_bought": lambda: W.also_bought(_in(rows, W.JULY)),
        "conversion_funnel": lambda: W.conversion_funnel(_in(rows, W.Q1)),
        "conversion_funnel_by_source": lambda: W.conversion_funnel_by_source(_in(rows, W.Q1)),
        "revenue_by_product_month": lambda: W.revenue_by_product_month(rows),
        "product_pair_affinity": lambda: W.product_pair_affinity(_in(rows, W.JULY)),
        "approx_daily_unique_visitors": lambda: W.approx_daily_unique_visitors(sessions),
        "product_copurchase_components": lambda: W.product_copurchase_components(rows),
        "session_purchaser_metrics": lambda: W.session_purchaser_metrics(span(W.JUNE_JULY)),
        "funnel_distinct_visitors": lambda: W.funnel_distinct_visitors(span(W.Q1)),
        "page_transitions": lambda: J.page_transitions(sessions),
        "purchase_paths": lambda: J.purchase_paths(sessions),
        "revenue_attribution_by_source": lambda: J.revenue_attribution(sessions),
        "source_removal_effect": lambda: J.source_removal_effect(sessions),
        "visitor_overlap": lambda: J.visitor_overlap(J.daily_visitor_sketches(span(W.Q1)), *W.Q1),
    }
    return _write_all(spark, out, reports)
