"""Forecasts and epidemic estimates built from window functions and aggregates.

Every model here is small enough per series (a country, a product) to be
fitted by ordinary aggregate functions (`regr_slope`, `regr_intercept`,
weighted sums over row windows), so each series is one group of a
distributed aggregate: no series is collected to the driver or passed to
Python.  Calendars are completed with zero-filled days or months first, so
"the previous k rows" always means "the previous k periods".
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.sources.sinks import publish, stage
from trellis.sources.tables import read_table

# ---------------------------------------------------------------- calendars


def complete_daily(series: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key and day between the key's first and last report; missing days get 0.

    Repeated reports of a day count once.  The calendar of each key is made
    by exploding a date sequence per key (a narrow operation) and joined back
    on (key, date).
    """
    daily = series.select(key, "date", value).dropDuplicates([key, "date"])
    bounds = daily.groupBy(key).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = bounds.select(key, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.join(daily, [key, "date"], "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)))


# ---------------------------------------------------------------- repaired series


def repaired_case_series(cases: DataFrame) -> DataFrame:
    """Daily cases per country without missing days, each negative correction taken from the latest days before it.

    The repaired total of a day is the lowest running total on that day or later, never below 0.  Totals
    are windows over the days with a report; the days without one are filled in afterwards.
    """
    reports = cases.where("continent IS NOT NULL AND new_cases IS NOT NULL").groupBy("location", "date").agg(F.max("new_cases").alias("reported_cases"))
    by_day = Window.partitionBy("location").orderBy("date")
    totals = reports.withColumn("total", F.sum("reported_cases").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    lowest = F.min("total").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("repaired_total", F.greatest(lowest, F.lit(0)))
    until = F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), "date")
    days = totals.withColumn("before", F.lag("repaired_total", 1, 0).over(by_day)).withColumn("until", until)
    days = days.withColumn("day", F.explode(F.sequence("date", "until")))
    on_report = F.col("day") == F.col("date")
    return days.select(
        "location", F.col("day").alias("date"), F.when(on_report, F.col("reported_cases")).alias("reported_cases"),
        F.when(on_report, F.col("repaired_total") - F.col("before")).otherwise(0).cast("long").alias("repaired_cases"), "repaired_total",
    )


# ---------------------------------------------------------------- case forecast

FORECAST_DAYS = 14
TREND_HALF_LIFE = 3.0  # days after which a report counts half in the trend
WEEKDAY_HALF_LIFE = 28.0  # the same for the weekday pattern
DAMPING = 0.9


def _country_daily_cases(cases: DataFrame) -> DataFrame:
    """Completed daily new cases per country, negative corrections clipped to 0."""
    countries = cases.where(F.col("continent").isNotNull())
    return complete_daily(countries.select("location", "date", F.greatest("new_cases", F.lit(0)).alias("new_cases")), "location", "new_cases")


def forecast_daily(
    daily: DataFrame, horizon: int = FORECAST_DAYS, half_life: float = TREND_HALF_LIFE, damping: float = DAMPING,
    weekday_half_life: float = WEEKDAY_HALF_LIFE,
) -> DataFrame:
    """Forecast `horizon` days past each location's last day of a completed daily series.

    All days count, with a weight that halves every `half_life` days of age, so one aggregate per
    location gives the trend and the weekday pattern.
    """
    by_day = Window.partitionBy("location").orderBy("date")
    aged = daily.select(
        "location", "date", "new_cases", F.log1p(F.avg("new_cases").over(by_day.rowsBetween(-6, 0))).alias("y"),
        F.max("date").over(Window.partitionBy("location")).alias("_last"),
    ).withColumn("x", F.datediff("date", "_last").cast("double"))
    x, y, w = F.col("x"), F.col("y"), F.pow(F.lit(2.0), F.col("x") / half_life)
    old = F.pow(F.lit(2.0), F.col("x") / weekday_half_life)
    cases = old * F.col("new_cases")
    on = lambda day, value: F.sum(F.when(F.dayofweek("date") == day, value))
    fit = aged.groupBy("location", "_last").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * x * x).alias("wxx"), F.sum(w * y).alias("wy"), F.sum(w * x * y).alias("wxy"),
        (F.sum(cases) / F.sum(old)).alias("mean"), F.array(*[on(d, cases) / on(d, old) for d in range(1, 8)]).alias("weekdays"),
        F.count("*").alias("fitted_days"),
    )
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    slope = F.when(F.col("fitted_days") > 1, (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy")) / spread).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("level", (F.col("wy") - F.col("slope") * F.col("wx")) / F.col("w"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    ahead = ahead.withColumn("forecast_date", F.date_add("_last", F.col("horizon")))
    if damping == 1.0:
        steps = F.col("horizon").cast("double")
    else:
        steps = damping * (1 - F.pow(F.lit(damping), F.col("horizon"))) / (1 - damping)
    weekday = F.when(F.col("mean") > 0, F.element_at("weekdays", F.dayofweek("forecast_date")) / F.col("mean"))
    forecast = F.greatest(F.expm1(F.col("level") + F.col("slope") * steps), F.lit(0.0)) * F.coalesce(weekday, F.lit(1.0))
    return ahead.select(
        "location", "forecast_date", "horizon", forecast.alias("forecast_new_cases"), F.col("_last").alias("last_report_date"),
        "level", "slope", "fitted_days",
    )


def case_forecast(cases: DataFrame, horizon: int = FORECAST_DAYS, half_life: float = TREND_HALF_LIFE, damping: float = DAMPING) -> DataFrame:
    """Daily new cases for the next `horizon` days per country, from a damped log-linear trend.

    The trend is a least-squares line through log(1 + 7-day mean) over the whole history, recent days
    weighing most (negative corrections are clipped to 0).  It is damped by `damping` per day ahead, so a
    steep recent rise does not explode, and multiplied by the country's weekday pattern.  Output: one row
    per country and day ahead.
    """
    return forecast_daily(_country_daily_cases(cases), horizon, half_life, damping)


def case_forecast_accuracy(cases: DataFrame, horizon: int = FORECAST_DAYS, half_life: float = TREND_HALF_LIFE, damping: float = DAMPING) -> DataFrame:
    """Held-out error of the case forecast per country, against a flat last-week baseline.

    Each country's last `horizon` days are held out: the forecast is fitted
    on the days before them (the cutoff is the country's last day minus
    `horizon`) and compared day by day with the clipped new cases reported
    in the held-out days.  The baseline repeats the mean of the last seven
    days before the cutoff.  `skill` is 1 - forecast MAE / baseline MAE:
    positive when the trend beats the baseline, NULL when the baseline is
    exact.  Countries without a day before the cutoff have no row.
    """
    daily = _country_daily_cases(cases)
    ends = daily.groupBy("location").agg(F.date_sub(F.max("date"), horizon).alias("cutoff_date"))
    split = daily.join(ends, "location")
    history = split.where(F.col("date") <= F.col("cutoff_date")).select("location", "date", "new_cases")
    held_out = split.where(F.col("date") > F.col("cutoff_date")).select(
        "location", F.col("date").alias("forecast_date"), F.col("new_cases").alias("actual")
    )
    baseline = (
        split.where((F.col("date") <= F.col("cutoff_date")) & (F.col("date") > F.date_sub("cutoff_date", 7)))
        .groupBy("location")
        .agg(F.avg("new_cases").alias("baseline_new_cases"))
    )
    scored = (
        forecast_daily(history, horizon, half_life, damping)
        .join(held_out, ["location", "forecast_date"])
        .join(baseline, "location")
    )
    errors = scored.groupBy("location", F.col("last_report_date").alias("cutoff_date")).agg(
        F.count("*").alias("days"),
        F.sum("actual").alias("actual_new_cases"),
        F.sum("forecast_new_cases").alias("forecast_new_cases"),
        F.avg(F.abs(F.col("forecast_new_cases") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("baseline_new_cases") - F.col("actual"))).alias("baseline_mae"),
    )
    skill = F.when(F.col("baseline_mae") > 0, 1 - F.col("forecast_mae") / F.col("baseline_mae"))
    return errors.withColumn("skill", skill)


# ---------------------------------------------------------------- reproduction number

# Serial interval of COVID-19 as a gamma distribution: mean 4.7 days, sd 2.9 days
# (Nishiura, Linton and Akhmetzhanov, 2020); truncated at 14 days.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
SERIAL_INTERVAL_MAX = 14
# Prior on R and estimation window of Cori et al. (2013): gamma with mean 5 and sd 5, 7-day window.
PRIOR_SHAPE = 1.0
PRIOR_SCALE = 5.0
R_WINDOW = 7


def serial_interval_weights(mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD, max_days: int = SERIAL_INTERVAL_MAX) -> list[float]:
    """Probability that the serial interval falls in day k (k = 1..max_days), normalised to sum 1.

    Each day's mass is the gamma density integrated over [k - 1, k] with
    Simpson's rule.
    """
    shape = (mean / sd) ** 2
    scale = sd**2 / mean

    def pdf(x: float) -> float:
        if x <= 0:
            return 0.0
        return math.exp((shape - 1) * math.log(x) - x / scale - math.lgamma(shape) - shape * math.log(scale))

    steps = 200
    masses = []
    for k in range(1, max_days + 1):
        a, h = k - 1.0, 1.0 / steps
        total = pdf(a) + pdf(k)
        for i in range(1, steps):
            total += (4 if i % 2 else 2) * pdf(a + i * h)
        masses.append(total * h / 3)
    s = sum(masses)
    return [m / s for m in masses]


def reproduction_number(
    cases: DataFrame, window: int = R_WINDOW, weights: list[float] | None = None,
    prior_shape: float = PRIOR_SHAPE, prior_scale: float = PRIOR_SCALE,
) -> DataFrame:
    """Effective reproduction number per country and day (Cori et al., 2013).

    Incidence I is the daily new case count on a complete calendar (missing
    days 0, corrections clipped to 0).  Infection pressure is
    Λ_t = Σ_k w_k I_{t-k} with serial-interval weights w; over the last
    `window` days R has a gamma posterior with shape a + ΣI and rate
    1/b + ΣΛ.  Rows are reported once the location has a full serial-interval
    history and some pressure in the window: earlier, the infectors of the
    first cases lie before the series, so the pressure would be too low and
    R too high.
    """
    w = weights or serial_interval_weights()
    countries = cases.where(F.col("continent").isNotNull())
    daily = complete_daily(countries.select("location", "date", F.greatest("new_cases", F.lit(0)).alias("incidence")), "location", "incidence")
    by_day = Window.partitionBy("location").orderBy("date")
    pressure: Column = sum((F.lit(wk) * F.coalesce(F.lag("incidence", k).over(by_day), F.lit(0))) for k, wk in enumerate(w, start=1))
    history = F.row_number().over(by_day)
    rows = daily.select("location", "date", "incidence", pressure.alias("pressure"), history.alias("_day"))
    win = Window.partitionBy("location").orderBy("date").rowsBetween(-(window - 1), 0)
    sums = rows.select(
        "location", "date", "incidence", "pressure", "_day",
        F.sum("incidence").over(win).alias("cases_window"),
        F.sum("pressure").over(win).alias("pressure_window"),
    )
    shape = F.lit(prior_shape) + F.col("cases_window")
    rate = F.lit(1.0 / prior_scale) + F.col("pressure_window")
    return sums.where((F.col("_day") > len(w)) & (F.col("pressure_window") > 0)).select(
        "location",
        "date",
        "incidence",
        "cases_window",
        "pressure_window",
        (shape / rate).alias("r_mean"),
        (F.sqrt(shape) / rate).alias("r_sd"),
    )


# ---------------------------------------------------------------- product demand

DECAY = 0.6  # weight of a month's quantity against that of the month after it


def _month_index(ts: str) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_start(index: Column) -> Column:
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def _weights(months: Column, decay: float) -> Column:
    """Sum of the weights of so many months."""
    return (1 - F.pow(F.lit(decay), months)) / (1 - decay)


def demand_forecast(detail: DataFrame, work_order: DataFrame, decay: float = DECAY, as_of: tuple[int, int] | None = None) -> DataFrame:
    """Next month's ordered quantity per product with the stock made recently, for work-order planning.

    Order lines are deduplicated on their id (repeated deliveries are not demand).  The forecast is the
    mean monthly quantity since the product's first sale, months without sales included, where each
    month weighs `decay` times the month after it.  That is a plain sum over the lines, so they are read
    once.  The planning month `as_of` (year, month) defaults to the last month with work orders; quantity
    already dated later is given as `later_qty`.  `stock_3m` is the mean monthly stocked quantity of the
    last three months, and `shortfall` the forecast not covered by it.
    """
    wo = work_order.select("product_id", _month_index("modified_date").alias("m"), "stocked_qty")
    end = (as_of[0] * 12 + as_of[1] - 1) if as_of else wo.agg(F.max("m")).first()[0]
    lines = detail.select("sales_order_detail_id", "product_id", _month_index("modified_date").alias("m"), "order_qty").distinct()
    age, qty = F.lit(end) - F.col("m"), F.col("order_qty")
    within = lambda months: F.coalesce(F.sum(F.when((age >= 0) & (age < months), qty)), F.lit(0))
    sums = lines.groupBy("product_id").agg(
        F.min("m").alias("first"),
        F.sum(F.when(age >= 0, qty * F.pow(F.lit(decay), age))).alias("weighted"),
        within(1).alias("last_month_qty"), within(3).alias("last_3m"),
        F.coalesce(F.sum(F.when(age < 0, qty)), F.lit(0)).alias("later_qty"),
    )
    months = F.lit(end) - F.col("first") + 1
    stock = wo.where((F.col("m") > end - 3) & (F.col("m") <= end)).groupBy("product_id").agg((F.sum("stocked_qty") / 3.0).alias("stock_3m"))
    out = sums.join(stock, "product_id", "left").select(
        "product_id",
        _month_start(F.lit(end) + 1).alias("forecast_month"),
        F.when(months > 0, F.col("weighted") / _weights(months, decay)).otherwise(0.0).alias("forecast_qty"),
        "last_month_qty",
        F.when(months > 0, F.col("last_3m") / F.least(months, F.lit(3))).otherwise(0.0).alias("avg_3m"),
        F.coalesce("stock_3m", F.lit(0.0)).alias("stock_3m"),
        "later_qty",
    )
    return out.withColumn("shortfall", F.greatest(F.col("forecast_qty") - F.col("stock_3m"), F.lit(0.0)))


def demand_forecast_accuracy(detail: DataFrame, decay: float = DECAY) -> DataFrame:
    """Error of the demand forecast in every month from the thirteenth on, against repeating the month before.

    Each month is forecast from earlier lines only, for all products sold before it.  One running sum per
    product over its months gives all forecasts at once.
    """
    lines = detail.select("sales_order_detail_id", "product_id", _month_index("modified_date").alias("m"), "order_qty").distinct()
    monthly = stage(detail.sparkSession, lines.groupBy("product_id", "m").agg(F.sum("order_qty").alias("qty")), "monthly_demand")
    begin, end = monthly.agg(F.min("m"), F.max("m")).first()
    if begin is None:
        begin, end = 0, 0
    products = monthly.groupBy("product_id").agg(F.min("m").alias("first"))
    calendar = products.select("product_id", "first", F.explode(F.sequence("first", F.lit(end))).alias("m"))
    full = calendar.join(monthly, ["product_id", "m"], "left").withColumn("qty", F.coalesce("qty", F.lit(0)))
    by_month = Window.partitionBy("product_id").orderBy("m")
    age = F.col("m") - F.col("first")
    grown = F.sum(F.col("qty") * F.pow(F.lit(decay), -age)).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    scored = full.select(
        "m", "qty", age.alias("age"), (grown * F.pow(F.lit(decay), age - 1) / _weights(age, decay)).alias("forecast"),
        F.lag("qty").over(by_month).alias("before"),
    )
    return scored.where((F.col("age") > 0) & (F.col("m") >= begin + 12)).groupBy(_month_start(F.col("m")).alias("month")).agg(
        F.count("*").alias("products"), F.sum("qty").alias("actual_qty"),
        F.sum(F.abs(F.col("forecast") - F.col("qty"))).alias("abs_error"),
        F.sum(F.abs(F.col("before") - F.col("qty"))).cast("double").alias("baseline_abs_error"),
    )


# ---------------------------------------------------------------- jobs


def case_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    cases = read_table(spark, root, "daily_cases", ["continent", "location", "date", "new_cases"])
    return publish(spark, case_forecast(cases), "case_forecast", [F.col("location"), F.col("horizon")])


def case_forecast_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    cases = read_table(spark, root, "daily_cases", ["continent", "location", "date", "new_cases"])
    return publish(spark, case_forecast_accuracy(cases), "case_forecast_accuracy", [F.col("location")])


def reproduction_number_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    cases = read_table(spark, root, "daily_cases", ["continent", "location", "date", "new_cases"])
    return publish(spark, reproduction_number(cases), "reproduction_number_estimate", [F.col("location"), F.col("date")])


def demand_forecast_product_month_job(spark: SparkSession, root: str) -> DataFrame:
    detail = read_table(spark, root, "sales_order_detail", ["sales_order_detail_id", "product_id", "order_qty", "modified_date"])
    work_order = read_table(spark, root, "work_order", ["product_id", "stocked_qty", "modified_date"])
    return publish(spark, demand_forecast(detail, work_order), "demand_forecast_product_month", [F.col("product_id")])


def demand_forecast_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    detail = read_table(spark, root, "sales_order_detail", ["sales_order_detail_id", "product_id", "order_qty", "modified_date"])
    return publish(spark, demand_forecast_accuracy(detail), "demand_forecast_accuracy", [F.col("month")])


def repaired_case_series_job(spark: SparkSession, root: str) -> DataFrame:
    cases = read_table(spark, root, "daily_cases", ["continent", "location", "date", "new_cases"])
    return publish(spark, repaired_case_series(cases), "repaired_case_series")
