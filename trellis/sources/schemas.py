"""Declared schemas of the ten input tables.

Reading with a declared schema fixes types independently of how a file was
written and lets a reader ask for a subset of columns (and, for the nested
session table, a subset of nested fields) so that the Parquet scan reads only
those.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
DBL = T.DoubleType()
B = T.BooleanType()
MONEY = T.DecimalType(19, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT_SUBCATEGORY = _struct(
    ("product_subcategory_id", L),
    ("product_category_id", L),
    ("name", S),
    ("modified_date", TS),
)

SPECIAL_OFFER = _struct(
    ("special_offer_id", L),
    ("description", S),
    ("discount_pct", T.DecimalType(10, 4)),
    ("type", S),
    ("category", S),
    ("start_date", TS),
    ("end_date", TS),
    ("min_qty", L),
    ("max_qty", L),
)

PRODUCT = _struct(
    ("product_id", L),
    ("name", S),
    ("product_number", S),
    ("make_flag", B),
    ("color", S),
    ("size", S),
    ("standard_cost", MONEY),
    ("list_price", MONEY),
    ("product_subcategory_id", S),
    ("sell_start_date", TS),
    ("sell_end_date", TS),
    ("modified_date", TS),
)

SALES_ORDER_HEADER = _struct(
    ("sales_order_id", L),
    ("revision_number", L),
    ("order_date", TS),
    ("due_date", TS),
    ("ship_date", TS),
    ("status", L),
    ("online_order_flag", B),
    ("sales_order_number", S),
    ("customer_id", L),
    ("sales_person_id", L),
    ("territory_id", L),
    ("sub_total", MONEY),
    ("tax_amt", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("modified_date", TS),
)

SALES_ORDER_DETAIL = _struct(
    ("sales_order_detail_id", L),
    ("sales_order_id", L),
    ("carrier_tracking_number", S),
    ("order_qty", L),
    ("product_id", L),
    ("special_offer_id", L),
    ("unit_price", MONEY),
    ("unit_price_discount", MONEY),
    ("line_total", T.DecimalType(38, 6)),
    ("modified_date", TS),
)

WORK_ORDER = _struct(
    ("work_order_id", L),
    ("product_id", L),
    ("order_qty", L),
    ("stocked_qty", L),
    ("scrapped_qty", L),
    ("start_date", TS),
    ("end_date", TS),
    ("due_date", TS),
    ("scrap_reason_id", L),
    ("modified_date", TS),
)

PURCHASE_ORDER_HEADER = _struct(
    ("purchase_order_id", L),
    ("revision_number", L),
    ("status", L),
    ("employee_id", L),
    ("vendor_id", L),
    ("ship_method_id", L),
    ("order_date", TS),
    ("ship_date", TS),
    ("sub_total", MONEY),
    ("tax_amt", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("modified_date", TS),
)

DAILY_CASES = _struct(
    ("iso_code", S),
    ("continent", S),
    ("location", S),
    ("date", D),
    ("population", L),
    ("total_cases", L),
    ("new_cases", L),
    ("new_cases_smoothed", DBL),
    ("total_deaths", L),
    ("new_deaths", L),
    ("new_deaths_smoothed", DBL),
    ("reproduction_rate", DBL),
    ("icu_patients", L),
    ("hosp_patients", L),
)

DAILY_VACCINATIONS = _struct(
    ("iso_code", S),
    ("continent", S),
    ("location", S),
    ("date", D),
    ("new_tests", L),
    ("total_tests", L),
    ("positive_rate", DBL),
    ("total_vaccinations", L),
    ("people_vaccinated", L),
    ("people_fully_vaccinated", L),
    ("new_vaccinations", L),
    ("new_vaccinations_smoothed", DBL),
)

PRODUCT_ENTRY = _struct(
    ("sku", S),
    ("name", S),
    ("category", S),
    ("variant", S),
    ("price", L),
    ("quantity", L),
    ("revenue", L),
    ("is_impression", B),
)

HIT = _struct(
    ("hit_number", L),
    ("time", L),
    ("hour", L),
    ("type", S),
    ("page_path", S),
    ("ecommerce_action", _struct(("action_type", S), ("step", L))),
    ("product", T.ArrayType(PRODUCT_ENTRY, True)),
)

WEB_SESSIONS = _struct(
    ("date", S),
    ("full_visitor_id", S),
    ("visit_id", L),
    ("visit_number", L),
    ("visit_start_time", L),
    ("channel_grouping", S),
    ("traffic_source", _struct(("source", S), ("medium", S), ("campaign", S), ("keyword", S))),
    ("device", _struct(("browser", S), ("device_category", S), ("is_mobile", B))),
    (
        "totals",
        _struct(
            ("visits", L),
            ("hits", L),
            ("pageviews", L),
            ("time_on_site", L),
            ("bounces", L),
            ("transactions", L),
            ("transaction_revenue", L),
            ("new_visits", L),
        ),
    ),
    ("hits", T.ArrayType(HIT, True)),
)

SCHEMAS: dict[str, T.StructType] = {
    "product_subcategory": PRODUCT_SUBCATEGORY,
    "special_offer": SPECIAL_OFFER,
    "product": PRODUCT,
    "sales_order_header": SALES_ORDER_HEADER,
    "sales_order_detail": SALES_ORDER_DETAIL,
    "work_order": WORK_ORDER,
    "purchase_order_header": PURCHASE_ORDER_HEADER,
    "daily_cases": DAILY_CASES,
    "daily_vaccinations": DAILY_VACCINATIONS,
    "web_sessions": WEB_SESSIONS,
}


def prune(schema: T.StructType, paths: list[str] | tuple[str, ...]) -> T.StructType:
    """Keep only the dotted field paths of `schema`, looking through arrays.

    `prune(WEB_SESSIONS, ["date", "totals.visits", "hits.product.revenue"])`
    keeps `date`, `totals.visits` and, inside each hit, only the product
    revenue.  A path naming a struct keeps the whole struct.  The result is a
    valid read schema for the same files, so the scan skips every other leaf.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for i, part in enumerate(parts):
            if i == len(parts) - 1:
                node[part] = None
            else:
                child = node.get(part, {})
                if child is None:
                    break
                node = node.setdefault(part, child)

    def keep(dtype: T.DataType, sub: dict | None) -> T.DataType:
        if sub is None:
            return dtype
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(keep(dtype.elementType, sub), dtype.containsNull)
        if isinstance(dtype, T.StructType):
            fields = []
            for f in dtype.fields:
                if f.name in sub:
                    fields.append(T.StructField(f.name, keep(f.dataType, sub[f.name]), f.nullable))
            missing = set(sub) - {f.name for f in dtype.fields}
            if missing:
                raise KeyError(f"unknown fields {sorted(missing)}")
            return T.StructType(fields)
        raise KeyError(f"cannot descend into {dtype.simpleString()}")

    return keep(schema, tree)
