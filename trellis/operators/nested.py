"""Flattening nested sessions: one row per product element of each hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_rows(
    sessions: DataFrame,
    session_cols: dict[str, Column | str],
    hit_cols: dict[str, str] | None = None,
    product_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Explode `hits` and then each hit's `product` list.

    Sessions without hits and hits without products produce no row (a plain
    explode, never the outer form); session columns repeat on every product
    row.  `session_cols` maps output names to session expressions,
    `hit_cols` to paths inside a hit and `product_cols` to product fields.
    Both explodes run inside the scan stage, with no shuffle.
    """
    hit_cols = hit_cols or {}
    product_cols = product_cols or {}
    carried = [(c if isinstance(c, Column) else F.col(c)).alias(n) for n, c in session_cols.items()]
    per_hit = sessions.select(*carried, F.explode("hits").alias("_hit"))
    names = list(session_cols)
    per_product = per_hit.select(
        *names,
        *[F.col(f"_hit.{p}").alias(n) for n, p in hit_cols.items()],
        F.explode("_hit.product").alias("_product"),
    )
    return per_product.select(
        *names,
        *hit_cols,
        *[F.col(f"_product.{p}").alias(n) for n, p in product_cols.items()],
    )
