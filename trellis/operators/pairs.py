"""An equi-join that splits heavy keys, for joins whose output grows as the product of both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000


def _buckets(df: DataFrame, key: str, bucket_rows: int, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.ceil(F.count("*") / F.lit(bucket_rows)).cast("int").alias(name))


def _row_hash(df: DataFrame, key: str) -> F.Column:
    return F.xxhash64(*([c for c in df.columns if c != key] or [key]))


def split_key_join(left: DataFrame, right: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Inner join of `left` and `right` on `key` with heavy keys split across tasks.

    A key holding `m` rows on the left and `n` on the right is laid out as a
    grid of `ceil(m / bucket_rows)` × `ceil(n / bucket_rows)` cells.  Each
    left row picks a grid row by a hash of its content and is copied to every
    cell of that row; each right row picks a grid column the same way and is
    copied to every cell of that column.  Every (left, right) pair therefore
    meets in exactly one cell, and a cell joins at most about `bucket_rows`
    rows of each side, however heavy the key is on either side.  Ordinary
    keys form a single cell and are not copied; a key heavy on one side only
    is split along that side alone.  The grid sizes are per-key counts,
    aggregated map-side first.  Rows are told apart by their content, so
    identical rows share a cell; callers pass deduplicated rows.
    """
    grid = _buckets(left, key, bucket_rows, "_rows").join(_buckets(right, key, bucket_rows, "_cols"), key)
    l = left.join(grid, key).select(
        *left.columns,
        F.pmod(_row_hash(left, key), F.col("_rows")).cast("int").alias("_row"),
        F.explode(F.sequence(F.lit(0), F.col("_cols") - 1)).alias("_col"),
    )
    r = right.join(grid, key).select(
        *right.columns,
        F.explode(F.sequence(F.lit(0), F.col("_rows") - 1)).alias("_row"),
        F.pmod(_row_hash(right, key), F.col("_cols")).cast("int").alias("_col"),
    )
    return l.join(r, [key, "_row", "_col"]).drop("_row", "_col")
