"""Batch and streaming analytics over sales, daily epidemic and nested web-session tables.

Every analysis is a DataFrame-to-DataFrame function built from native Spark
expressions (`trellis.plans`), composed from a few reusable transforms
(`trellis.operators`) and column helpers (`trellis.functions`).  Readers with
declared schemas live in `trellis.sources`, continuous versions of the
reports in `trellis.streaming`.  Each report also has a job form taking
`(spark, root)`: it reads the tables under `root`, computes the report,
writes it as a Parquet table and returns the written table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
