"""Table readers: one named table, the session table with a date range, and streams.

A table lives at `<root>/<name>.parquet` (one file or a folder of files) or at
`<root>/<name>` (a folder, for example of date shards).  Every reader applies
the declared schema, so types never depend on the writer, and takes the
columns it needs so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.sources.schemas import SCHEMAS, WEB_SESSIONS, prune


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the file system it lies on."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`, either `<name>.parquet` or `<name>`, on any file system."""
    file_form = f"{root.rstrip('/')}/{name}.parquet"
    return file_form if path_exists(SparkSession.active(), file_form) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema, narrowed to `columns` when given."""
    schema = SCHEMAS[name]
    if columns is not None:
        schema = prune(schema, columns)
    return spark.read.schema(schema).parquet(table_path(root, name))


def date_range(start: str | None, end: str | None, column: str = "date") -> Column | None:
    """Inclusive `YYYYMMDD` text range; comparisons on text push down to the scan."""
    cond = None
    if start is not None:
        cond = F.col(column) >= F.lit(start)
    if end is not None:
        upper = F.col(column) <= F.lit(end)
        cond = upper if cond is None else cond & upper
    return cond


def read_sessions(
    spark: SparkSession,
    root: str,
    fields: list[str] | tuple[str, ...],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Sessions whose date text lies in `[start, end]`, read with only `fields`.

    The date predicate is applied on the scan (it prunes partitions when the
    table is stored by date, and row groups otherwise); the narrow nested
    schema stops the reader from decoding unused hit and product fields.
    """
    need = list(dict.fromkeys(["date", *fields]))
    df = spark.read.schema(prune(WEB_SESSIONS, need)).parquet(table_path(root, "web_sessions"))
    cond = date_range(start, end)
    return df if cond is None else df.where(cond)


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    columns: list[str] | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table `name` at `path` as a file stream with its declared schema.

    `path` is a folder that receives new Parquet files, or a single Parquet
    file (streamed as the one file of its folder).
    """
    schema = SCHEMAS[name]
    if columns is not None:
        schema = prune(schema, columns)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if path_exists(spark, path) and target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile():
        reader = reader.option("pathGlobFilter", target.getName())
        path = target.getParent().toString()
    return reader.parquet(path)
