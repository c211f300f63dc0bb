"""Sinks: CSV reports, previews and typed tables.

Writers raise on failure; a job that cannot store its result fails instead
of printing the error and carrying on.  By default a writer refuses to touch
an existing path (``errorifexists``); a caller who wants Spark's other save
modes passes ``mode`` explicitly.  Versioned output folders, where each run
adds a new version and the newest one is current, come from
:func:`new_version` and :func:`latest_version`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "run-"

#: Keeps outer blanks, quotes and backslashes of text fields as they are.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def new_version(folder: str) -> str:
    """A new version folder below ``folder``; names sort by creation time."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000_000)) + f"{now % 1_000_000_000:09d}"
    return f"{folder.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, folder: str, table: str | None = None) -> str | None:
    """The newest completed version folder below ``folder`` (by name), or None.

    With ``table``, only versions that hold a table of that name count.  A
    version is complete once its marker is there: Spark's own for a single
    table, that of :func:`mark_complete` for several.  What an aborted run left
    behind is passed over.

    Lists one folder through the Hadoop file system of the path, so it works
    on any storage Spark can read; no data is read.
    """
    folder = folder.rstrip("/")
    path, fs = _file_system(spark, folder)
    if not fs.exists(path(folder)):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(path(folder)) if st.isDirectory()), reverse=True)
    return next((f"{folder}/{n}" for n in names if n.startswith(VERSION_PREFIX) and fs.exists(path(f"{folder}/{n}/_SUCCESS"))
                 and (table is None or fs.exists(path(f"{folder}/{n}/{table}")))), None)


def mark_complete(spark: SparkSession, version: str) -> None:
    """Declare a version of several tables complete, after the last of them was written."""
    path, fs = _file_system(spark, version)
    fs.create(path(f"{version.rstrip('/')}/_SUCCESS"), True).close()


def flatten_nested(df: DataFrame) -> DataFrame:
    """Render array, map and struct columns as JSON text (CSV cannot hold them)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header row."""
    flatten_nested(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read what :func:`write_csv` wrote.

    Fields with line breaks need ``line_breaks``; Spark then reads each file in one task.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", line_breaks).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Store ``df`` as a typed Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_preview(df: DataFrame, path: str, n: int = 10, mode: str = "errorifexists") -> DataFrame:
    """Save the first ``n`` rows of ``df`` (any ``n`` rows; no order is implied) as CSV.

    Nested columns become JSON text; a NULL array stays NULL.  Returns the
    preview as it was written, typed as in the file.
    """
    preview = flatten_nested(df.limit(n))
    write_csv(preview, path, mode)
    return read_csv(preview.sparkSession, path, preview.schema, line_breaks=True)
