"""Ingestion: typed tables out of raw trace exports, with a quarantine for bad rows.

Each table is read with its declared schema, and every row is valid or
rejected (a NULL in a mandatory column, a value that cannot be read, or for
instance events a type text without a code).  Each side is stored by a write of its own:
``<out>/<table>/status=valid`` is the typed table and
``<out>/<table>/status=rejected`` the quarantine.  One partitioned write would
sort each input file by status, and a compressed file is sorted in one task
however large it is; so rows pass straight through instead.  The summary
counts are read back from the written files.
The ingestion jobs write each run into a new version folder, so a rerun
supersedes the earlier tables without deleting or appending to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.functions.codes import instance_event_code
from tracelens.sources.readers import RAW_RECORD, read_table, table_path
from tracelens.sources.schemas import MANDATORY, TRACE_2011, TRACE_2019
from tracelens.sources.sinks import mark_complete

STATUS = "status"

#: Of rejected instance events: the type text that has no code.
UNKNOWN_TYPE = "unknown_type"

# Rows of the newer trace are unusable without their time and id columns.
REQUIRED_2019 = {
    "machine_events_2019": ("time", "machine_id"),
    "collection_events": ("time", "collection_id"),
    "instance_events": ("time", "collection_id", "instance_index"),
    "instance_usage": ("start_time", "end_time", "collection_id", "instance_index"),
}
REQUIRED = {**{table: MANDATORY[table] for table in TRACE_2011}, **REQUIRED_2019}


def _any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _store(df: DataFrame, rejected: Column, path: str, mode: str) -> None:
    rejected = F.coalesce(rejected, F.lit(False))
    for status, rows in (("valid", df.where(~rejected)), ("rejected", df.where(rejected))):
        rows.write.mode(mode).parquet(f"{path}/{STATUS}={status}")


def _summary(spark: SparkSession, table: str, path: str, columns: DataFrame) -> DataFrame:
    # With the schema declared, a table without rows (and so without files) counts as 0.
    stored = spark.read.schema(T.StructType([*columns.schema, T.StructField(STATUS, T.StringType())])).parquet(path)
    return stored.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(STATUS) == "valid").alias("rows_written"),
        F.count_if(F.col(STATUS) == "rejected").alias("rows_rejected"))


def store_tables(tables: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Store trace tables below ``out_dir``, valid rows apart from rejected ones.

    A row is rejected when a required column is NULL, when a value in it could
    not be read, or when an instance event's type text has no code; those
    types become integer codes.

    Returns one row per table: table_name, rows_read, rows_written, rows_rejected.
    """
    parts = []
    for table, df in tables.items():
        rejected = _any_null(REQUIRED[table])
        if RAW_RECORD in df.columns:
            rejected = rejected | F.col(RAW_RECORD).isNotNull()
        if table == "instance_events":
            code = instance_event_code("type")
            df = df.withColumns({"type": code, UNKNOWN_TYPE: F.when(code.isNull(), F.col("type"))})
            rejected = rejected | F.col("type").isNull()
        dest = f"{out_dir.rstrip('/')}/{table}"
        _store(df, rejected, dest, mode)
        parts.append(_summary(df.sparkSession, table, dest, df))
    mark_complete(df.sparkSession, out_dir)
    return reduce(DataFrame.unionByName, parts)


def _read_all(spark: SparkSession, source_dir: str, tables: Sequence[str], format: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, table_path(source_dir, t, format), t, format, keep_unreadable=True) for t in tables}


def ingest_trace_2011(spark: SparkSession, source_dir: str, out_dir: str, format: str = "csv",
                      mode: str = "errorifexists", tables: Sequence[str] = TRACE_2011) -> DataFrame:
    """Load older-trace tables (all six by default) and quarantine unusable rows; returns the counts."""
    return store_tables(_read_all(spark, source_dir, tables, format), out_dir, mode)


def ingest_trace_2019(spark: SparkSession, source_dir: str, out_dir: str, format: str = "json",
                      mode: str = "errorifexists") -> DataFrame:
    """Load the four newer-trace tables and quarantine unusable rows; returns the counts."""
    return store_tables(_read_all(spark, source_dir, TRACE_2019, format), out_dir, mode)


def valid_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The typed table written by an ingestion run."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{table}/{STATUS}=valid").drop(UNKNOWN_TYPE, RAW_RECORD)


def missing_mandatory(df: DataFrame, table: str) -> DataFrame:
    """NULL count of each documented mandatory column of ``table``: (column_name, null_count).

    File scans do not enforce NOT NULL, so the flags are checked here, in one
    aggregation over the table.
    """
    cols = MANDATORY[table]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                                for c in cols]))
    return counts.select(stack.alias("s")).select("s.column_name", "s.null_count")


def mandatory_field_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every mandatory column of several tables, with the table name."""
    parts = [missing_mandatory(df, table).select(F.lit(table).alias("table_name"), "column_name", "null_count")
             for table, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _null_test(cols) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


MANDATORY_FIELD_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM {t}" for t in TRACE_2011 for c in MANDATORY[t])

INGEST_TRACE_2011_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE NOT ({_null_test(MANDATORY[t])})) AS rows_written, "
    f"count(*) FILTER (WHERE {_null_test(MANDATORY[t])}) AS rows_rejected FROM {t}" for t in TRACE_2011)

_CODE_TEST = ("(CASE WHEN regexp_full_match(regexp_replace(type, '^\\s+|\\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(type, '^\\s+|\\s+$', '', 'g') AS INTEGER) "
              "WHEN upper(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) IN ('SUBMIT','QUEUE','ENABLE','SCHEDULE','EVICT','FAIL','FINISH',"
              "'KILL','LOST','UPDATE_PENDING','UPDATE_RUNNING') THEN 0 END) IS NULL")


def _reject_2019(t: str) -> str:
    test = _null_test(REQUIRED_2019[t])
    return f"{test} OR {_CODE_TEST}" if t == "instance_events" else test


INGEST_TRACE_2019_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE NOT ({_reject_2019(t)})) AS rows_written, "
    f"count(*) FILTER (WHERE {_reject_2019(t)}) AS rows_rejected FROM {t}" for t in TRACE_2019)
