"""Typed readers for trace tables in Parquet, headerless CSV or JSON lines.

Every reader applies the declared schema from :mod:`tracelens.sources.schemas`;
nothing is inferred, so no extra pass over the input is spent on inference
and a column never changes type between shards.  Paths may be single files,
folders of shards, Hadoop globs or object-store URIs; gzip is handled by the
underlying file source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.sources.schemas import schema_of
from tracelens.sources.sinks import latest_version

FORMATS = ("parquet", "csv", "json")

#: The text of a record in which a value could not be read, else NULL.
RAW_RECORD = "raw_record"


def integers_as_text(dt: T.DataType) -> T.DataType:
    """Replace integral leaves by strings; used to read quoted JSON numbers."""
    if isinstance(dt, (T.LongType, T.IntegerType)):
        return T.StringType()
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(integers_as_text(dt.elementType), dt.containsNull)
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, integers_as_text(f.dataType), f.nullable)
                             for f in dt.fields])
    return dt


def booleans_as_int(schema: T.StructType) -> T.StructType:
    """The CSV export writes booleans as 0/1, which a boolean field reads as NULL."""
    return T.StructType([
        T.StructField(f.name, T.IntegerType() if isinstance(f.dataType, T.BooleanType) else f.dataType,
                      True) for f in schema.fields])


def conform_to(df: DataFrame, schema: T.StructType, lenient: bool) -> DataFrame:
    """Select the declared columns in order, converting those whose type differs.

    Columns that already have the declared type are passed through untouched
    (no alias), which keeps plans that read the same table twice recognisably
    identical, so Spark can reuse their shuffles.
    """
    if [f.name for f in df.schema.fields] == schema.names and all(
            df.schema[f.name].dataType == f.dataType for f in schema.fields):
        return df
    cols: list[Column] = []
    for field in schema.fields:
        c = F.col(field.name)
        actual = df.schema[field.name].dataType
        if isinstance(field.dataType, T.BooleanType) and not isinstance(actual, T.BooleanType):
            c = F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c != 0).alias(field.name)
        elif actual != field.dataType:
            c = (c.try_cast(field.dataType) if lenient else c.cast(field.dataType)).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def _unreadable(raw: DataFrame, schema: T.StructType) -> Column:
    """Whether a value of a JSON record is there as text but not of the declared type."""
    found = F.lit(False)
    for field in schema:
        value, read = F.col(field.name), F.col(field.name).try_cast(field.dataType)
        if raw.schema[field.name].dataType == field.dataType:
            continue
        found = found | (value.isNotNull() & read.isNull())
        if isinstance(field.dataType, T.ArrayType):
            found = found | F.coalesce(F.size(F.array_compact(value)) != F.size(F.array_compact(read)), F.lit(False))
    return found


def read_table(spark: SparkSession, path: str, table: str, format: str = "parquet",
               convert_types: bool = False, keep_unreadable: bool = False) -> DataFrame:
    """Read one trace table from ``path`` with its declared schema.

    * ``parquet``: the declared schema is handed to the scan, so only the
      declared columns are read, no footer is inspected up front and filters
      reach the row-group statistics.  With ``convert_types`` the files' own
      types are read instead and converted where they differ from the
      declared ones (for example instance event types stored as integer
      codes by an ingestion run); that costs one footer read per table.
    * ``csv``: headerless, as the older trace is exported (a field holding
      commas must be quoted, as standard CSV writers do);
      booleans written as 0/1 are converted, empty fields become NULL.
    * ``json``: JSON lines; 64-bit integers may be quoted in the export, so
      integral fields are read as text and converted exactly (a quoted number
      read straight into a long field would silently become NULL).

    A value of another type than declared is read as NULL.  With
    ``keep_unreadable``, CSV and JSON tables get a further column
    ``raw_record`` that holds the whole record where that happened.
    """
    schema = schema_of(table)
    wanted, options = schema, {"mode": "PERMISSIVE"}
    if keep_unreadable and format != "parquet":
        wanted = T.StructType([*schema.fields, T.StructField(RAW_RECORD, T.StringType())])
        options["columnNameOfCorruptRecord"] = RAW_RECORD
    if format == "parquet" and not convert_types:
        return spark.read.schema(schema).parquet(path)
    if format == "parquet":
        raw = spark.read.parquet(path)
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            raise ValueError(f"{path}: table {table} lacks columns {missing}")
        return conform_to(raw, schema, lenient=True)
    if format == "csv":
        raw = (spark.read.schema(booleans_as_int(wanted)).options(**options)
               .option("header", "false").option("nullValue", "").csv(path))
        return conform_to(raw, wanted, lenient=False)
    if format == "json":
        raw = spark.read.schema(integers_as_text(wanted)).options(**options).json(path)
        if wanted is not schema:
            record = F.to_json(F.struct(*[F.col(c) for c in schema.names]))
            raw = raw.withColumn(RAW_RECORD, F.coalesce(RAW_RECORD, F.when(_unreadable(raw, schema), record)))
        return conform_to(raw, wanted, lenient=True)
    raise ValueError(f"format must be one of {FORMATS}, got {format!r}")


def read_ingested(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The valid rows of one table that an ingestion run stored, with the declared schema."""
    schema = schema_of(table)
    # Ingestion stores instance event types as codes; the analyses accept codes as text.
    stored = [T.StructField("type", T.IntegerType()) if (table, f.name) == ("instance_events", "type") else f
              for f in schema.fields]
    rows = spark.read.schema(T.StructType([*stored, T.StructField("status", T.StringType())])).parquet(path)
    return conform_to(rows.where("status = 'valid'").drop("status"), schema, lenient=False)


def read_newer_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Usage, outcomes and machine events of the newer trace, as its flat folder of published files has them.

    Instance tables are JSON lines; machine events are Parquet, whatever else their names end in.
    """
    files = {"instance_events": ("instance_events-*", "json"), "instance_usage": ("instance_usage-*", "json"),
             "machine_events_2019": ("machine_events-*", "parquet")}
    return {table: read_table(spark, f"{folder.rstrip('/')}/{names}", table, format, keep_unreadable=True)
            for table, (names, format) in files.items()}


def table_path(root: str, table: str, format: str = "parquet") -> str:
    """Conventional location of ``table`` below a trace folder.

    Parquet tables are ``<root>/<table>.parquet`` (a file or a folder of
    parts); CSV and JSON tables are folders of shards ``<root>/<table>`` or
    shards ``<root>/<table>-*`` side by side, as the traces are published.
    """
    root = root.rstrip("/")
    return f"{root}/{table}.parquet" if format == "parquet" else f"{root}/{table}{{,-*}}"


def load_table(spark: SparkSession, root: str, table: str, format: str = "parquet") -> DataFrame:
    """Read ``table`` from its conventional location below ``root``.

    ``root`` may also be the output folder of ingestion jobs; the newest
    version that holds the table is read then.
    """
    ingested = latest_version(spark, root, table) if format == "parquet" else None
    if ingested:
        return read_ingested(spark, f"{ingested}/{table}", table)
    return read_table(spark, table_path(root, table, format), table, format)


def stream_glob(path: str) -> str:
    """A glob for a streaming file source that matches exactly ``path``.

    The streaming file source lists a folder or a glob, not a single file;
    bracketing the last character turns a file name into a one-file glob and
    leaves a folder's listing unchanged.
    """
    path = path.rstrip("/")
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]" if last.isalnum() else path
