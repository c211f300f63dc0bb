"""Stream sources and fault-tolerant sinks.

Sources are file streams over arriving shards (any format the batch readers
take), always with the declared schema.  Sinks keep a checkpoint, so a
restarted query resumes from the last committed batch without losing or
repeating rows:

* :func:`run_append` uses the Parquet file sink, whose commit log makes each
  batch's files visible exactly once;
* :func:`run_complete` stores the whole (small) result table of an
  aggregation after every batch in its own ``batch=<id>/attempt=<stamp>``
  folder; a replayed batch writes a new attempt, and :func:`read_complete`
  returns the newest attempt of the newest batch.  Nothing is removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracelens.sources.readers import booleans_as_int, conform_to, integers_as_text, stream_glob
from tracelens.sources.schemas import schema_of


def read_event_stream(spark: SparkSession, path: str, table: str, format: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of ``table`` as files arrive below ``path`` (a folder, glob or file).

    The same conversions as the batch readers apply: 0/1 booleans of the CSV
    export and quoted integers of the JSON export are read exactly.
    """
    schema = schema_of(table)
    raw_schema = {"csv": booleans_as_int(schema), "json": integers_as_text(schema)}.get(format, schema)
    reader = spark.readStream.schema(raw_schema).format(format)
    if format == "csv":
        reader = reader.option("header", "false").option("nullValue", "")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(stream_glob(path))
    return raw if format == "parquet" else conform_to(raw, schema, lenient=format == "json")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def run_append(df: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream's rows to a Parquet table at ``sink_path``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def run_complete(df: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the full result of a streaming aggregation as a Parquet table."""
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        stamp = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{sink_path.rstrip('/')}/batch={epoch_id}/attempt={stamp}")

    writer = (df.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_complete(spark: SparkSession, sink_path: str, schema: T.StructType) -> DataFrame:
    """The newest complete result stored by :func:`run_complete`; without one yet, an empty table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink_path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    extra = [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
    stored = spark.read.schema(T.StructType(schema.fields + extra)).parquet(sink_path)
    newest = stored.agg(F.max("batch")).scalar()
    last = stored.filter(F.col("batch") == newest)
    attempt = last.agg(F.max("attempt")).scalar()
    return last.filter(F.col("attempt") == attempt).drop("batch", "attempt")
