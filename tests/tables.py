"""Build small trace tables by hand: unnamed columns are NULL, types are the declared ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.sources.schemas import schema_of


def table(spark: SparkSession, name: str, columns: list[str], rows: list[tuple]) -> DataFrame:
    schema = schema_of(name)
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
