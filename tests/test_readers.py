"""Readers and sinks: declared schemas survive CSV, JSON and Parquet, gzip included."""

from __future__ import annotations

import gzip
import os

import pytest

from tracelens.sources import export_preview, read_table, write_csv
from tracelens.sources.schemas import SCHEMAS, TRACE_2011, TRACE_2019


def test_csv_export_of_older_trace(spark, tmp_path):
    # made-up task event lines: an empty field, 0/1 booleans, a short line, an id above 2^31
    lines = ["600000000,,3000000001,7,,1,user,2,9,0.25,0.125,,1",
             "600000001,1,3000000001,8,4294967297,2,user,2,9,0.5,0.0625,0.01,0",
             "600000002,,12,3,,0"]
    folder = tmp_path / "task_events"
    folder.mkdir()
    with gzip.open(folder / "part-00000-of-00001.csv.gz", "wt") as f:
        f.write("\n".join(lines) + "\n")
    df = read_table(spark, str(folder), "task_events", "csv")
    assert df.schema == SCHEMAS["task_events"]
    rows = sorted(df.collect(), key=lambda r: r.time)
    assert rows[0].job_id == 3000000001 and rows[0].missing_info is None and rows[0].different_machines is True
    assert rows[1].machine_id == 4294967297 and rows[1].different_machines is False
    assert rows[2].job_id == 12 and rows[2].priority is None and rows[2].cpu_request is None


def test_json_lines_with_quoted_integers(spark, tmp_path):
    # made-up instance usage records: one quoted id, one plain id, nested members and arrays
    recs = ['{"start_time": "600000000", "end_time": 600300000, "collection_id": "281000000001", '
            '"instance_index": 3, "machine_id": 9223372036854775806, '
            '"average_usage": {"cpus": 0.25, "memory": 0.125}, "cpu_usage_distribution": [0.1, 0.2]}',
            '{"start_time": 600000000, "end_time": "600300000", "collection_id": 281000000002, '
            '"instance_index": "4", "machine_id": "7", "average_usage": null}']
    path = tmp_path / "instance_usage-000000000000.json.gz"
    with gzip.open(path, "wt") as f:
        f.write("\n".join(recs) + "\n")
    df = read_table(spark, str(path), "instance_usage", "json")
    assert df.schema == SCHEMAS["instance_usage"]
    rows = sorted(df.collect(), key=lambda r: r.collection_id)
    assert [r.collection_id for r in rows] == [281000000001, 281000000002]
    assert rows[0].machine_id == 9223372036854775806 and rows[1].machine_id == 7
    assert rows[0].average_usage.cpus == 0.25 and rows[1].average_usage is None
    assert rows[0].cpu_usage_distribution == [0.1, 0.2] and rows[1].instance_index == 4


@pytest.mark.parametrize("table", TRACE_2011 + TRACE_2019)
def test_parquet_round_trip_of_every_table(spark, tmp_path, data_root, table):
    src = os.path.join(data_root, "sf0.001", f"{table}.parquet")
    df = read_table(spark, src, table)
    dest = str(tmp_path / f"{table}.parquet.gz")
    df.write.parquet(dest)
    back = read_table(spark, dest, table)
    assert back.schema == SCHEMAS[table]
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_sink_and_preview(spark, tmp_path, data_root):
    ce = read_table(spark, os.path.join(data_root, "sf0.001", "collection_events.parquet"), "collection_events")
    preview = export_preview(ce, str(tmp_path / "preview"), n=10)
    rows = preview.collect()
    assert len(rows) == min(10, ce.count())
    assert dict(preview.dtypes)["start_after_collection_ids"] == "string"
    for r in rows:
        assert r.start_after_collection_ids is None or r.start_after_collection_ids.startswith("[")
    originals = {(r.time, r.collection_id, r.type) for r in ce.collect()}
    assert all((r.time, r.collection_id, r.type) in originals for r in rows)


def test_csv_sink_raises_on_failure(spark, tmp_path):
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("x")
    df = spark.range(3)
    with pytest.raises(Exception):
        write_csv(df, str(blocker / "out"), mode="errorifexists")


def test_versioned_outputs_never_replace_earlier_runs(spark, tmp_path, data_root):
    from tracelens import jobs
    from tracelens.sources.sinks import latest_version

    sample = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "capacity")
    first = jobs.machine_capacity_distribution(spark, sample, output_dir=out).collect()
    older = latest_version(spark, out)
    second = jobs.machine_capacity_distribution(spark, sample, output_dir=out).collect()
    newer = latest_version(spark, out)
    assert older != newer and newer > older
    assert os.path.isdir(older.replace("file:", "")) and sorted(first) == sorted(second)
    table_dir = str(tmp_path / "machines")
    a = jobs.machine_current_state(spark, sample, table_dir=table_dir).collect()
    b = jobs.machine_current_state(spark, sample, table_dir=table_dir).collect()
    assert sorted(a) == sorted(b)


def test_ingested_tables_read_back_with_declared_schema(spark, tmp_path, data_root):
    from tracelens import jobs
    from tracelens.plans import collections
    from tracelens.sources.ingest import valid_rows
    from tracelens.sources.sinks import latest_version

    sample = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "ingested")
    jobs.ingest_trace_2019(spark, sample, output_dir=out).collect()
    version = latest_version(spark, out)
    events = valid_rows(spark, version, "instance_events")
    assert dict(events.dtypes)["type"] == "int"
    # integer codes read back as the declared text column and give the same analysis
    folder = tmp_path / "as_table"
    events.write.parquet(str(folder / "instance_events.parquet"))
    reread = read_table(spark, str(folder / "instance_events.parquet"), "instance_events", convert_types=True)
    assert reread.schema == SCHEMAS["instance_events"]
    usage = read_table(spark, os.path.join(sample, "instance_usage.parquet"), "instance_usage")
    original = read_table(spark, os.path.join(sample, "instance_events.parquet"), "instance_events")
    a = collections.cpu_by_outcome(reread, usage).collect()
    b = collections.cpu_by_outcome(original, usage).collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("table", TRACE_2011)
def test_csv_gzip_round_trip_of_older_tables(spark, tmp_path, data_root, table):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    # sf0.01 holds attribute values that are comma lists
    df = read_table(spark, os.path.join(data_root, "sf0.01", f"{table}.parquet"), table)
    # the export's form: headerless, booleans as 0/1, empty fields for NULL
    export = df.select(*[F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, T.BooleanType)
                         else F.col(f.name) for f in df.schema.fields])
    dest = str(tmp_path / table)
    export.write.option("header", "false").option("compression", "gzip").csv(dest)
    back = read_table(spark, dest, table, "csv")
    assert back.schema == SCHEMAS[table]
    # CSV cannot tell an empty string from NULL; compare with empty strings as NULL
    norm = [F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    assert back.exceptAll(df.select(*norm)).count() == 0 and df.select(*norm).exceptAll(back).count() == 0


@pytest.mark.parametrize("table", TRACE_2019)
def test_json_gzip_round_trip_of_newer_tables(spark, tmp_path, data_root, table):
    df = read_table(spark, os.path.join(data_root, "sf0.001", f"{table}.parquet"), table)
    dest = str(tmp_path / table)
    df.write.option("compression", "gzip").json(dest)
    back = read_table(spark, dest, table, "json")
    assert back.schema == SCHEMAS[table]
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
