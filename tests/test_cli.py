"""The command-line runner lists jobs and runs one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tracelens import jobs
from tracelens.__main__ import available_jobs, main
from tracelens.sources import load_table
from tracelens.sources.schemas import TRACE_2011


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in available_jobs():
        assert name in out
    assert "capacity_lost" in out and "(spark" not in out


def test_runs_a_job_and_stores_csv(spark, data_root, tmp_path, capsys):
    folder = str(tmp_path / "report")
    assert main(["tasks_per_class", os.path.join(data_root, "sf0.001"), "--csv", folder]) == 0
    written = capsys.readouterr().out.strip().splitlines()[-1]
    assert "/report/run-" in written
    assert spark.read.option("header", "true").csv(written).count() > 0


def test_from_raw_shards_through_ingestion_to_an_analysis(spark, data_root, tmp_path):
    sample, raw, stored = os.path.join(data_root, "sf0.001"), str(tmp_path / "raw"), str(tmp_path / "stored")
    for table in TRACE_2011:
        df = load_table(spark, sample, table)
        # as exported: headerless, booleans as 0 and 1
        df.select(*[df[f.name].cast("int") if isinstance(f.dataType, T.BooleanType) else df[f.name]
                    for f in df.schema.fields]).write.option("compression", "gzip").csv(f"{raw}/{table}")
    assert main(["ingest_trace_2011", raw, "--format", "csv", "--output", stored]) == 0
    for job in (jobs.capacity_lost, jobs.cpu_request_distribution):
        assert_same_rows(job(spark, stored).collect(), job(spark, sample).collect())


def test_newer_trace_from_shards_side_by_side(spark, data_root, tmp_path):
    sample, raw, stored = os.path.join(data_root, "sf0.001"), tmp_path / "raw", str(tmp_path / "stored")
    raw.mkdir()
    for table in ("machine_events_2019", "collection_events", "instance_events", "instance_usage"):
        load_table(spark, sample, table).coalesce(1).write.option("compression", "gzip").json(str(tmp_path / table))
        for i, shard in enumerate(sorted((tmp_path / table).glob("part-*"))):
            (raw / f"{table}-{i:012d}.json.gz").write_bytes(shard.read_bytes())
    jobs.ingest_trace_2019(spark, str(raw), stored, "json").collect()
    assert_same_rows(jobs.cpu_by_outcome(spark, stored).collect(), jobs.cpu_by_outcome(spark, sample).collect())


def test_option_that_a_job_does_not_take(data_root):
    with pytest.raises(SystemExit):
        main(["capacity_lost", data_root, "--format", "csv"])
