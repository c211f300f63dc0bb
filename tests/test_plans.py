"""Plan shapes: no Python in batch plans, pruned scans, pushed filters, one pass."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tracelens import jobs
from tracelens.plans import answers
from tracelens.sources import load_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and n not in {"build_session", "fresh_dir", "load_table", "table_path", "export_preview",
                            "write_csv", "write_table", "read_event_stream", "run_append", "run_complete",
                            "trace_batch_report", "eviction_risk_model"}
              and "stream" not in n and n not in {"windowed_eviction_rate", "late_event_eviction_rate"}
              and not n.startswith("answers_from")  # these read an export, see the next test
              and getattr(getattr(jobs, n), "__module__", "") == "tracelens.jobs"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_in_batch_plans(spark, sample, name):
    plan = _plan(getattr(jobs, name)(spark, sample))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_answers_from_exports_equal_those_from_tables(spark, sample, tmp_path):
    older, newer = (str(tmp_path / n) for n in ("older", "newer"))
    tables = ("machine_events", "job_events", "task_events", "task_usage")
    for t in tables:
        df = load_table(spark, sample, t)
        flags = {c: F.col(c).cast("int") for c, kind in df.dtypes if kind == "boolean"}
        df.withColumns(flags).write.option("compression", "gzip").csv(f"{older}/{t}")
    events, usage, machines = (load_table(spark, sample, t) for t in ("instance_events", "instance_usage", "machine_events_2019"))
    events.write.json(f"{newer}/instance_events-0")
    usage.write.json(f"{newer}/instance_usage-0")
    machines.write.parquet(f"{newer}/machine_events-0")
    for got, expected in (
            (jobs.answers_from_raw_export(spark, older), answers.older_trace_answers(*[load_table(spark, sample, t) for t in tables])),
            (jobs.answers_from_newer_export(spark, newer), answers.newer_trace_answers(events, usage, machines))):
        assert not any(node in _plan(got) for node in PYTHON_NODES)
        assert_same_rows(got.collect(), expected.collect())


def _read_schemas(df) -> list[str]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan"):
            found.append(leaf.requiredSchema().simpleString())
    return found


def test_scans_read_only_needed_columns(spark, sample):
    assert set(_read_schemas(jobs.capacity_lost(spark, sample))) == {
        "struct<time:bigint,machine_id:bigint,event_type:int,cpus:double>"}
    assert _read_schemas(jobs.collection_peak_utilization(spark, sample)) == [
        "struct<collection_id:bigint,average_usage:struct<cpus:double,memory:double>,"
        "maximum_usage:struct<cpus:double,memory:double>>"]
    # nested pruning: only the cpus member of average_usage is read
    assert _read_schemas(jobs.cpu_by_outcome_deduped(spark, sample))[-1] == (
        "struct<collection_id:bigint,instance_index:int,average_usage:struct<cpus:double>>")


def test_filters_reach_the_scan(spark, sample):
    assert "EqualTo(type,2)" in _plan(jobs.failure_trend(spark, sample))
    assert "EqualTo(scheduling_class,1)" in _plan(jobs.machines_per_job(spark, sample))
    assert "EqualTo(event_type,2)" in _plan(jobs.peaks_at_eviction(spark, sample))


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().treeString()


@pytest.mark.parametrize("name", ["capacity_lost", "downtime_intervals", "task_event_gaps",
                                  "time_between_failures", "machine_state_intervals"])
def test_sequence_input_is_scanned_once(spark, sample, name):
    final = _final_plan(getattr(jobs, name)(spark, sample))
    assert final.count("FileScan") == 1 and final.count("ReusedExchange") >= 1, final


def test_eviction_rate_is_one_aggregation_without_join(spark, sample):
    plan = _plan(jobs.eviction_rate_by_class(spark, sample))
    assert "Join" not in plan and plan.count("Scan parquet") == 1


def test_cpu_by_outcome_joins_aggregates(spark, sample):
    plan = _plan(jobs.cpu_by_outcome_deduped(spark, sample))
    # both sides are aggregated per instance before the join
    join_at = plan.index("Join")
    assert plan.count("HashAggregate") >= 4 and join_at > 0


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_single_partition_only_for_bounded_inputs(spark, sample, name):
    # a shuffle into one partition may only carry partial aggregates or the few
    # bucket-edge rows of a sequence, never raw rows
    lines = _plan(getattr(jobs, name)(spark, sample)).split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "Aggregate" in below or "__seq_" in below, below
