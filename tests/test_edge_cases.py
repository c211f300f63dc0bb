"""Hand-made tables whose expected rows separate the chosen semantics from the alternatives.

All rows here are made up for the tests.

Each table is tiny and built in the test: machines whose times sort wrongly
as text, a resized machine, capacity-less rows inside outages, task keys
that collide when concatenated or added, a never-placed job, an instance
failing twice, and failure gaps on histogram bin edges.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.tables import table
from tracelens.plans import collections, failures, machines, resources, scheduling


@pytest.fixture(scope="module")
def machine_events(spark):
    return table(spark, "machine_events", ["time", "machine_id", "event_type", "cpus"], [
        (0, 1, 0, 0.5), (900, 1, 1, 0.5), (1000, 1, 0, 0.5), (2000, 1, 1, 0.5),
        (0, 2, 0, 0.25), (400, 2, 2, 1.0),
        (0, 3, 0, None),
        (0, 4, 0, 1.0), (100, 4, 1, 1.0), (200, 4, 2, None), (300, 4, 0, 1.0)])


@pytest.fixture(scope="module")
def job_events(spark):
    return table(spark, "job_events", ["time", "job_id", "event_type", "scheduling_class"], [
        (0, 1, 0, 1), (10, 1, 1, 1), (0, 12, 0, 0), (0, 9, 0, 3)])


@pytest.fixture(scope="module")
def task_events(spark):
    cols = ["time", "job_id", "task_index", "machine_id", "event_type", "scheduling_class", "priority",
            "cpu_request", "memory_request"]
    return table(spark, "task_events", cols, [
        (0, 1, 23, None, 0, 1, 0, 0.25, 0.125), (10, 1, 23, 7, 1, 1, 0, 0.25, 0.125),
        (20, 1, 23, 7, 2, 1, 0, 0.25, 0.125), (30, 1, 23, 8, 1, 1, 0, 0.5, 0.125),
        (10, 12, 3, 7, 1, 0, 9, 0.125, 0.5), (40, 12, 3, 7, 4, 0, 9, 0.125, 0.5),
        (0, 2, 22, None, 0, 1, 2, 0.25, None), (10, 2, 22, 7, 1, 1, 2, 0.25, None),
        (50, 2, 22, 7, 5, 1, 2, 0.25, None), (0, 5, 0, None, 0, 1, 2, None, None)])


@pytest.fixture(scope="module")
def task_usage(spark):
    cols = ["start_time", "job_id", "task_index", "machine_id", "cpu_rate", "canonical_memory",
            "max_memory", "max_cpu_rate"]
    return table(spark, "task_usage", cols, [
        (10, 1, 23, 7, 0.125, 0.0625, 0.125, 0.25), (15, 1, 23, 7, 0.125, 0.0625, 0.25, 0.125),
        (30, 1, 23, 8, 0.5, 0.25, 0.375, 0.625), (10, 12, 3, 7, 0.0625, 0.5, 0.75, 0.5),
        (10, 2, 22, 7, 0.25, 0.25, 0.875, 1.0)])


@pytest.fixture(scope="module")
def instance_events(spark):
    return table(spark, "instance_events", ["time", "collection_id", "instance_index", "type"], [
        (10, 1, 0, "5"), (20, 1, 0, "5"), (10, 1, 1, "FAIL"), (5, 2, 0, "3"), (30, 2, 0, " finish ")])


@pytest.fixture(scope="module")
def instance_usage(spark):
    rows = [(1, 0, (0.25, 0.125), (0.5, 0.25)), (1, 1, (1.0, 0.375), (1.5, 0.5)),
            (2, 0, (0.5, 0.25), (0.75, 0.5))]
    return table(spark, "instance_usage", ["collection_id", "instance_index", "average_usage", "maximum_usage"],
                 rows)


@pytest.fixture(scope="module")
def failures_2019(spark):
    return table(spark, "machine_events_2019", ["time", "machine_id", "type"], [
        (1000000, 1, 2), (2000000, 1, 1), (3000000, 1, 2), (9000000, 1, 2),
        (1000000, 2, 2), (5000000, 2, 2), (4000000, 3, 2), (0, 4, 1)])


def rows(df, digits=6):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_capacity_distribution(machine_events):
    assert_same_rows(rows(machines.machine_capacity_distribution(machine_events)),
                     [(0.25, 1), (0.5, 1), (1.0, 2)])


def test_downtime_orders_numerically_and_skips_incomplete_rows(machine_events):
    assert_same_rows(rows(machines.downtime_intervals(machine_events)),
                     [(1, 900, 1000, 100, 50.0), (4, 100, 300, 200, 200.0)])


def test_downtime_raw_keeps_capacity_less_rows(machine_events):
    # machine 4's outage is broken by the row without cpus
    assert_same_rows(rows(machines.downtime_intervals(machine_events, drop_incomplete=False)),
                     [(1, 900, 1000, 100, 50.0)])


def test_capacity_lost(machine_events):
    assert_same_rows(rows(machines.capacity_lost(machine_events)), [(250.0, 1400.0, 17.857143)])


def test_workload_counts(job_events, task_events):
    assert_same_rows(rows(scheduling.jobs_per_class(job_events)), [(0, 1), (1, 2), (3, 1)])
    assert_same_rows(rows(scheduling.tasks_per_class(task_events)), [(0, 2), (1, 8)])
    assert_same_rows(rows(scheduling.workload_per_class(job_events, task_events)),
                     [(0, 1, 2, 3), (1, 2, 8, 10)])
    assert_same_rows(rows(scheduling.workload_per_class(job_events, task_events, how="full")),
                     [(0, 1, 2, 3), (1, 2, 8, 10), (3, 1, 0, 1)])


def test_eviction_rate_reports_zero(task_events):
    assert_same_rows(rows(scheduling.eviction_rate_by_class(task_events)),
                     [(0, 2, 0, 0.0), (1, 8, 1, 0.125)])
    assert_same_rows(rows(scheduling.eviction_rate_report(task_events)), [(0, "0.00%"), (1, "12.50%")])


def test_event_class_correlation(task_events):
    assert_same_rows(rows(scheduling.event_class_correlation(task_events)), [(-0.307148,)])


def test_machines_per_job_counts_unplaced_job_as_zero(task_events):
    assert_same_rows(rows(scheduling.machines_per_job(task_events)), [(1, 2), (2, 1), (5, 0)])
    assert_same_rows(rows(scheduling.single_machine_share(task_events)), [(1, 3, 33.333333)])
    assert_same_rows(rows(scheduling.job_spread_sample(task_events)), [(1, 2), (2, 1), (5, 0)])


def test_task_keys_never_collide(task_events, task_usage):
    assert_same_rows(rows(resources.task_requests(task_events)), [
        (1, 23, 0.25, 0.125), (1, 23, 0.5, 0.125), (12, 3, 0.125, 0.5), (2, 22, 0.25, None),
        (5, 0, None, None)])
    assert_same_rows(rows(resources.task_mean_usage(task_usage)),
                     [(1, 23, 0.25, 0.125), (12, 3, 0.0625, 0.5), (2, 22, 0.25, 0.25)])
    assert_same_rows(rows(resources.request_vs_usage(task_events, task_usage)), [
        (1, 23, 0.25, 0.25, 0.125, 0.125), (1, 23, 0.5, 0.25, 0.125, 0.125),
        (12, 3, 0.125, 0.0625, 0.5, 0.5)])
    assert_same_rows(rows(resources.request_usage_correlation(task_events, task_usage)),
                     [(0.755929, 1.0)])


def test_peaks(task_events, task_usage):
    assert_same_rows(rows(resources.task_peak_usage(task_usage)), [
        (1, 23, 7, 0.25, 0.25), (1, 23, 8, 0.375, 0.625), (12, 3, 7, 0.75, 0.5), (2, 22, 7, 0.875, 1.0)])
    assert_same_rows(rows(resources.peaks_at_eviction(task_events, task_usage)),
                     [(1, 23, 7, 20, 0.25, 0.25)])


def test_failure_rate_by_priority(task_events):
    assert_same_rows(rows(scheduling.failure_rate_by_priority(task_events)),
                     [(0, 4, 1, 25.0), (2, 4, 1, 25.0), (9, 2, None, None)])
    assert_same_rows(rows(scheduling.failure_rate_by_priority(task_events, fill_zero=True)),
                     [(0, 4, 1, 25.0), (2, 4, 1, 25.0), (9, 2, 0, 0.0)])


def test_request_distributions(task_events):
    assert_same_rows(rows(scheduling.cpu_request_distribution(task_events)), [(0.125, 2), (0.25, 3), (0.5, 1)])
    assert_same_rows(rows(scheduling.memory_request_distribution(task_events)), [(0.125, 4), (0.5, 2)])


def test_collection_utilization(instance_usage):
    assert_same_rows(rows(collections.collection_utilization(instance_usage)),
                     [(1, 0.625, 1.0, 0.25, 0.375), (2, 0.5, 0.5, 0.25, 0.25)])


def test_cpu_by_outcome_keeps_fan_out(instance_events, instance_usage):
    # instance (1, 0) fails twice and weighs double; labels and padded text are read as codes
    assert_same_rows(rows(collections.cpu_by_outcome(instance_events, instance_usage)),
                     [("FAIL", 1, 0.5), ("FINISH", 2, 0.5)])
    assert_same_rows(rows(collections.cpu_by_outcome(instance_events, instance_usage, dedupe_events=True)),
                     [("FAIL", 1, 0.625), ("FINISH", 2, 0.5)])


def test_failure_gaps(failures_2019):
    assert_same_rows(rows(failures.time_between_failures(failures_2019)),
                     [(1, 3000000, 2.0), (1, 9000000, 6.0), (2, 5000000, 4.0)])
    assert_same_rows(rows(failures.failure_gap_histogram(failures_2019, bins=2)),
                     [(0, 2.0, 4.0, 1), (1, 4.0, 6.0, 2)])
    assert_same_rows(rows(failures.top_failing_machines(failures_2019)), [(1, 3), (2, 2), (3, 1)])
    assert_same_rows(rows(failures.failure_trend(failures_2019)), [(0, 6, 3)])
    assert_same_rows(rows(failures.machine_failure_rate(failures_2019)),
                     [(1, 4, 3, 0.75), (2, 2, 2, 1.0), (3, 1, 1, 1.0), (4, 1, 0, 0.0)])
