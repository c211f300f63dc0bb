"""Results do not depend on how the input is split or ordered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tracelens.plans import collections, constraints, failures, machines, resources, scheduling
from tracelens.sources import load_table

TABLES = ("machine_events", "machine_attributes", "job_events", "task_events", "task_constraints", "task_usage",
          "machine_events_2019", "collection_events", "instance_events", "instance_usage")

ANALYSES = {
    "downtime_intervals": lambda t: machines.downtime_intervals(t["machine_events"]),
    "capacity_lost": lambda t: machines.capacity_lost(t["machine_events"]),
    "machine_state_intervals": lambda t: machines.machine_state_intervals(t["machine_events"]),
    "machine_current_state": lambda t: machines.machine_current_state(t["machine_events"]),
    "machine_attribute_current": lambda t: machines.machine_attribute_current(t["machine_attributes"]),
    "machine_uptime_share": lambda t: machines.machine_uptime_share(t["machine_events"]),
    "task_scheduling_delay": lambda t: scheduling.task_scheduling_delay(t["task_events"]),
    "task_event_gaps": lambda t: scheduling.task_event_gaps(t["task_events"]),
    "arrival_gaps": lambda t: scheduling.arrival_gaps(t["task_events"]),
    "task_lifecycle": lambda t: scheduling.task_lifecycle(t["task_events"]),
    "job_outcomes": lambda t: scheduling.job_outcomes(t["job_events"]),
    "request_vs_usage": lambda t: resources.request_vs_usage(t["task_events"], t["task_usage"]),
    "task_usage_by_outcome": lambda t: resources.task_usage_by_outcome(t["task_events"], t["task_usage"]),
    "top_cpu_tasks": lambda t: resources.top_cpu_tasks(t["task_usage"]),
    "cpu_by_outcome": lambda t: collections.cpu_by_outcome(t["instance_events"], t["instance_usage"]),
    "collection_ancestry_depth": lambda t: collections.collection_ancestry_depth(t["collection_events"]),
    "collection_dependency_depth": lambda t: collections.collection_dependency_depth(t["collection_events"]),
    "time_between_failures": lambda t: failures.time_between_failures(t["machine_events_2019"]),
    "failure_gap_histogram": lambda t: failures.failure_gap_histogram(t["machine_events_2019"]),
    "machine_repair_times": lambda t: failures.machine_repair_times(t["machine_events_2019"]),
    "top_failing_machines": lambda t: failures.top_failing_machines(t["machine_events_2019"]),
    "constraint_eligible_machines": lambda t: constraints.constraint_eligible_machines(
        t["task_constraints"], t["machine_attributes"], t["machine_events"]),
}


@pytest.fixture(scope="module")
def layouts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    base = {t: load_table(spark, folder, t) for t in TABLES}
    one = {t: df.coalesce(1) for t, df in base.items()}
    # nine partitions in an order unrelated to time or keys
    many = {t: df.withColumn("__r", F.rand(11)).repartition(9, "__r").sortWithinPartitions("__r").drop("__r")
            for t, df in base.items()}
    return one, many


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_same_result_for_any_layout(layouts, name):
    one, many = layouts
    assert_same_rows(ANALYSES[name](many).collect(), ANALYSES[name](one).collect())
