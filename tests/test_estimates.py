"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest

from tracelens.plans import failures, scheduling
from tracelens.sources import load_table


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def events(request, spark, data_root):
    return load_table(spark, os.path.join(data_root, request.param), "task_events")


def test_approx_distinct_tasks_per_class(events):
    exact = {r.scheduling_class: r.task_count for r in scheduling.distinct_tasks_per_class(events).collect()}
    est = {r.scheduling_class: r.tasks_estimate for r in scheduling.approx_distinct_tasks_per_class(events).collect()}
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_approx_machines_per_job(events):
    exact = {r.job_id: r.distinct_machines for r in scheduling.machines_per_job(events).collect()}
    est = {r.job_id: r.machines_estimate for r in scheduling.approx_machines_per_job(events).collect()}
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert (est[k] == 0) if v == 0 else abs(est[k] - v) <= 0.05 * v


def test_failure_gap_quantiles_rank_error(spark, data_root):
    me = load_table(spark, os.path.join(data_root, "sf0.1"), "machine_events_2019")
    values = sorted(r.time_to_failure for r in failures.time_between_failures(me).collect())
    n = len(values)
    q = failures.failure_gap_quantiles(me).collect()[0]
    assert q.p50 <= q.p90 <= q.p99
    for level, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert v in values
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below <= level * n + 0.01 * n and at_most >= level * n - 0.01 * n


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "time bigint, machine_id bigint, type int, platform_id string, "
                                      "switch_id string, capacity struct<cpus:double,memory:double>")
    row = failures.failure_gap_quantiles(empty).collect()[0]
    assert row.p50 is None and row.p90 is None and row.p99 is None
    assert failures.failure_gap_histogram(empty).count() == 0
