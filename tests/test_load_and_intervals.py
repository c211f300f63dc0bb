"""Interval, running and selection operators against plain Python, and the analyses on them against written-out rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import table
from tracelens.operators.selection import exact_percentile, log_interval, top_percent_sum
from tracelens.plans import collections, failures, sizing

H = 3_600_000_000
FOREVER = 9223372036854775807


@pytest.fixture(scope="module")
def made_up_intervals():
    """Invented intervals: short, long, without an end, empty, reversed, on period borders, and repeated."""
    pick = random.Random(4)
    rows = []
    for i in range(300):
        start = pick.choice([pick.randrange(0, 2000), 10 * pick.randrange(200)])
        length = pick.choice([pick.randrange(1, 15), 10, pick.randrange(500), None, 0, -5, 4000])
        rows.append((i % 3, start, None if length is None else start + length, pick.choice([1.0, 0.5, 2.25, None])))
    return rows + rows[:20]


def test_percentile_and_top_sum_of_groups_with_ties(spark):
    pick = random.Random(2)
    rows = [("even", float(i)) for i in range(1, 101)] + [("ties", 3.0)] * 99 + [("ties", 4.0)] + [("one", -2.5), ("none", None)]
    rows += [("many", pick.choice([0.0, 1e-300, 5.0, 5.0000001, -7.0, 1e300, pick.gauss(0, 9)])) for _ in range(731)]
    df = spark.createDataFrame(rows, "k string, v double")
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    for percent in (1, 50, 95, 100):
        got = exact_percentile(df, ["k"], "v", percent, "p", "n", {"total": "v"}).collect()
        assert_same_rows([(r.k, r.p, r.n) for r in got],
                         [(k, min(x for x in v if 100 * sum(y <= x for y in v) >= percent * len(v)), len(v)) for k, v in groups.items()])
        top = {r.k: r.top for r in top_percent_sum(df, ["k"], "v", percent, "top").collect()}
        assert top == pytest.approx({k: math.fsum(sorted(v)[-math.ceil(percent * len(v) / 100):]) for k, v in groups.items()})
    ordered = df.select("v", log_interval(F.col("v")).alias("i")).where("v is not null").orderBy("v").collect()
    assert [r.i for r in ordered] == sorted(r.i for r in ordered)


def test_failure_impact_follows_each_instance_to_its_next_end(spark):
    machines = table(spark, "machine_events_2019", ["time", "machine_id", "type"],
                     [(2 * H, 1, 2), (2 * H, 1, 2), (4 * H, 1, 2), (H, 2, 2), (H, 1, 1)])
    use = lambda start, end, collection, cpus, machine=1: (start, end, collection, 0, machine, (cpus, None))
    usage = table(spark, "instance_usage", ["start_time", "end_time", "collection_id", "instance_index", "machine_id", "average_usage"], [
        use(0, H, 10, 1.0), use(0, H, 10, 1.0), use(H, 3 * H, 10, 0.5), use(0, H, 10, 8.0, machine=3),
        use(H, 3 * H, 11, 0.5), use(H, 2 * H, 12, 0.5), use(H, 3 * H, 13, 0.5), use(2 * H, 5 * H, 14, None)])
    events = table(spark, "instance_events", ["time", "type", "collection_id", "instance_index"], [
        (H, "FINISH", 10, 0), (2 * H, "FINISH", 10, 0), (2 * H, "EVICT", 10, 0),  # at equal times the smaller code counts
        (3 * H, " 6 ", 11, 0), (5 * H, "5", 14, 0), (9 * H, "7", 14, 0), (3 * H, "odd", 13, 0)])
    got = failures.machine_failure_impact(machines, usage, events).collect()
    assert_same_rows(got, [(1, 2 * H, 4, 2, 1.5), (1, 4 * H, 1, 1, 0.0), (2, H, 0, 0, 0.0)])


def test_right_sizing_covers_95_of_100_tasks(spark):
    jobs = table(spark, "job_events", ["time", "job_id", "event_type", "logical_job_name"],
                 [(1, 1, 0, "a"), (2, 1, 0, "b"), (1, 2, 0, "b"), (1, 3, 0, None), (1, 2, 0, "b")])
    events = table(spark, "task_events", ["time", "job_id", "task_index", "event_type", "priority", "cpu_request", "memory_request"],
                   [(1, 1 + i % 2, i, 0, 0, 0.5, None) for i in range(100)] + [(2, 1, 0, 0, 0, 1.0, 0.5), (1, 3, 0, 0, 0, 1.0, 1.0)])
    usage = table(spark, "task_usage", ["start_time", "end_time", "job_id", "task_index", "machine_id", "max_cpu_rate", "max_memory"],
                  [(0, 5, 1 + i % 2, i, 1, i / 100, 0.75) for i in range(100)] * 2 + [(0, 5, 3, 0, 1, 1.0, 1.0)])
    got = sizing.request_right_sizing(jobs, events, usage).collect()
    assert_same_rows(got, [("b", "cpu", 100, 50.5, 0.94, 50.5 - 94), ("b", "memory", 1, 0.5, 0.75, -0.25)])


def test_concentration_of_consumption(spark):
    usage = table(spark, "task_usage", ["start_time", "end_time", "job_id", "task_index", "machine_id", "cpu_rate"],
                  [(0, H, i, 0, 1, 50.0 if i == 7 else 0.5) for i in range(101)] + [(0, H, 7, 0, 1, 50.0), (0, H, 500, 0, 1, None)])
    nothing = table(spark, "instance_usage", [], [])
    got = {(r.trace, r.resource): tuple(r)[2:] for r in sizing.consumption_concentration(usage, nothing).collect()}
    mean = 100 / 101
    variance = sum((x - mean) ** 2 for x in [50.0] + [0.5] * 100) / 101
    assert got.pop(("older", "cpu")) == pytest.approx((101, 100.0, 0.505, variance / mean ** 2))
    assert got == {(t, r): (0, 0.0, None, None) for t, r in (("older", "memory"), ("newer", "cpu"), ("newer", "memory"))}


def test_children_when_their_parent_ends(spark):
    row = lambda time, kind, cid, parent=None: (time, kind, cid, parent)
    events = table(spark, "collection_events", ["time", "type", "collection_id", "parent_collection_id"], [
        row(0, 0, 1), row(100, 6, 1), row(100, 7, 1), row(100, 7, 1), row(0, 0, 2, 2), row(9, 6, 2, 2),  # 2 is its own parent only
        row(5, 0, 10, 1), row(100, 7, 10, 1), row(5, 0, 11, 1), row(50, 6, 11, 1), row(101, 0, 12, 1), row(5, 0, 13, 1),
        row(5, 0, 14, 1), row(3_000_100, 5, 14, 1), row(5, 0, 20, 99), row(5, 0, 30, 13)])
    assert_same_rows(collections.parent_end_cascade(events).collect(), [(1, 100, 7, 5, 3, 1, 3.0)])
