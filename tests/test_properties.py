"""Properties that hold whatever the data: bucket widths, partitioning, laws, empty input."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import table
from tracelens.operators.sequence import running_total, with_neighbor
from tracelens.plans import collections, failures, machines, resources, scheduling
from tracelens.sources import load_table
from tracelens.sources.schemas import SCHEMAS


def _random_events(seed, n=400):
    """Made-up (key, time, type) rows for the tests, with a hot key, a NULL key and copies."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.choice([1, 1, 1, 1, 2, 3, None])   # one hot key, and a NULL key
        rows.append((key, rnd.randint(0, 60), rnd.randint(0, 2)))
    rows += rows[:20]                                  # exact repeats
    return rows


def _brute_next(rows, direction):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, grp in by_key.items():
        grp = sorted(grp, key=lambda r: (r[1], r[2]))
        for i, r in enumerate(grp):
            j = i + 1 if direction == "next" else i - 1
            nb = grp[j] if 0 <= j < len(grp) else None
            out.append((key, r[1], r[2], nb[1] if nb else None, nb[2] if nb else None))
    return out


@pytest.mark.parametrize("width", [1, 7, 25, 1000, None, (2, 10), (1, 5, 25)])
@pytest.mark.parametrize("direction", ["next", "prev"])
def test_neighbor_independent_of_bucket_width(spark, width, direction):
    rows = _random_events(hash(str(width)) % 1000)
    df = spark.createDataFrame(rows, "k long, t long, e int").repartition(5)
    got = with_neighbor(df, ["k"], ["t", "e"], {"nt": "t", "ne": "e"}, direction, bucket_width=width)
    assert_same_rows(got.select("k", "t", "e", "nt", "ne").collect(), _brute_next(rows, direction))
    keyless = [(None, t, e) for _, t, e in rows]
    got = with_neighbor(df.select("t", "e"), [], ["t", "e"], {"nt": "t", "ne": "e"}, direction,
                        bucket_width=width)
    assert_same_rows(got.select(F.lit(None), "t", "e", "nt", "ne").collect(), _brute_next(keyless, direction))


def test_running_total_matches_prefix_sums(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 100), rnd.choice([1, -1, 0, 2]), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "time long, delta int, q int")
    got = running_total(df, "delta", ["time", "q"], "s", bucket_width=9)
    expected = [(t, d, q, sum(d2 for t2, d2, q2 in rows if (t2, q2) <= (t, q))) for t, d, q in rows]
    assert_same_rows(got.select("time", "delta", "q", "s").collect(), expected)


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.1")


def test_results_do_not_depend_on_partitioning(spark, sample):
    ev = load_table(spark, sample, "task_events")
    one, many = ev.coalesce(1), ev.repartition(13, "time")
    for fn in (scheduling.task_event_gaps, scheduling.task_scheduling_delay, scheduling.arrival_gaps,
               scheduling.eviction_rate_by_class):
        assert_same_rows(fn(one).collect(), fn(many).collect())


def test_laws(spark, sample):
    me = load_table(spark, sample, "machine_events")
    cap = machines.capacity_lost(me).collect()[0]
    assert 0 <= cap.lost_capacity <= cap.available_capacity
    je, te = load_table(spark, sample, "job_events"), load_table(spark, sample, "task_events")
    assert scheduling.jobs_per_class(je).agg(F.sum("job_count")).collect()[0][0] == je.count()
    assert scheduling.tasks_per_class(te).agg(F.sum("task_count")).collect()[0][0] == te.count()
    m19 = load_table(spark, sample, "machine_events_2019")
    n_gaps = failures.time_between_failures(m19).count()
    hist = failures.failure_gap_histogram(m19)
    assert hist.count() == 50 and hist.agg(F.sum("frequency")).collect()[0][0] == n_gaps
    rates = scheduling.eviction_rate_by_class(te).collect()
    assert all(0.0 <= r.eviction_rate <= 1.0 for r in rates)
    corr = resources.request_usage_correlation(te, load_table(spark, sample, "task_usage")).collect()[0]
    assert -1.0 <= corr.cpu_corr <= 1.0 and -1.0 <= corr.memory_corr <= 1.0
    gaps = scheduling.task_event_gaps(te)
    assert gaps.filter(F.col("gap") < 0).count() == 0
    msi = machines.machine_state_intervals(me)
    per_machine = msi.groupBy("machine_id").agg(
        F.sum("duration").alias("d"), (F.max("time") - F.min("time")).alias("span"))
    assert per_machine.filter(F.col("d") != F.col("span")).count() == 0
    dedup = scheduling.deduplicate_task_events(te)
    assert scheduling.deduplicate_task_events(dedup).count() == dedup.count()


def test_empty_inputs_do_not_raise(spark):
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    cap = machines.capacity_lost(empty["machine_events"]).collect()
    assert cap == [(0.0, 0.0, None)]
    corr = scheduling.event_class_correlation(empty["task_events"]).collect()
    assert corr[0].correlation == 0.0
    share = scheduling.single_machine_share(empty["task_events"]).collect()[0]
    assert share.total_jobs == 0 and share.pct_single_machine is None
    for df in (machines.downtime_intervals(empty["machine_events"]),
               scheduling.arrival_gaps(empty["task_events"]),
               resources.request_usage_regression(empty["task_events"], empty["task_usage"]),
               collections.cpu_by_outcome(empty["instance_events"], empty["instance_usage"]),
               failures.failure_gap_histogram(empty["machine_events_2019"]),
               collections.collection_ancestry_depth(empty["collection_events"])):
        df.collect()


def _merge_in_turn(add, pieces):
    known = None
    for piece in pieces:
        known = add(known, piece)
    return known


def test_machine_state_of_a_log_in_pieces(spark):
    columns = ["time", "machine_id", "event_type", "cpus", "memory"]
    rows = [(0, 1, 0, 0.5, 0.25), (10, 1, 1, None, None), (0, 2, 0, 0.25, None), (5, 2, 2, 0.5, 0.5),
            (5, 2, 2, 0.5, 0.5), (10, 1, 0, None, 0.125), (20, 3, 1, None, None)]
    expected = [(1, "down", 10, 0.5, 0.125, 3), (2, "up", 5, 0.5, 0.5, 3), (3, "down", 20, None, None, 1)]
    first, second, third = (table(spark, "machine_events", columns, part) for part in (rows[:1], rows[1:5], rows[5:]))
    for pieces in ([first, second, third], [third, second, first], [second, first, second, third, first]):
        merged = machines.machine_current_state(_merge_in_turn(machines.add_machine_events, pieces))
        assert_same_rows(merged.collect(), expected)
    assert_same_rows(machines.machine_current_state(table(spark, "machine_events", columns, rows)).collect(), expected)


def test_attributes_of_a_log_in_pieces(spark):
    columns = ["time", "machine_id", "attribute_name", "attribute_value", "attribute_deleted"]
    rows = [(0, 1, "a", "x", False), (0, 1, "b", "y", False), (5, 1, "a", None, True), (5, 1, "a", "v", False),
            (3, 2, "a", "z", False), (3, 2, "a", "w", None), (4, 3, "c", None, False)]
    expected = [(1, "b", "y", 0), (2, "a", "z", 3), (3, "c", None, 4)]
    first, second, third = (table(spark, "machine_attributes", columns, part) for part in (rows[:2], rows[2:3], rows[3:]))
    for pieces in ([first, second, third], [third, second, first], [second, first, second, third, first]):
        merged = machines.machine_attribute_current(_merge_in_turn(machines.add_attribute_changes, pieces))
        assert_same_rows(merged.collect(), expected)
    assert_same_rows(machines.machine_attribute_current(table(spark, "machine_attributes", columns, rows)).collect(), expected)


def test_large_group_of_copies(spark):
    hot = spark.range(250_001).select(F.lit(1).cast("long").alias("k"), F.lit(5).cast("long").alias("t"),
                                      F.lit(0).alias("e"))
    rest = spark.createDataFrame([(1, 3, 0), (1, 9, 1), (2, 5, 0)], "k long, t long, e int")
    df = hot.unionByName(rest)
    got = with_neighbor(df, ["k"], ["t", "e"], {"nt": "t"}, "next", bucket_width=4)
    counts = {(r.k, r.t, r.nt): r.n for r in got.groupBy("k", "t", "nt").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {(1, 3, 5): 1, (1, 5, 5): 250_000, (1, 5, 9): 1, (1, 9, None): 1, (2, 5, None): 1}
    dropped = with_neighbor(df, ["k"], ["t", "e"], {"nt": "t"}, "next", bucket_width=4, copies="drop")
    assert dropped.count() == 4
