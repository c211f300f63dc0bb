"""Streams give the batch result whatever the batch sizes, and resume after a restart."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import table
from tracelens import jobs
from tracelens.plans import failures, scheduling
from tracelens.sources import load_table
from tracelens.streaming import alerts
from tracelens.streaming import queries as sq
from tracelens.streaming.runner import read_complete, read_event_stream, run_append, run_complete


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per slice of a hash of all columns."""
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        (sliced.filter(F.col("__slice") == i).drop("__slice").coalesce(1)
         .write.mode("append").parquet(folder))


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_streams_equal_batch_in_small_batches(spark, tmp_path, sample):
    events = load_table(spark, sample, "task_events")
    src = str(tmp_path / "task_events.parquet")
    _split(events, src, 5)
    stream = read_event_stream(spark, src, "task_events", max_files_per_trigger=1)

    sink, ckpt = str(tmp_path / "per_class"), str(tmp_path / "ck1")
    per_class = sq.tasks_per_class_stream(stream)
    run_complete(per_class, sink, ckpt).awaitTermination()
    assert_same_rows(read_complete(spark, sink, per_class.schema).collect(),
                     scheduling.tasks_per_class(events).collect())

    sink2, ckpt2 = str(tmp_path / "windows"), str(tmp_path / "ck2")
    windows = sq.windowed_eviction_rate_stream(stream)
    run_complete(windows, sink2, ckpt2).awaitTermination()
    expected = (events.filter(F.col("time") != sq.AFTER_TRACE)
                .groupBy((F.col("time") - F.col("time") % 3_600_000_000).alias("window_start"), "scheduling_class")
                .agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("event_type") == 2).alias("e"))
                .select("window_start", "scheduling_class", "t", "e", (F.col("e") / F.col("t")).alias("r")))
    assert_same_rows(read_complete(spark, sink2, windows.schema).collect(), expected.collect())

    sink3, ckpt3 = str(tmp_path / "ingest"), str(tmp_path / "ck3")
    stamped = sq.stamped_task_events(stream)
    run_append(stamped, sink3, ckpt3).awaitTermination()
    got = spark.read.schema(stamped.schema).parquet(sink3)
    want = sq.stamped_task_events(events)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_restart_resumes_without_double_counting(spark, tmp_path, sample):
    events = load_table(spark, sample, "task_events")
    halves = events.randomSplit([0.5, 0.5], seed=7)
    trace = str(tmp_path / "trace")
    src = os.path.join(trace, "task_events.parquet")
    halves[0].write.parquet(src)
    out = str(tmp_path / "out")
    first = jobs.streaming_tasks_per_class(spark, trace, output_dir=out)
    assert_same_rows(first.collect(), scheduling.tasks_per_class(halves[0]).collect())
    halves[1].write.mode("append").parquet(src)
    second = jobs.streaming_tasks_per_class(spark, trace, output_dir=out)
    assert_same_rows(second.collect(), scheduling.tasks_per_class(events).collect())
    ingest_out = str(tmp_path / "ingest")
    jobs.task_event_stream_ingest(spark, trace, output_dir=ingest_out)
    again = jobs.task_event_stream_ingest(spark, trace, output_dir=ingest_out)
    assert again.count() == sq.stamped_task_events(events).count()


def test_failure_trend_stream_estimates_within_tolerance(spark, sample):
    me = load_table(spark, sample, "machine_events_2019")
    got = {r.bucket_start: r for r in jobs.streaming_failure_trend(spark, sample).collect()}
    exact = {r.bucket_start: r for r in failures.failure_trend(me).collect()}
    assert set(got) == set(exact)
    for k, r in exact.items():
        assert got[k].failure_count == r.failure_count
        assert abs(got[k].machines_estimate - r.machines_affected) <= 0.05 * r.machines_affected


def test_late_events_are_dropped_after_the_window_closes(spark, tmp_path):
    hour = 3_600_000_000
    cols = ["time", "job_id", "task_index", "event_type", "scheduling_class", "priority"]
    src = str(tmp_path / "late")
    # batch 1: events in hours 0 and 1; batch 2: jumps to hour 5 (closing hours 0-2 with a
    # 2-hour allowance); batch 3: a late event for hour 0, which must be dropped
    table(spark, "task_events", cols, [(10, 1, 0, 2, 1, 0), (hour + 10, 1, 1, 1, 1, 0)]).write.parquet(src + "/1")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ck")
    stream = read_event_stream(spark, src + "/*", "task_events")
    rates = sq.late_event_eviction_rate_stream(stream)
    run_append(rates, sink, ckpt).awaitTermination()
    table(spark, "task_events", cols, [(5 * hour + 10, 2, 0, 1, 1, 0)]).write.parquet(src + "/2")
    run_append(rates, sink, ckpt).awaitTermination()
    table(spark, "task_events", cols, [(20, 3, 0, 2, 1, 0)]).write.parquet(src + "/3")
    run_append(rates, sink, ckpt).awaitTermination()
    run_append(rates, sink, ckpt).awaitTermination()
    out = {(r.window_start, r.scheduling_class): r for r in spark.read.schema(rates.schema).parquet(sink).collect()}
    assert out[(0, 1)].total_count == 1 and out[(0, 1)].evicted_count == 1
    assert out[(hour, 1)].total_count == 1
    assert (5 * hour, 1) not in out  # still open


def test_csv_stream_reads_like_the_batch_reader(spark, tmp_path):
    import gzip

    from tracelens.sources import read_table

    # made-up task event lines in the older trace's CSV export form
    folder = tmp_path / "task_events"
    folder.mkdir()
    with gzip.open(folder / "part-00000-of-00001.csv.gz", "wt") as f:
        f.write("600000000,,3000000001,7,,1,user,2,9,0.25,0.125,,1\n600000001,1,12,3,5,2,u,0,1,,,,0\n")
    stream = read_event_stream(spark, str(folder), "task_events", format="csv")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ck")
    run_append(stream, sink, ckpt).awaitTermination()
    got = spark.read.schema(stream.schema).parquet(sink)
    want = read_table(spark, str(folder), "task_events", "csv")
    assert got.schema == want.schema
    assert_same_rows(got.collect(), want.collect())


def _plain_alerts(rows, hour=3_600_000_000):
    """Stuck submissions by definition, over (time, job_id, task_index, event_type)."""
    rows = {r for r in rows if r[0] not in (0, sq.AFTER_TRACE)}
    latest = max(r[0] for r in rows)
    return {(j, i, t, t + hour) for t, j, i, kind in rows if kind == 0 and t + hour <= latest and not any(
        (j, i) == (q, n) and k != 0 and t <= u < t + hour for u, q, n, k in rows)}


def test_stuck_tasks_whatever_the_order_of_arrival_and_after_restarts(spark, tmp_path):
    pick, hour = random.Random(5), 3_600_000_000
    rows = [(pick.randrange(1, 40) * hour // 4 + pick.choice([0, 0, 1, -1]), pick.randrange(12), pick.randrange(2),
             pick.choice([0, 0, 1, 4, 8])) for _ in range(150)]
    rows += rows[:20] + [(0, 1, 0, 0), (sq.AFTER_TRACE, 1, 0, 0), (50, 99, 0, 0), (50 + hour, 98, 0, 0)]
    pick.shuffle(rows)
    cols = ["time", "job_id", "task_index", "event_type", "priority"]
    trace, out = str(tmp_path / "trace"), str(tmp_path / "out")
    for part in range(4):
        arrived = rows[:(part + 1) * len(rows) // 4]
        (table(spark, "task_events", cols, [(*r, 0) for r in rows[part * len(rows) // 4:(part + 1) * len(rows) // 4]])
         .repartition(2).write.mode("append").parquet(f"{trace}/task_events.parquet"))
        # every call is a restart from the checkpoint; late events withdraw alerts raised before
        got = [tuple(r) for r in jobs.stuck_task_alerts(spark, trace, output_dir=out).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain_alerts(arrived)
    assert jobs.stuck_task_alerts(spark, trace, output_dir=out).count() == len(got)
    log = spark.read.parquet(f"{out}/table")
    assert log.count() == log.distinct().count() > len(got)  # some were withdrawn, none was repeated


def test_other_events_within_the_wait_of_many_tasks_at_once():
    submissions = pd.DataFrame({"job_id": [1, 1, 2, 3], "task_index": 0, "time": [5, 18, 5, 9]})
    reactions = pd.DataFrame({"job_id": [1, 2, 3], "task_index": 0, "period": [0, 1, 1], "first": [7, 15, 18], "last": [8, 15, 19]})
    assert alerts.followed(submissions, reactions, 10).tolist() == [True, False, False, True]
