"""The eviction model learns a planted signal; the batch report survives a failing analysis."""

from __future__ import annotations

import os
import random

from tests.tables import table
from tracelens import jobs
from tracelens.plans import risk


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_eviction_model_learns_priority_signal(spark):
    # made-up runs: low priorities are evicted far more often than high ones
    rnd = random.Random(3)
    rows, truth = [], {}
    for job in range(1, 61):
        for task in range(10):
            prio = rnd.randint(0, 11)
            evicted = rnd.random() < (0.8 if prio < 4 else 0.05)
            cpu = rnd.choice([0.0625, 0.125, 0.25])
            rows.append((1000 + job, job, task, 1, 1, prio, cpu, 0.125))
            rows.append((2000 + job, job, task, 2 if evicted else 4, 1, prio, cpu, 0.125))
            truth[(job, task)] = int(evicted)
    cols = ["time", "job_id", "task_index", "event_type", "scheduling_class", "priority", "cpu_request",
            "memory_request"]
    events = table(spark, "task_events", cols, rows)
    train = events.filter("job_id % 10 < 7")
    held_out = events.filter("job_id % 10 >= 7")
    model = risk.fit_eviction_model(train)
    scored = risk.score(model, risk.latest_task_profile(held_out)).collect()
    assert all(0.0 <= r.eviction_risk <= 1.0 for r in scored)
    assert _auc([(r.eviction_risk, truth[(r.job_id, r.task_index)]) for r in scored]) > 0.85
    runs = risk.task_runs(events)
    assert runs.count() == 600 and runs.filter("evicted IS NULL").count() == 0


def test_eviction_model_job_scores_every_task(spark, data_root):
    sample = os.path.join(data_root, "sf0.01")
    scores = jobs.eviction_risk_model(spark, sample)
    n_tasks = spark.read.parquet(os.path.join(sample, "task_events.parquet")).select(
        "job_id", "task_index").distinct().count()
    assert scores.count() == n_tasks


def test_batch_report_continues_past_failures(spark, data_root, tmp_path):
    sample = os.path.join(data_root, "sf0.001")

    def broken(s, d):
        raise ValueError("made-up failure for the test")

    analyses = {"capacity_lost": jobs.capacity_lost, "broken": broken, "tasks_per_class": jobs.tasks_per_class}
    report = {r.analysis: r for r in jobs.trace_batch_report(spark, sample, str(tmp_path / "r"), analyses).collect()}
    assert report["capacity_lost"].status == "ok" and report["capacity_lost"].row_count == 1
    assert report["broken"].status == "failed" and "made-up failure" in report["broken"].error
    assert report["tasks_per_class"].status == "ok"
    written = report["tasks_per_class"].output_path
    assert written.startswith(str(tmp_path / "r" / "run-")) or "/r/run-" in written
    assert spark.read.option("header", "true").csv(written).count() == report["tasks_per_class"].row_count
