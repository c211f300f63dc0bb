"""Runnable jobs: each reads the trace tables below ``trace_dir`` and returns a DataFrame.

Every job takes ``(spark, trace_dir)``; tables are read from their
conventional locations (``<trace_dir>/<table>.parquet`` by default) with the
declared schemas.  Jobs whose purpose includes storing a result (a CSV
report, a typed table, a merged inventory) write it as a new version folder
below ``output_dir`` (see :func:`tracelens.sources.sinks.new_version`): a
rerun supersedes the earlier result, which stays in place until its owner
removes it; nothing is deleted or appended to.  Without ``output_dir`` each
run gets a fresh folder under the session's output root (see
:mod:`tracelens.session`).  The returned DataFrame is read back from what was
written.  Stream jobs keep their sink and checkpoint directly below
``output_dir``, so a restart resumes the same stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.plans import answers, collections, constraints, failures, machines, resources, scheduling, sizing, utilization
from tracelens.operators.stats import histogram
from tracelens.session import checkpoint_root, fresh_dir
from tracelens.sources import ingest
from tracelens.sources.readers import load_table, read_ingested, read_newer_export, table_path
from tracelens.sources.schemas import TRACE_2011
from tracelens.sources.sinks import (
    export_preview, flatten_nested, latest_version, new_version, read_csv, write_csv, write_table)
from tracelens.streaming import alerts
from tracelens.streaming import queries as streams
from tracelens.streaming.runner import read_complete, read_event_stream, run_append, run_complete


def _t(spark: SparkSession, trace_dir: str, table: str, format: str = "parquet") -> DataFrame:
    return load_table(spark, trace_dir, table, format)


def _version_dir(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return new_version(output_dir) if output_dir else fresh_dir(spark, name)


def _csv_result(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    path = _version_dir(spark, name, output_dir)
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def _table_result(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    path = _version_dir(spark, name, output_dir)
    write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- machines (older trace)

def machine_capacity_distribution(spark, trace_dir, output_dir=None):
    """Machines per CPU capacity, written as a CSV report."""
    df = machines.machine_capacity_distribution(_t(spark, trace_dir, "machine_events"))
    return _csv_result(spark, df, "machine_capacity_distribution", output_dir)


def capacity_event_distribution(spark, trace_dir):
    """Machine event rows per CPU capacity (every row counted, not machines)."""
    return machines.machine_capacity_distribution(_t(spark, trace_dir, "machine_events"), distinct=False)


def downtime_intervals(spark, trace_dir):
    """Maintenance outages (removal directly followed by a return) with length and CPU-time lost."""
    return machines.downtime_intervals(_t(spark, trace_dir, "machine_events"))


def downtime_intervals_raw(spark, trace_dir):
    """Outages computed with capacity-less machine events kept in the sequence."""
    return machines.downtime_intervals(_t(spark, trace_dir, "machine_events"), drop_incomplete=False)


def capacity_lost(spark, trace_dir):
    """Share of observed machine CPU-time lost to maintenance outages."""
    return machines.capacity_lost(_t(spark, trace_dir, "machine_events"))


def capacity_lost_raw(spark, trace_dir):
    """Share of CPU-time lost to outages, with capacity-less events kept in the sequence."""
    return machines.capacity_lost(_t(spark, trace_dir, "machine_events"), drop_incomplete=False)


def machine_state_intervals(spark, trace_dir):
    """Every machine event with the machine's next event and the time until it."""
    return machines.machine_state_intervals(_t(spark, trace_dir, "machine_events"))


def _merged_table(spark, name, table_dir, add, piece, current):
    """Add ``piece`` to the log stored in ``table_dir`` and store the table that follows from it.

    Both are kept as versions, below ``log`` and ``current``.
    """
    root = table_dir or fresh_dir(spark, name)
    latest = latest_version(spark, f"{root}/log")
    log = _table_result(spark, add(spark.read.parquet(latest) if latest else None, piece), name, f"{root}/log")
    return _table_result(spark, current(log), name, f"{root}/current")


def machine_current_state(spark, trace_dir, table_dir=None):
    """Merge machine events into a machine table keyed by machine_id.

    ``table_dir`` keeps the table between runs: new machines are inserted and
    changed ones updated.  A log may arrive in pieces, in any order and more
    than once.  Without ``table_dir`` a new table is created.
    """
    return _merged_table(spark, "machine_current_state", table_dir, machines.add_machine_events,
                         _t(spark, trace_dir, "machine_events"), machines.machine_current_state)


def machine_attribute_current(spark, trace_dir, table_dir=None):
    """Merge attribute changes into a table of current values (kept as above), dropping deleted ones."""
    return _merged_table(spark, "machine_attribute_current", table_dir, machines.add_attribute_changes,
                         _t(spark, trace_dir, "machine_attributes"), machines.machine_attribute_current)


def machine_uptime_share(spark, trace_dir):
    """Share of each machine's observed time spent in service."""
    return machines.machine_uptime_share(_t(spark, trace_dir, "machine_events"))


def task_lifecycle(spark, trace_dir):
    """Per task: events of each kind, machines used, first and last time, final event."""
    return scheduling.task_lifecycle(_t(spark, trace_dir, "task_events"))


def task_resubmission_summary(spark, trace_dir):
    """Per class and priority: tasks evicted, resubmitted and finished."""
    return scheduling.task_resubmission_summary(_t(spark, trace_dir, "task_events"))


def job_outcomes(spark, trace_dir):
    """Per job: first submission, last event, final outcome and observed duration."""
    return scheduling.job_outcomes(_t(spark, trace_dir, "job_events"))


def machine_attribute_coverage(spark, trace_dir):
    """Per attribute name: machines currently carrying it, distinct and missing values."""
    return machines.machine_attribute_coverage(_t(spark, trace_dir, "machine_attributes"))


def constraint_attribute_usage(spark, trace_dir):
    """How often each machine attribute appears in placement constraints, per operator."""
    return constraints.constraint_attribute_usage(_t(spark, trace_dir, "task_constraints"))


def constraint_eligible_machines(spark, trace_dir):
    """Machines in service and satisfying all placement constraints of each task submission.

    Intermediate tables read by several branches are checkpointed to the
    shared checkpoint folder, so each is computed once.
    """
    checkpoint_root(spark)
    return constraints.constraint_eligible_machines(_t(spark, trace_dir, "task_constraints"),
                                                    _t(spark, trace_dir, "machine_attributes"),
                                                    _t(spark, trace_dir, "machine_events"),
                                                    materialize=lambda df: df.checkpoint(eager=True))


# ---------------------------------------------------------------- workload (older trace)

def jobs_per_class(spark, trace_dir):
    """Job event rows per scheduling class."""
    return scheduling.jobs_per_class(_t(spark, trace_dir, "job_events"))


def distinct_jobs_per_class(spark, trace_dir):
    """Distinct jobs per scheduling class."""
    return scheduling.distinct_jobs_per_class(_t(spark, trace_dir, "job_events"))


def tasks_per_class(spark, trace_dir):
    """Task event rows per scheduling class."""
    return scheduling.tasks_per_class(_t(spark, trace_dir, "task_events"))


def distinct_tasks_per_class(spark, trace_dir):
    """Distinct (job, task index) pairs per scheduling class."""
    return scheduling.distinct_tasks_per_class(_t(spark, trace_dir, "task_events"))


def approx_distinct_tasks_per_class(spark, trace_dir):
    """Sketch estimate of distinct tasks per scheduling class, for very large logs."""
    return scheduling.approx_distinct_tasks_per_class(_t(spark, trace_dir, "task_events"))


def workload_per_class(spark, trace_dir, output_dir=None):
    """Job and task event counts per class present in both logs, as a CSV report."""
    df = scheduling.workload_per_class(_t(spark, trace_dir, "job_events"),
                                       _t(spark, trace_dir, "task_events"))
    return _csv_result(spark, df, "workload_per_class", output_dir)


def workload_per_class_full(spark, trace_dir):
    """Job and task event counts per class present in either log, zeros filled in."""
    return scheduling.workload_per_class(_t(spark, trace_dir, "job_events"),
                                         _t(spark, trace_dir, "task_events"), how="full")


def eviction_rate_by_class(spark, trace_dir):
    """Fraction of task events that are evictions, per scheduling class."""
    return scheduling.eviction_rate_by_class(_t(spark, trace_dir, "task_events"))


def eviction_rate_report(spark, trace_dir):
    """Eviction rate per scheduling class as a percentage label for reports."""
    return scheduling.eviction_rate_report(_t(spark, trace_dir, "task_events"))


def event_class_correlation(spark, trace_dir):
    """Pearson correlation between the raw task event code and the scheduling class."""
    return scheduling.event_class_correlation(_t(spark, trace_dir, "task_events"))


def failure_rate_by_priority(spark, trace_dir):
    """Percentage of task events that are evictions, failures or kills, per priority."""
    return scheduling.failure_rate_by_priority(_t(spark, trace_dir, "task_events"))


def failure_rate_by_priority_filled(spark, trace_dir):
    """Failure percentage per priority, with 0 where a priority has no failures."""
    return scheduling.failure_rate_by_priority(_t(spark, trace_dir, "task_events"), fill_zero=True)


def machines_per_job(spark, trace_dir):
    """Distinct machines per job among scheduling-class-1 task events."""
    return scheduling.machines_per_job(_t(spark, trace_dir, "task_events"))


def machines_per_scheduled_job(spark, trace_dir):
    """Distinct machines per job among schedule events."""
    return scheduling.machines_per_job(_t(spark, trace_dir, "task_events"), population="scheduled")


def approx_machines_per_job(spark, trace_dir):
    """Sketch estimate of distinct machines per class-1 job, for very large logs."""
    return scheduling.approx_machines_per_job(_t(spark, trace_dir, "task_events"))


def single_machine_share(spark, trace_dir):
    """Share of class-1 jobs whose task events name exactly one machine."""
    return scheduling.single_machine_share(_t(spark, trace_dir, "task_events"))


def single_machine_share_scheduled(spark, trace_dir):
    """Share of jobs whose schedule events name exactly one machine."""
    return scheduling.single_machine_share(_t(spark, trace_dir, "task_events"), population="scheduled")


def job_spread_sample(spark, trace_dir):
    """The 100 class-1 jobs with the smallest ids and their machine counts."""
    return scheduling.job_spread_sample(_t(spark, trace_dir, "task_events"))


def cpu_request_distribution(spark, trace_dir):
    """Task events per exact CPU request, over events carrying both requests."""
    return scheduling.cpu_request_distribution(_t(spark, trace_dir, "task_events"))


def memory_request_distribution(spark, trace_dir):
    """Task events per exact memory request, over events carrying both requests."""
    return scheduling.memory_request_distribution(_t(spark, trace_dir, "task_events"))


def task_scheduling_delay(spark, trace_dir):
    """Wait between each task submission and an immediately following scheduling."""
    return scheduling.task_scheduling_delay(_t(spark, trace_dir, "task_events"))


def task_event_gaps(spark, trace_dir):
    """Every task event with the time since the task's previous event."""
    return scheduling.task_event_gaps(_t(spark, trace_dir, "task_events"))


def arrival_gaps(spark, trace_dir):
    """Task events per distinct timestamp and the pause since the previous one (replay timing)."""
    return scheduling.arrival_gaps(_t(spark, trace_dir, "task_events"))


def deduplicate_task_events(spark, trace_dir, output_dir=None):
    """Store the task event log without exact repeated rows, as a typed table."""
    df = scheduling.deduplicate_task_events(_t(spark, trace_dir, "task_events"))
    return _table_result(spark, df, "deduplicate_task_events", output_dir)


# ---------------------------------------------------------------- resources (older trace)

def task_requests(spark, trace_dir):
    """Distinct CPU and memory requests of every task."""
    return resources.task_requests(_t(spark, trace_dir, "task_events"))


def task_mean_usage(spark, trace_dir):
    """Mean measured CPU rate and canonical memory of every task."""
    return resources.task_mean_usage(_t(spark, trace_dir, "task_usage"))


def _events_usage(spark, trace_dir):
    return _t(spark, trace_dir, "task_events"), _t(spark, trace_dir, "task_usage")


def request_vs_usage(spark, trace_dir):
    """Each distinct request of a task beside its mean usage."""
    return resources.request_vs_usage(*_events_usage(spark, trace_dir))


def request_usage_correlation(spark, trace_dir):
    """Pearson correlation of requested and used CPU and memory."""
    return resources.request_usage_correlation(*_events_usage(spark, trace_dir))


def request_usage_density_cpu(spark, trace_dir):
    """Grid counts of requested against used CPU (a bounded scatter plot)."""
    return resources.request_usage_density(*_events_usage(spark, trace_dir), resource="cpu")


def request_usage_density_memory(spark, trace_dir):
    """Grid counts of requested against used memory (a bounded scatter plot)."""
    return resources.request_usage_density(*_events_usage(spark, trace_dir), resource="memory")


def request_usage_regression(spark, trace_dir):
    """Least-squares lines predicting used from requested CPU and memory."""
    return resources.request_usage_regression(*_events_usage(spark, trace_dir))


def task_peak_usage(spark, trace_dir):
    """Peak memory and CPU per task and machine, over records carrying both peaks."""
    return resources.task_peak_usage(_t(spark, trace_dir, "task_usage"))


def task_peak_usage_partial(spark, trace_dir):
    """Peak memory and CPU per task and machine, over all records."""
    return resources.task_peak_usage(_t(spark, trace_dir, "task_usage"), drop_incomplete=False)


def peaks_at_eviction(spark, trace_dir):
    """For every eviction, the task's peak memory and CPU on that machine."""
    return resources.peaks_at_eviction(*_events_usage(spark, trace_dir))


def eviction_peak_density(spark, trace_dir):
    """Grid counts of peak CPU against peak memory at eviction."""
    return resources.eviction_peak_density(*_events_usage(spark, trace_dir))


def eviction_share_by_peak(spark, trace_dir):
    """Whether tasks with high peaks are evicted more often: eviction share per band of peak usage."""
    return resources.eviction_share_by_peak(_t(spark, trace_dir, "task_events"), _t(spark, trace_dir, "task_usage"))


def top_cpu_tasks(spark, trace_dir):
    """The ten tasks with the highest mean CPU usage."""
    return resources.top_cpu_tasks(_t(spark, trace_dir, "task_usage"))


def task_usage_by_outcome(spark, trace_dir):
    """Mean CPU and memory use of tasks by how their runs ended."""
    return resources.task_usage_by_outcome(*_events_usage(spark, trace_dir))


# ---------------------------------------------------------------- collections (newer trace)

def collection_utilization(spark, trace_dir, output_dir=None):
    """Mean and peak CPU and memory per collection, written as a CSV report."""
    df = collections.collection_utilization(_t(spark, trace_dir, "instance_usage"))
    return _csv_result(spark, df, "collection_utilization", output_dir)


def collection_peak_utilization(spark, trace_dir):
    """Collection averages with peaks from the recorded maximum usage."""
    return collections.collection_utilization(_t(spark, trace_dir, "instance_usage"),
                                              peak_from="maximum_usage")


def collection_utilization_density(spark, trace_dir):
    """Grid counts of collections by average CPU and memory."""
    return collections.collection_utilization_density(_t(spark, trace_dir, "instance_usage"))


def cpu_by_outcome(spark, trace_dir, output_dir=None):
    """Mean CPU of finished and failed instances per collection, written as CSV."""
    df = collections.cpu_by_outcome(_t(spark, trace_dir, "instance_events"),
                                    _t(spark, trace_dir, "instance_usage"))
    return _csv_result(spark, df, "cpu_by_outcome", output_dir)


def cpu_by_outcome_deduped(spark, trace_dir):
    """Mean CPU per collection and outcome, each instance's outcome counted once."""
    return collections.cpu_by_outcome(_t(spark, trace_dir, "instance_events"),
                                      _t(spark, trace_dir, "instance_usage"), dedupe_events=True)


def instance_outcome_counts(spark, trace_dir):
    """Instance event rows per normalised code, and how many were written as labels."""
    return collections.instance_outcome_counts(_t(spark, trace_dir, "instance_events"))


def instance_request_vs_usage(spark, trace_dir):
    """Requested against mean used CPU and memory per instance (newer trace)."""
    return collections.instance_request_vs_usage(_t(spark, trace_dir, "instance_events"),
                                                 _t(spark, trace_dir, "instance_usage"))


def export_collection_preview(spark, trace_dir, output_dir=None, n=10):
    """Save ten rows of the collection events as CSV (nested columns as JSON text)."""
    path = _version_dir(spark, "export_collection_preview", output_dir)
    return export_preview(_t(spark, trace_dir, "collection_events"), path, n)


def collection_ancestry_depth(spark, trace_dir):
    """Root ancestor and depth of every collection along parent links."""
    return collections.collection_ancestry_depth(_t(spark, trace_dir, "collection_events"))


def collection_dependency_depth(spark, trace_dir):
    """Longest chain of start-after dependencies behind every collection."""
    return collections.collection_dependency_depth(_t(spark, trace_dir, "collection_events"))


# ---------------------------------------------------------------- machine failures (newer trace)

def time_between_failures(spark, trace_dir):
    """Seconds from each machine failure back to the machine's previous failure."""
    return failures.time_between_failures(_t(spark, trace_dir, "machine_events_2019"))


def failure_gap_histogram(spark, trace_dir):
    """Equal-width 50-bin histogram of the times between machine failures.

    The histogram reads the gaps twice (for its bounds, then for its bins), so
    the gaps are computed once and kept as a checkpoint in the shared
    checkpoint folder; both passes read that instead of redoing the sequence.
    """
    gaps = failures.time_between_failures(_t(spark, trace_dir, "machine_events_2019"))
    checkpoint_root(spark)
    return histogram(gaps.checkpoint(eager=True), "time_to_failure", failures.HISTOGRAM_BINS)


def failure_gap_quantiles(spark, trace_dir):
    """Approximate median, 90th and 99th percentile of the times between failures."""
    return failures.failure_gap_quantiles(_t(spark, trace_dir, "machine_events_2019"))


def top_failing_machines(spark, trace_dir, output_dir=None):
    """The 20 machines with most failures, written as a CSV ranking."""
    df = failures.top_failing_machines(_t(spark, trace_dir, "machine_events_2019"))
    return _csv_result(spark, df, "top_failing_machines", output_dir)


def failure_trend(spark, trace_dir):
    """Failures and distinct failing machines per day."""
    return failures.failure_trend(_t(spark, trace_dir, "machine_events_2019"))


def machine_failure_rate(spark, trace_dir):
    """Failures as a fraction of each machine's events."""
    return failures.machine_failure_rate(_t(spark, trace_dir, "machine_events_2019"))


def machine_repair_times(spark, trace_dir):
    """How long each failed machine stayed out before it was added back."""
    return failures.machine_repair_times(_t(spark, trace_dir, "machine_events_2019"))


def machine_capacity_2019(spark, trace_dir):
    """Distinct machines per recorded (CPU, memory) capacity in the newer trace."""
    return failures.machine_capacity_2019(_t(spark, trace_dir, "machine_events_2019"))


# ---------------------------------------------------------------- ingestion and checks

def ingest_trace_2011(spark, trace_dir, output_dir=None, format="parquet"):
    """Typed tables and quarantines for the six older-trace tables; returns the counts."""
    out = _version_dir(spark, "ingest_trace_2011", output_dir)
    return ingest.ingest_trace_2011(spark, trace_dir, out, format)


def ingest_trace_2019(spark, trace_dir, output_dir=None, format="parquet"):
    """Typed tables and quarantines for the four newer-trace tables; returns the counts."""
    out = _version_dir(spark, "ingest_trace_2019", output_dir)
    return ingest.ingest_trace_2019(spark, trace_dir, out, format)


def answers_from_raw_export(spark, export_dir, output_dir=None, format="csv"):
    """The nine questions about the older trace, straight from its export of headerless CSV files.

    The tables are stored first, unusable rows apart, and a rerun supersedes them.
    """
    out = _version_dir(spark, "answers_from_raw_export", output_dir)
    tables = ("machine_events", "job_events", "task_events", "task_usage")
    ingest.ingest_trace_2011(spark, export_dir, out, format, tables=tables)
    return answers.older_trace_answers(*[read_ingested(spark, f"{out}/{t}", t) for t in tables])


def answers_from_newer_export(spark, export_dir, output_dir=None):
    """Usage, outcomes and machine failures of the newer trace, straight from its flat folder of files."""
    out = _version_dir(spark, "answers_from_newer_export", output_dir)
    tables = read_newer_export(spark, export_dir)
    ingest.store_tables(tables, out)
    return answers.newer_trace_answers(*[read_ingested(spark, f"{out}/{t}", t) for t in tables])


def mandatory_field_nulls(spark, trace_dir):
    """Missing values in every mandatory column of the older trace."""
    return ingest.mandatory_field_nulls({t: _t(spark, trace_dir, t) for t in TRACE_2011})


# ---------------------------------------------------------------- streams

def _stream_dirs(spark, name, output_dir):
    base = output_dir or fresh_dir(spark, name)
    return f"{base}/table", f"{base}/_checkpoint"


def task_event_stream_ingest(spark, trace_dir, output_dir=None, available_now=True):
    """Append arriving task events, stamped with event time, to a restartable table."""
    sink, ckpt = _stream_dirs(spark, "task_event_stream_ingest", output_dir)
    src = read_event_stream(spark, table_path(trace_dir, "task_events"), "task_events")
    stamped = streams.stamped_task_events(src)
    q = run_append(stamped, sink, ckpt, available_now)
    if available_now:
        q.awaitTermination()
    return spark.read.schema(stamped.schema).parquet(sink)


def _complete_stream(spark, trace_dir, table, build, name, output_dir, available_now):
    sink, ckpt = _stream_dirs(spark, name, output_dir)
    src = read_event_stream(spark, table_path(trace_dir, table), table)
    result = build(src)
    q = run_complete(result, sink, ckpt, available_now)
    if available_now:
        q.awaitTermination()
    return read_complete(spark, sink, result.schema)


def streaming_tasks_per_class(spark, trace_dir, output_dir=None, available_now=True):
    """Running task event count per class, kept in a checkpointed streaming aggregation."""
    return _complete_stream(spark, trace_dir, "task_events", streams.tasks_per_class_stream,
                            "streaming_tasks_per_class", output_dir, available_now)


def windowed_eviction_rate(spark, trace_dir, output_dir=None, available_now=True):
    """Hourly eviction rate per class over the task event stream, late events included."""
    return _complete_stream(spark, trace_dir, "task_events", streams.windowed_eviction_rate_stream,
                            "windowed_eviction_rate", output_dir, available_now)


def streaming_failure_trend(spark, trace_dir, output_dir=None, available_now=True):
    """Daily failures and estimated failing machines over the machine event stream."""
    return _complete_stream(spark, trace_dir, "machine_events_2019", streams.failure_trend_stream,
                            "streaming_failure_trend", output_dir, available_now)


def late_event_eviction_rate(spark, trace_dir, output_dir=None, available_now=True):
    """Hourly eviction rates emitted once per closed window, late events dropped."""
    sink, ckpt = _stream_dirs(spark, "late_event_eviction_rate", output_dir)
    src = read_event_stream(spark, table_path(trace_dir, "task_events"), "task_events")
    rates = streams.late_event_eviction_rate_stream(src)
    q = run_append(rates, sink, ckpt, available_now)
    if available_now:
        q.awaitTermination()
    return spark.read.schema(rates.schema).parquet(sink)


def stuck_task_alerts(spark, trace_dir, output_dir=None, available_now=True):
    """Submitted tasks that nothing has happened to for an hour, watched over the task event stream."""
    sink, ckpt = _stream_dirs(spark, "stuck_task_alerts", output_dir)
    src = read_event_stream(spark, table_path(trace_dir, "task_events"), "task_events")
    log = alerts.stuck_task_stream(src)
    q = run_append(log, sink, ckpt, available_now)
    if available_now:
        q.awaitTermination()
    return alerts.standing_alerts(spark.read.schema(log.schema).parquet(sink))


# ---------------------------------------------------------------- models and reports

def eviction_risk_model(spark, trace_dir, output_dir=None):
    """Fit the eviction model, store it and the scores of every task; return the scores."""
    from tracelens.plans import risk

    base = _version_dir(spark, "eviction_risk_model", output_dir)
    events = _t(spark, trace_dir, "task_events")
    model = risk.fit_eviction_model(events)
    model.write().save(f"{base}/model")
    scores = risk.score(model, risk.latest_task_profile(events))
    write_table(scores, f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


OLDER_TRACE_ANALYSES = {
    "machine_capacity_distribution": lambda s, d: machines.machine_capacity_distribution(_t(s, d, "machine_events")),
    "capacity_event_distribution": capacity_event_distribution,
    "downtime_intervals": downtime_intervals,
    "downtime_intervals_raw": downtime_intervals_raw,
    "capacity_lost": capacity_lost,
    "capacity_lost_raw": capacity_lost_raw,
    "machine_state_intervals": machine_state_intervals,
    "machine_current_state": lambda s, d: machines.machine_current_state(_t(s, d, "machine_events")),
    "machine_attribute_current": machine_attribute_current,
    "machine_attribute_coverage": machine_attribute_coverage,
    "constraint_attribute_usage": constraint_attribute_usage,
    "constraint_eligible_machines": constraint_eligible_machines,
    "deduplicate_task_events": deduplicate_task_events,
    "mandatory_field_nulls": mandatory_field_nulls,
    "approx_distinct_tasks_per_class": approx_distinct_tasks_per_class,
    "approx_machines_per_job": approx_machines_per_job,
    "eviction_risk_model": eviction_risk_model,
    "jobs_per_class": jobs_per_class,
    "distinct_jobs_per_class": distinct_jobs_per_class,
    "tasks_per_class": tasks_per_class,
    "distinct_tasks_per_class": distinct_tasks_per_class,
    "workload_per_class": lambda s, d: scheduling.workload_per_class(_t(s, d, "job_events"), _t(s, d, "task_events")),
    "workload_per_class_full": workload_per_class_full,
    "eviction_rate_by_class": eviction_rate_by_class,
    "eviction_rate_report": eviction_rate_report,
    "event_class_correlation": event_class_correlation,
    "failure_rate_by_priority": failure_rate_by_priority,
    "failure_rate_by_priority_filled": failure_rate_by_priority_filled,
    "machines_per_job": machines_per_job,
    "machines_per_scheduled_job": machines_per_scheduled_job,
    "single_machine_share": single_machine_share,
    "single_machine_share_scheduled": single_machine_share_scheduled,
    "job_spread_sample": job_spread_sample,
    "cpu_request_distribution": cpu_request_distribution,
    "memory_request_distribution": memory_request_distribution,
    "task_scheduling_delay": task_scheduling_delay,
    "task_event_gaps": task_event_gaps,
    "arrival_gaps": arrival_gaps,
    "task_requests": task_requests,
    "task_mean_usage": task_mean_usage,
    "request_vs_usage": request_vs_usage,
    "request_usage_correlation": request_usage_correlation,
    "request_usage_density_cpu": request_usage_density_cpu,
    "request_usage_density_memory": request_usage_density_memory,
    "request_usage_regression": request_usage_regression,
    "task_peak_usage": task_peak_usage,
    "task_peak_usage_partial": task_peak_usage_partial,
    "peaks_at_eviction": peaks_at_eviction,
    "eviction_peak_density": eviction_peak_density,
    "eviction_share_by_peak": eviction_share_by_peak,
    "top_cpu_tasks": top_cpu_tasks,
    "task_usage_by_outcome": task_usage_by_outcome,
    "machine_uptime_share": machine_uptime_share,
    "task_lifecycle": task_lifecycle,
    "task_resubmission_summary": task_resubmission_summary,
    "job_outcomes": job_outcomes,
}


def trace_batch_report(spark, trace_dir, output_dir=None, analyses=None, parallelism=4):
    """Run every older-trace analysis in this session and write each result as CSV.

    Analyses are independent Spark jobs, so up to ``parallelism`` of them are
    submitted at once from driver threads and share the cluster.  A failing
    analysis is recorded and the others carry on.  Returns one row per
    analysis: analysis, status ('ok' or 'failed'), row_count (of the written
    result), output_path and error.
    """
    from concurrent.futures import ThreadPoolExecutor

    base = _version_dir(spark, "trace_batch_report", output_dir)

    def run(item):
        name, build = item
        path = f"{base}/{name}"
        try:
            df = build(spark, trace_dir)
            write_csv(df, path)
            written = read_csv(spark, path, flatten_nested(df).schema, line_breaks=True).count()
            return (name, "ok", written, path, None)
        except Exception as exc:  # keep going; the report carries the failure
            return (name, "failed", None, path, str(exc) or repr(exc))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        report = list(pool.map(run, (analyses or OLDER_TRACE_ANALYSES).items()))
    schema = "analysis string, status string, row_count bigint, output_path string, error string"
    return spark.createDataFrame(report, schema)


# ---------------------------------------------------------------- load over time and use of requests

def cluster_utilization_timeline(spark, trace_dir):
    """CPU and memory in use and in service in every hour of the older trace."""
    return utilization.cluster_utilization_timeline(_t(spark, trace_dir, "machine_events"),
                                                    _t(spark, trace_dir, "task_usage"))


def machine_load_eviction_correlation(spark, trace_dir):
    """Whether machines evict more tasks in hours of high load."""
    return utilization.machine_load_eviction_correlation(*_events_usage(spark, trace_dir))


def machine_overcommitment(spark, trace_dir):
    """The most CPU and memory reserved on each machine at one moment, against its capacity."""
    return utilization.machine_overcommitment(_t(spark, trace_dir, "task_events"), _t(spark, trace_dir, "machine_events"))


def machine_failure_impact(spark, trace_dir):
    """Instances running on a machine when it failed, those interrupted, and the CPU time lost."""
    return failures.machine_failure_impact(_t(spark, trace_dir, "machine_events_2019"),
                                           _t(spark, trace_dir, "instance_usage"),
                                           _t(spark, trace_dir, "instance_events"))


def request_right_sizing(spark, trace_dir):
    """For every recurring job, the request that covers 95 percent of its tasks, and what it would free."""
    return sizing.request_right_sizing(_t(spark, trace_dir, "job_events"), *_events_usage(spark, trace_dir))


def consumption_concentration(spark, trace_dir):
    """How far a few huge jobs dominate consumption, in both traces."""
    return sizing.consumption_concentration(_t(spark, trace_dir, "task_usage"), _t(spark, trace_dir, "instance_usage"))


def parent_end_cascade(spark, trace_dir):
    """What happens to child collections when their parent ends."""
    return collections.parent_end_cascade(_t(spark, trace_dir, "collection_events"))
