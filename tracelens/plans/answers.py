"""All answers about a trace as one table of figures, for exports that are read, stored and analysed in one go."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.plans import collections, failures, machines, resources, scheduling


def _figures(measure: str, df: DataFrame, value: str | Column, group: str | None = None, name: str = "group_value",
             kind: str = "double") -> DataFrame:
    value = F.col(value) if isinstance(value, str) else value
    return df.select(F.lit(measure).alias("measure"), (F.col(group) if group else F.lit(None)).cast(kind).alias(name),
                     value.cast("double").alias("value"))


def older_trace_answers(machine_events: DataFrame, job_events: DataFrame, task_events: DataFrame,
                        task_usage: DataFrame) -> DataFrame:
    """The nine questions about the older trace: measure, group_value (NULL for a single figure), value."""
    related = resources.request_usage_correlation(task_events, task_usage)
    peaks = resources.peaks_at_eviction(task_events, task_usage).agg(F.avg("peak_cpu").alias("cpu"), F.avg("peak_memory").alias("memory"))
    return reduce(DataFrame.unionAll, [
        _figures("machine_count", machines.machine_capacity_distribution(machine_events), "machine_count", "cpu_capacity"),
        _figures("pct_lost", machines.capacity_lost(machine_events), "pct_lost"),
        _figures("total", scheduling.workload_per_class(job_events, task_events), "total", "scheduling_class"),
        _figures("eviction_rate", scheduling.eviction_rate_by_class(task_events), "eviction_rate", "scheduling_class"),
        _figures("event_class_corr", scheduling.event_class_correlation(task_events), "correlation"),
        _figures("pct_single_machine", scheduling.single_machine_share(task_events), "pct_single_machine"),
        _figures("cpu_corr", related, "cpu_corr"), _figures("memory_corr", related, "memory_corr"),
        _figures("peak_cpu", peaks, "cpu"), _figures("peak_memory", peaks, "memory"),
        _figures("failure_rate", scheduling.failure_rate_by_priority(task_events), "failure_rate", "priority"),
        _figures("cpu_task_count", scheduling.cpu_request_distribution(task_events), "task_count", "cpu_request"),
        _figures("memory_task_count", scheduling.memory_request_distribution(task_events), "task_count", "memory_request")])


def newer_trace_answers(instance_events: DataFrame, instance_usage: DataFrame, machine_events_2019: DataFrame) -> DataFrame:
    """Usage and outcomes of collections and failures of machines in the newer trace: measure, id, value."""
    used = collections.collection_utilization(instance_usage)
    ended = collections.cpu_by_outcome(instance_events, instance_usage)
    between = failures.time_between_failures(machine_events_2019).groupBy("machine_id").agg(F.avg("time_to_failure").alias("mean"))

    def per(measure: str, df: DataFrame, value: str, key: str = "collection_id") -> DataFrame:
        return _figures(measure, df, value, key, "id", "bigint")

    return reduce(DataFrame.unionAll, [
        *[per(c, used, c) for c in ("avg_cpu", "peak_cpu", "avg_memory", "peak_memory")],
        per("finished_cpu", ended.where("outcome = 'FINISH'"), "avg_cpu"), per("failed_cpu", ended.where("outcome = 'FAIL'"), "avg_cpu"),
        per("failure_rate", failures.machine_failure_rate(machine_events_2019), "failure_rate", "machine_id"),
        per("mean_time_to_failure", between, "mean", "machine_id")])
