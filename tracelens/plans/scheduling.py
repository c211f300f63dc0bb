"""Older-trace workload analyses over job and task event logs.

"Jobs" and "tasks" in the counting analyses are event rows, as the workload
mix is usually reported; the ``distinct_*`` variants count entities.  A task
is the pair (job_id, task_index), always compared as a pair.  Event codes:
0 submit, 1 schedule, 2 evict, 3 fail, 4 finish, 5 kill, 6 lost, 7/8 update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions.expressions import percent, percent_label, ratio
from tracelens.operators.sequence import transitions, with_neighbor
from tracelens.operators.stats import (
    approx_distinct_per, distinct_per, frequency, pearson, rate_by, top_k,
)

SUBMIT, SCHEDULE, EVICT = 0, 1, 2
FAILURE_CODES = (2, 3, 5)  # evict, fail, kill
AFTER_TRACE = 9223372036854775807
SECOND_US, HOUR_US = 1_000_000, 3_600_000_000
TASK = ("job_id", "task_index")


# ---------------------------------------------------------------- workload mix

def jobs_per_class(job_events: DataFrame) -> DataFrame:
    """Job event rows per scheduling class (NULL class is its own group)."""
    return frequency(job_events, ["scheduling_class"], "job_count")


def distinct_jobs_per_class(job_events: DataFrame) -> DataFrame:
    """Distinct jobs per scheduling class; a job seen under several classes counts under each."""
    return distinct_per(job_events, ["scheduling_class"], ["job_id"], "job_count")


def tasks_per_class(task_events: DataFrame) -> DataFrame:
    """Task event rows per scheduling class (NULL class is its own group)."""
    return frequency(task_events, ["scheduling_class"], "task_count")


def distinct_tasks_per_class(task_events: DataFrame) -> DataFrame:
    """Distinct (job_id, task_index) pairs per scheduling class."""
    return distinct_per(task_events, ["scheduling_class"], list(TASK), "task_count")


def approx_distinct_tasks_per_class(task_events: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct tasks per scheduling class."""
    return approx_distinct_per(task_events, ["scheduling_class"], list(TASK), "tasks_estimate")


JOBS_PER_CLASS_SQL = "SELECT scheduling_class, count(*) AS job_count FROM job_events GROUP BY 1"
DISTINCT_JOBS_PER_CLASS_SQL = ("SELECT scheduling_class, count(DISTINCT job_id) AS job_count "
                               "FROM job_events GROUP BY 1")
TASKS_PER_CLASS_SQL = "SELECT scheduling_class, count(*) AS task_count FROM task_events GROUP BY 1"
DISTINCT_TASKS_PER_CLASS_SQL = ("SELECT scheduling_class, count(DISTINCT (job_id, task_index)) AS task_count "
                                "FROM task_events GROUP BY 1")


def workload_per_class(job_events: DataFrame, task_events: DataFrame, how: str = "inner") -> DataFrame:
    """Job and task event counts side by side per non-null class, plus their total.

    ``how='inner'`` keeps classes present in both logs; ``how='full'`` keeps
    classes of either log with 0 for the missing side.  Both inputs are
    reduced to one row per class before the join.
    """
    jobs = jobs_per_class(job_events.filter(F.col("scheduling_class").isNotNull()))
    tasks = tasks_per_class(task_events.filter(F.col("scheduling_class").isNotNull()))
    joined = jobs.join(tasks, "scheduling_class", how)
    zero = F.lit(0).cast("bigint")
    return joined.select("scheduling_class",
                         F.coalesce("job_count", zero).alias("job_count"),
                         F.coalesce("task_count", zero).alias("task_count"),
                         (F.coalesce("job_count", zero) + F.coalesce("task_count", zero)).alias("total"))


_WORKLOAD_TEMPLATE = """
SELECT coalesce(j.scheduling_class, t.scheduling_class) AS scheduling_class,
       coalesce(j.n, 0) AS job_count, coalesce(t.n, 0) AS task_count,
       coalesce(j.n, 0) + coalesce(t.n, 0) AS total
FROM (SELECT scheduling_class, count(*) AS n FROM job_events
      WHERE scheduling_class IS NOT NULL GROUP BY 1) j
{join} (SELECT scheduling_class, count(*) AS n FROM task_events
      WHERE scheduling_class IS NOT NULL GROUP BY 1) t
ON j.scheduling_class = t.scheduling_class
"""
WORKLOAD_PER_CLASS_SQL = _WORKLOAD_TEMPLATE.format(join="JOIN")
WORKLOAD_PER_CLASS_FULL_SQL = _WORKLOAD_TEMPLATE.format(join="FULL OUTER JOIN")


# ---------------------------------------------------------------- evictions and failures

def eviction_rate_by_class(task_events: DataFrame) -> DataFrame:
    """Fraction of task events that are evictions, per class, in a single aggregation."""
    return rate_by(task_events, ["scheduling_class"], F.col("event_type") == EVICT,
                   "total_count", "evicted_count", "eviction_rate")


EVICTION_RATE_BY_CLASS_SQL = """
SELECT scheduling_class, count(*) AS total_count, count(*) FILTER (WHERE event_type = 2) AS evicted_count,
       CAST(count(*) FILTER (WHERE event_type = 2) AS DOUBLE) / count(*) AS eviction_rate
FROM task_events GROUP BY 1
"""


def eviction_rate_report(task_events: DataFrame) -> DataFrame:
    """Eviction rate per class as a percentage label such as '1.20%'."""
    return eviction_rate_by_class(task_events).select(
        "scheduling_class", percent_label("eviction_rate").alias("eviction_pct"))


def event_class_correlation(task_events: DataFrame) -> DataFrame:
    """Pearson correlation of the raw event code and the scheduling class."""
    return task_events.agg(pearson("event_type", "scheduling_class").alias("correlation"))


def failure_rate_by_priority(task_events: DataFrame, codes=FAILURE_CODES, fill_zero: bool = False) -> DataFrame:
    """Percentage of task events that are evictions, failures or kills, per priority.

    total_tasks counts events with a known type.  A priority without failures
    reports NULL, or 0 with ``fill_zero``.
    """
    hits = F.count_if(F.col("event_type").isin(*codes))
    agg = task_events.groupBy("priority").agg(
        F.count("event_type").alias("total_tasks"),
        (hits if fill_zero else F.nullif(hits, F.lit(0).cast("bigint"))).alias("failure_count"))
    return agg.withColumn("failure_rate", percent("failure_count", "total_tasks"))


_FAILURE_RATE_TEMPLATE = """
SELECT priority, total_tasks, failure_count,
       CASE WHEN total_tasks <> 0 THEN 100.0 * failure_count / total_tasks END AS failure_rate
FROM (SELECT priority, count(event_type) AS total_tasks,
             {fc} AS failure_count
      FROM task_events GROUP BY priority)
"""
FAILURE_RATE_BY_PRIORITY_SQL = _FAILURE_RATE_TEMPLATE.format(
    fc="nullif(count(*) FILTER (WHERE event_type IN (2, 3, 5)), 0)")
FAILURE_RATE_BY_PRIORITY_FILLED_SQL = _FAILURE_RATE_TEMPLATE.format(
    fc="count(*) FILTER (WHERE event_type IN (2, 3, 5))")


# ---------------------------------------------------------------- placement

def _population(task_events: DataFrame, population: str) -> DataFrame:
    if population == "class1":
        return task_events.filter(F.col("scheduling_class") == 1)
    if population == "scheduled":
        return task_events.filter(F.col("event_type") == SCHEDULE)
    raise ValueError("population must be 'class1' or 'scheduled'")


def machines_per_job(task_events: DataFrame, population: str = "class1") -> DataFrame:
    """Distinct machines per job among the selected events; an unplaced job has 0.

    ``population='class1'`` selects scheduling class 1, ``'scheduled'``
    selects schedule events.
    """
    return distinct_per(_population(task_events, population), ["job_id"], ["machine_id"],
                        "distinct_machines")


def approx_machines_per_job(task_events: DataFrame, population: str = "class1") -> DataFrame:
    """HyperLogLog estimate of :func:`machines_per_job`; a job without machines gets 0."""
    return approx_distinct_per(_population(task_events, population), ["job_id"], ["machine_id"],
                               "machines_estimate")


MACHINES_PER_JOB_SQL = ("SELECT job_id, count(DISTINCT machine_id) AS distinct_machines "
                        "FROM task_events WHERE scheduling_class = 1 GROUP BY job_id")
MACHINES_PER_SCHEDULED_JOB_SQL = ("SELECT job_id, count(DISTINCT machine_id) AS distinct_machines "
                                  "FROM task_events WHERE event_type = 1 GROUP BY job_id")


def single_machine_share(task_events: DataFrame, population: str = "class1") -> DataFrame:
    """Share of jobs (of the population) whose events name exactly one machine."""
    per_job = machines_per_job(task_events, population)
    return (per_job.agg(F.count_if(F.col("distinct_machines") == 1).alias("jobs_on_one_machine"),
                        F.count(F.lit(1)).alias("total_jobs"))
            .withColumn("pct_single_machine", percent("jobs_on_one_machine", "total_jobs")))


_SHARE_TEMPLATE = """
SELECT count(*) FILTER (WHERE distinct_machines = 1) AS jobs_on_one_machine, count(*) AS total_jobs,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE distinct_machines = 1) / count(*) END
         AS pct_single_machine
FROM ({inner})
"""
SINGLE_MACHINE_SHARE_SQL = _SHARE_TEMPLATE.format(inner=MACHINES_PER_JOB_SQL)
SINGLE_MACHINE_SHARE_SCHEDULED_SQL = _SHARE_TEMPLATE.format(inner=MACHINES_PER_SCHEDULED_JOB_SQL)


def job_spread_sample(task_events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` jobs of :func:`machines_per_job` with the smallest ids, ascending."""
    return top_k(machines_per_job(task_events), [F.col("job_id").asc()], n)


JOB_SPREAD_SAMPLE_SQL = MACHINES_PER_JOB_SQL + " ORDER BY job_id LIMIT 100"


# ---------------------------------------------------------------- requests

def request_distribution(task_events: DataFrame, column: str) -> DataFrame:
    """Events per exact request value, over events carrying both requests."""
    both = task_events.dropna(subset=["cpu_request", "memory_request"])
    return frequency(both, [column], "task_count")


def cpu_request_distribution(task_events: DataFrame) -> DataFrame:
    return request_distribution(task_events, "cpu_request")


def memory_request_distribution(task_events: DataFrame) -> DataFrame:
    return request_distribution(task_events, "memory_request")


CPU_REQUEST_DISTRIBUTION_SQL = """
SELECT cpu_request, count(*) AS task_count FROM task_events
WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL GROUP BY 1
"""
MEMORY_REQUEST_DISTRIBUTION_SQL = """
SELECT memory_request, count(*) AS task_count FROM task_events
WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- timing

def task_event_gaps(task_events: DataFrame) -> DataFrame:
    """Every task event with the time since the same task's previous event."""
    ev = task_events.select(*TASK, "time", "event_type")
    prev = with_neighbor(ev, list(TASK), ["time", "event_type"], {"prev_time": "time"}, "prev")
    return prev.withColumn("gap", F.col("time") - F.col("prev_time"))


TASK_EVENT_GAPS_SQL = """
SELECT job_id, task_index, time, event_type, prev_time, time - prev_time AS gap
FROM (SELECT job_id, task_index, time, event_type,
             lag(time) OVER (PARTITION BY job_id, task_index ORDER BY time, event_type) AS prev_time
      FROM task_events)
"""


def task_scheduling_delay(task_events: DataFrame) -> DataFrame:
    """Wait between a submission and the task's very next event when that is a scheduling.

    Rows at the trace's edges (time 0 and the after-trace marker) are left
    out.  A resubmitted task gives one row per submit -> schedule transition.
    """
    ev = (task_events.filter((F.col("time") != 0) & (F.col("time") != AFTER_TRACE))
          .select(*TASK, "time", "event_type"))
    waits = transitions(ev, list(TASK), ["time", "event_type"], "event_type", "time", SUBMIT, SCHEDULE)
    return waits.select(*TASK, F.col("time").alias("submitted_at"), F.col("next_time").alias("scheduled_at"),
                        (F.col("next_time") - F.col("time")).alias("delay"))


TASK_SCHEDULING_DELAY_SQL = """
SELECT job_id, task_index, time AS submitted_at, scheduled_at, scheduled_at - time AS delay
FROM (SELECT job_id, task_index, time, event_type,
             lead(time) OVER w AS scheduled_at, lead(event_type) OVER w AS next_type
      FROM task_events WHERE time <> 0 AND time <> 9223372036854775807
      WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time, event_type))
WHERE event_type = 0 AND next_type = 1
"""


def arrival_gaps(task_events: DataFrame) -> DataFrame:
    """Events per distinct timestamp and the pause since the previous distinct timestamp.

    This is the arrival pattern a time-faithful replay of the log would
    follow.  Events are first reduced to one row per timestamp; the previous
    timestamp then comes from the bucketed neighbour operator, so no step
    needs the whole log in one partition.
    """
    per_time = (task_events.filter(F.col("time") != AFTER_TRACE)
                .groupBy("time").agg(F.count(F.lit(1)).alias("event_count")))
    # a sequence without keys: link per-second buckets through per-hour ones, so no
    # window partition holds more than a second of timestamps or two rows per hour
    prev = with_neighbor(per_time, [], ["time"], {"prev_time": "time"}, "prev",
                         bucket_width=(SECOND_US, HOUR_US), copies="keep")
    return prev.select("time", "event_count", (F.col("time") - F.col("prev_time")).alias("gap"))


ARRIVAL_GAPS_SQL = """
SELECT time, event_count, time - lag(time) OVER (ORDER BY time) AS gap
FROM (SELECT time, count(*) AS event_count FROM task_events
      WHERE time <> 9223372036854775807 GROUP BY time)
"""


# ---------------------------------------------------------------- cleaning

def deduplicate_task_events(task_events: DataFrame) -> DataFrame:
    """Each distinct task event row once (NULLs compare equal); idempotent."""
    return task_events.distinct()


DEDUPLICATE_TASK_EVENTS_SQL = "SELECT DISTINCT * FROM task_events"


EVENT_CLASS_CORRELATION_SQL = """
SELECT greatest(-1.0, least(1.0, coalesce(covar_pop(event_type, scheduling_class)
         / nullif(stddev_pop(event_type) * stddev_pop(scheduling_class), 0), 0.0))) AS correlation
FROM task_events WHERE event_type IS NOT NULL AND scheduling_class IS NOT NULL
"""

EVICTION_RATE_REPORT_SQL = f"""
SELECT scheduling_class, printf('%.2f%%', round(100.0 * eviction_rate, 2)) AS eviction_pct
FROM ({EVICTION_RATE_BY_CLASS_SQL})
"""


# ---------------------------------------------------------------- lifecycles

def task_lifecycle(task_events: DataFrame) -> DataFrame:
    """Per task: events of each kind, machines used, first and last time, and its final event.

    One aggregation per task; the final event is the last in (time, event_type)
    order.  Resubmissions show as more than one submit event.
    """
    def n(code: int) -> Column:
        return F.count_if(F.col("event_type") == code)

    return task_events.groupBy(*TASK).agg(
        n(0).alias("submits"), n(1).alias("schedules"), n(2).alias("evictions"), n(3).alias("failures"),
        n(4).alias("finishes"), n(5).alias("kills"), n(6).alias("losses"),
        F.count_distinct("machine_id").alias("machines_used"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.max(F.struct("time", "event_type")).getField("event_type").alias("final_event_type"))


TASK_LIFECYCLE_SQL = """
SELECT job_id, task_index,
       count(*) FILTER (WHERE event_type = 0) AS submits, count(*) FILTER (WHERE event_type = 1) AS schedules,
       count(*) FILTER (WHERE event_type = 2) AS evictions, count(*) FILTER (WHERE event_type = 3) AS failures,
       count(*) FILTER (WHERE event_type = 4) AS finishes, count(*) FILTER (WHERE event_type = 5) AS kills,
       count(*) FILTER (WHERE event_type = 6) AS losses, count(DISTINCT machine_id) AS machines_used,
       min(time) AS first_time, max(time) AS last_time,
       arg_max(event_type, (time, event_type)) AS final_event_type
FROM task_events GROUP BY job_id, task_index
"""


def job_outcomes(job_events: DataFrame) -> DataFrame:
    """Per job: first submission, last event, how it ended and how long it was observed.

    ``outcome`` labels the job's final event when it is terminal (EVICT, FAIL,
    FINISH, KILL, LOST); jobs still running at the end of the log get NULL.
    """
    last = F.max(F.struct("time", "event_type"))
    agg = job_events.groupBy("job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time"))).alias("submitted_at"),
        last.alias("__last"), F.count(F.lit(1)).alias("event_count"))
    code = F.col("__last.event_type")
    outcome = (F.when(code == 2, "EVICT").when(code == 3, "FAIL").when(code == 4, "FINISH")
               .when(code == 5, "KILL").when(code == 6, "LOST"))
    return agg.select("job_id", "submitted_at", F.col("__last.time").alias("last_event_at"),
                      outcome.alias("outcome"), "event_count",
                      (F.col("__last.time") - F.col("submitted_at")).alias("observed_duration"))


JOB_OUTCOMES_SQL = """
SELECT job_id, min(time) FILTER (WHERE event_type = 0) AS submitted_at, max(time) AS last_event_at,
       CASE arg_max(event_type, (time, event_type)) WHEN 2 THEN 'EVICT' WHEN 3 THEN 'FAIL'
            WHEN 4 THEN 'FINISH' WHEN 5 THEN 'KILL' WHEN 6 THEN 'LOST' END AS outcome,
       count(*) AS event_count,
       max(time) - min(time) FILTER (WHERE event_type = 0) AS observed_duration
FROM job_events GROUP BY job_id
"""


def task_resubmission_summary(task_events: DataFrame) -> DataFrame:
    """Per (scheduling class, priority): how often tasks are evicted, resubmitted and finished.

    A task belongs to the class and priority of its first event (by time and
    event type; ties go to the smallest class, then priority, NULL first).  tasks counts
    tasks; evicted_tasks those evicted at least once; resubmitted_tasks those
    submitted more than once; mean_evictions the evictions per task; and
    finished_share the share whose final event is a finish.
    """
    life = task_lifecycle(task_events)
    first = task_events.groupBy(*TASK).agg(
        F.min(F.struct("time", "event_type", "scheduling_class", "priority")).alias("f"))
    tasks = life.join(first, list(TASK)).select(
        F.col("f.scheduling_class").alias("scheduling_class"), F.col("f.priority").alias("priority"),
        "evictions", "submits", "final_event_type")
    return (tasks.groupBy("scheduling_class", "priority").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("evictions") > 0).alias("evicted_tasks"),
        F.count_if(F.col("submits") > 1).alias("resubmitted_tasks"),
        F.avg("evictions").alias("mean_evictions"),
        ratio(F.count_if(F.col("final_event_type") == 4), F.count(F.lit(1))).alias("finished_share")))


TASK_RESUBMISSION_SUMMARY_SQL = f"""
WITH life AS ({TASK_LIFECYCLE_SQL}),
first AS (SELECT job_id, task_index, scheduling_class, priority
          FROM (SELECT job_id, task_index, scheduling_class, priority,
                       row_number() OVER (PARTITION BY job_id, task_index
                                          ORDER BY time, event_type, scheduling_class NULLS FIRST,
                                                   priority NULLS FIRST) AS rn
                FROM task_events)
          WHERE rn = 1)
SELECT f.scheduling_class, f.priority, count(*) AS tasks,
       count(*) FILTER (WHERE evictions > 0) AS evicted_tasks,
       count(*) FILTER (WHERE submits > 1) AS resubmitted_tasks,
       avg(evictions) AS mean_evictions,
       CAST(count(*) FILTER (WHERE final_event_type = 4) AS DOUBLE) / count(*) AS finished_share
FROM life l JOIN first f ON l.job_id = f.job_id AND l.task_index = f.task_index
GROUP BY 1, 2
"""
