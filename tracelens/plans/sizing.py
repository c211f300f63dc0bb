"""How well requests fit what jobs use, and how unevenly consumption is spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.expressions import ratio, row_digest
from tracelens.operators.selection import exact_percentile, top_percent_sum
from tracelens.operators.sequence import HOUR_US


def request_right_sizing(job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per recurring job and resource: the request that would cover 95 percent of its tasks' peaks.

    Runs of a recurring job share a logical name.  ``reclaimable`` is what its
    tasks would free together, negative when the job asks for too little.
    """
    task = ["job_id", "task_index"]
    names = job_events.groupBy("job_id").agg(F.max("logical_job_name").alias("logical_job_name")).where(
        F.col("logical_job_name").isNotNull())
    requests = task_events.groupBy(*task).agg(F.max("cpu_request").alias("cpu_request"),
                                              F.max("memory_request").alias("memory_request"))
    peaks = task_usage.groupBy(*task).agg(F.max("max_cpu_rate").alias("cpu_peak"), F.max("max_memory").alias("memory_peak"))
    line = lambda r: F.struct(F.lit(r).alias("resource"), F.col(f"{r}_request").alias("request"), F.col(f"{r}_peak").alias("peak"))
    tasks = (requests.join(peaks, task).join(names, "job_id")
             .select("logical_job_name", F.explode(F.array(line("cpu"), line("memory"))).alias("r"))
             .select("logical_job_name", "r.*").where(F.col("request").isNotNull() & F.col("peak").isNotNull()))
    sized = exact_percentile(tasks, ["logical_job_name", "resource"], "peak", 95, "recommended_request", "task_count",
                             {"requested": "request"})
    return sized.select("logical_job_name", "resource", "task_count", "requested", "recommended_request",
                        (F.col("requested") - F.col("task_count") * F.col("recommended_request")).alias("reclaimable"))


REQUEST_RIGHT_SIZING_SQL = """
WITH names AS (SELECT job_id, max(logical_job_name) AS logical_job_name FROM job_events GROUP BY 1 HAVING max(logical_job_name) IS NOT NULL),
requests AS (SELECT job_id, task_index, max(cpu_request) AS cpu, max(memory_request) AS memory FROM task_events GROUP BY 1, 2),
peaks AS (SELECT job_id, task_index, max(max_cpu_rate) AS cpu, max(max_memory) AS memory FROM task_usage GROUP BY 1, 2),
tasks AS (
  SELECT logical_job_name, 'cpu' AS resource, r.cpu AS request, p.cpu AS peak FROM requests r
  JOIN peaks p ON r.job_id = p.job_id AND r.task_index = p.task_index JOIN names n ON n.job_id = r.job_id
  UNION ALL
  SELECT logical_job_name, 'memory', r.memory, p.memory FROM requests r
  JOIN peaks p ON r.job_id = p.job_id AND r.task_index = p.task_index JOIN names n ON n.job_id = r.job_id),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY logical_job_name, resource ORDER BY peak) AS upto,
         count(*) OVER (PARTITION BY logical_job_name, resource) AS n
  FROM tasks WHERE request IS NOT NULL AND peak IS NOT NULL),
sized AS (
  SELECT logical_job_name, resource, count(*) AS task_count, sum(request) AS requested,
         min(CASE WHEN upto * 100 >= n * 95 THEN peak END) AS recommended_request
  FROM ranked GROUP BY 1, 2)
SELECT *, requested - task_count * recommended_request AS reclaimable FROM sized
"""


def _consumption(usage: DataFrame, trace: str, job: str, cpu: str, memory: str) -> DataFrame:
    """(trace, resource, hours) for every job that has any measured amount of the resource."""
    rows = usage.select(F.col(job).alias("job"), "start_time", "end_time", F.col(cpu).alias("cpu"),
                        F.col(memory).alias("memory"), row_digest(usage).alias("__row")).distinct()
    hours = (F.col("end_time") - F.col("start_time")) / HOUR_US
    jobs = rows.groupBy("job").agg(*[F.sum(F.col(r) * hours).alias(r) for r in ("cpu", "memory")])
    line = lambda r: F.struct(F.lit(r).alias("resource"), F.col(r).alias("hours"))
    return (jobs.select(F.lit(trace).alias("trace"), F.explode(F.array(line("cpu"), line("memory"))).alias("r"))
            .select("trace", "r.*").where(F.col("hours").isNotNull()))


def consumption_concentration(task_usage: DataFrame, instance_usage: DataFrame) -> DataFrame:
    """How much of all CPU and memory time goes to the one percent of jobs that consume most, in both traces."""
    jobs = _consumption(task_usage, "older", "job_id", "cpu_rate", "canonical_memory").unionByName(
        _consumption(instance_usage, "newer", "collection_id", "average_usage.cpus", "average_usage.memory"))
    keys = ["trace", "resource"]
    # The four rows are there even for a trace without usage.
    lines = task_usage.sparkSession.createDataFrame([(t, r) for t in ("older", "newer") for r in ("cpu", "memory")],
                                                    "trace string, resource string")
    whole = jobs.groupBy(*keys).agg(F.count(F.lit(1)).alias("job_count"), F.sum("hours").alias("total_hours"),
                                    F.var_pop("hours").alias("__variance"), F.avg("hours").alias("__mean"))
    top = top_percent_sum(jobs, keys, "hours", 1, "__top")
    return lines.join(whole, keys, "left").join(top, keys, "left").select(
        *keys, F.coalesce("job_count", F.lit(0)).alias("job_count"), F.coalesce("total_hours", F.lit(0.0)).alias("total_hours"),
        ratio("__top", "total_hours").alias("top_share"),
        ratio("__variance", F.col("__mean") * F.col("__mean")).alias("squared_variation"))


CONSUMPTION_CONCENTRATION_SQL = """
WITH lines AS (SELECT * FROM (VALUES ('older', 'cpu'), ('older', 'memory'), ('newer', 'cpu'), ('newer', 'memory')) t(trace, resource)),
older AS (SELECT DISTINCT * FROM task_usage), newer AS (SELECT DISTINCT * FROM instance_usage),
jobs AS (
  SELECT 'older' AS trace, 'cpu' AS resource, job_id AS job, sum(cpu_rate * (end_time - start_time) / 3600000000.0) AS hours FROM older GROUP BY job_id
  UNION ALL SELECT 'older', 'memory', job_id, sum(canonical_memory * (end_time - start_time) / 3600000000.0) FROM older GROUP BY job_id
  UNION ALL SELECT 'newer', 'cpu', collection_id, sum(average_usage.cpus * (end_time - start_time) / 3600000000.0) FROM newer GROUP BY collection_id
  UNION ALL SELECT 'newer', 'memory', collection_id, sum(average_usage.memory * (end_time - start_time) / 3600000000.0) FROM newer GROUP BY collection_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trace, resource ORDER BY hours DESC) AS place,
         count(*) OVER (PARTITION BY trace, resource) AS n FROM jobs WHERE hours IS NOT NULL)
SELECT l.trace, l.resource, count(hours) AS job_count, coalesce(sum(hours), 0) AS total_hours,
       sum(CASE WHEN place <= ceil(n / 100.0) THEN hours END) / nullif(sum(hours), 0) AS top_share,
       CASE WHEN sum(hours) <> 0 THEN var_pop(hours) / (avg(hours) * avg(hours)) END AS squared_variation
FROM lines l LEFT JOIN ranked r ON l.trace = r.trace AND l.resource = r.resource GROUP BY 1, 2
"""
