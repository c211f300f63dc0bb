"""Requested against used resources in the older trace.

Requests come from task events (a changed request gives a task a second
combination); usage comes from the per-period task usage records.  Every
join here is between per-task aggregates, never between raw event and usage
rows, so a task with thousands of usage periods contributes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.codes import outcome_label_2011
from tracelens.operators.stats import density_grid, least_squares, pearson, top_k

TASK = ["job_id", "task_index"]
EVICT = 2


def task_requests(task_events: DataFrame) -> DataFrame:
    """Distinct (job_id, task_index, cpu_request, memory_request); NULL is a value."""
    return task_events.select(*TASK, "cpu_request", "memory_request").distinct()


TASK_REQUESTS_SQL = "SELECT DISTINCT job_id, task_index, cpu_request, memory_request FROM task_events"


def task_mean_usage(task_usage: DataFrame) -> DataFrame:
    """Unweighted mean CPU rate and canonical memory of every task over its usage rows."""
    return task_usage.groupBy(*TASK).agg(F.avg("cpu_rate").alias("avg_cpu_used"),
                                         F.avg("canonical_memory").alias("avg_memory_used"))


TASK_MEAN_USAGE_SQL = """
SELECT job_id, task_index, avg(cpu_rate) AS avg_cpu_used, avg(canonical_memory) AS avg_memory_used
FROM task_usage GROUP BY job_id, task_index
"""


def request_vs_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Each distinct request of a task beside the task's mean usage; incomplete rows dropped."""
    measures = ["cpu_request", "avg_cpu_used", "memory_request", "avg_memory_used"]
    req = task_requests(task_events).dropna(subset=["cpu_request", "memory_request"])
    use = task_mean_usage(task_usage).dropna(subset=["avg_cpu_used", "avg_memory_used"])
    return req.join(use, TASK).select(*TASK, *measures)


REQUEST_VS_USAGE_SQL = f"""
SELECT r.job_id, r.task_index, r.cpu_request, u.avg_cpu_used, r.memory_request, u.avg_memory_used
FROM ({TASK_REQUESTS_SQL}) r JOIN ({TASK_MEAN_USAGE_SQL}) u
  ON r.job_id = u.job_id AND r.task_index = u.task_index
WHERE r.cpu_request IS NOT NULL AND u.avg_cpu_used IS NOT NULL
  AND r.memory_request IS NOT NULL AND u.avg_memory_used IS NOT NULL
"""


def request_usage_correlation(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Pearson correlation of requested and used CPU and memory, from one aggregation."""
    rvu = request_vs_usage(task_events, task_usage)
    return rvu.agg(pearson("cpu_request", "avg_cpu_used").alias("cpu_corr"),
                   pearson("memory_request", "avg_memory_used").alias("memory_corr"))


def request_usage_density(task_events: DataFrame, task_usage: DataFrame, resource: str = "cpu",
                          x_step: float = 0.01, y_step: float = 0.01) -> DataFrame:
    """Grid counts of requested (x) against mean used (y) CPU or memory."""
    rvu = request_vs_usage(task_events, task_usage)
    x, y = (("cpu_request", "avg_cpu_used") if resource == "cpu"
            else ("memory_request", "avg_memory_used"))
    return density_grid(rvu, x, y, x_step, y_step)


_DENSITY_TEMPLATE = """
SELECT CAST(floor({x} / 0.01) AS BIGINT) AS x_bin, CAST(floor({y} / 0.01) AS BIGINT) AS y_bin,
       count(*) AS point_count
FROM ({src}) GROUP BY 1, 2
"""
REQUEST_USAGE_DENSITY_CPU_SQL = _DENSITY_TEMPLATE.format(x="cpu_request", y="avg_cpu_used",
                                                         src=REQUEST_VS_USAGE_SQL)
REQUEST_USAGE_DENSITY_MEMORY_SQL = _DENSITY_TEMPLATE.format(x="memory_request", y="avg_memory_used",
                                                            src=REQUEST_VS_USAGE_SQL)


def request_usage_regression(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Least-squares line of mean used on requested amount, for CPU and for memory.

    Both fits come from one aggregation over the request/usage pairs; the two
    result rows are then unpivoted from that single row.
    """
    rvu = request_vs_usage(task_events, task_usage)
    cpu = least_squares("cpu_request", "avg_cpu_used")
    mem = least_squares("memory_request", "avg_memory_used")
    one = rvu.agg(F.struct(*cpu).alias("cpu"), F.struct(*mem).alias("memory"),
                  F.count(F.lit(1)).alias("n_points"))
    rows = F.explode(F.array(
        F.struct(F.lit("cpu").alias("resource"), F.col("cpu").alias("fit")),
        F.struct(F.lit("memory").alias("resource"), F.col("memory").alias("fit"))))
    return one.select(rows.alias("r"), "n_points").select(
        F.col("r.resource").alias("resource"), F.col("r.fit.slope").alias("slope"),
        F.col("r.fit.intercept").alias("intercept"), F.col("r.fit.r_squared").alias("r_squared"),
        "n_points")


def task_peak_usage(task_usage: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Independent maxima of max_memory and max_cpu_rate per (task, machine).

    By default only records carrying both peaks take part; with
    ``drop_incomplete=False`` every record does and each maximum skips NULLs.
    """
    rows = task_usage.dropna(subset=["max_memory", "max_cpu_rate"]) if drop_incomplete else task_usage
    return rows.groupBy(*TASK, "machine_id").agg(F.max("max_memory").alias("peak_memory"),
                                                 F.max("max_cpu_rate").alias("peak_cpu"))


_PEAK_TEMPLATE = """
SELECT job_id, task_index, machine_id, max(max_memory) AS peak_memory, max(max_cpu_rate) AS peak_cpu
FROM task_usage {where} GROUP BY job_id, task_index, machine_id
"""
TASK_PEAK_USAGE_SQL = _PEAK_TEMPLATE.format(where="WHERE max_memory IS NOT NULL AND max_cpu_rate IS NOT NULL")
TASK_PEAK_USAGE_PARTIAL_SQL = _PEAK_TEMPLATE.format(where="")


def peaks_at_eviction(task_events: DataFrame, task_usage: DataFrame, event_type: int = EVICT) -> DataFrame:
    """For every eviction event, the task's peaks on the machine it was evicted from.

    Matched on the real (job_id, task_index, machine_id) columns; time plays no
    part.  The peak table has one row per key, so the join is N:1.
    """
    ev = (task_events.filter((F.col("event_type") == event_type) & F.col("machine_id").isNotNull())
          .select(*TASK, "machine_id", "time"))
    peaks = task_peak_usage(task_usage)
    return ev.join(peaks, [*TASK, "machine_id"]).select(*TASK, "machine_id", "time",
                                                         "peak_memory", "peak_cpu")


PEAKS_AT_EVICTION_SQL = f"""
SELECT e.job_id, e.task_index, e.machine_id, e.time, p.peak_memory, p.peak_cpu
FROM task_events e JOIN ({TASK_PEAK_USAGE_SQL}) p
  ON e.job_id = p.job_id AND e.task_index = p.task_index AND e.machine_id = p.machine_id
WHERE e.event_type = 2
"""


def eviction_peak_density(task_events: DataFrame, task_usage: DataFrame,
                          x_step: float = 0.01, y_step: float = 0.01) -> DataFrame:
    """Grid counts of peak CPU (x) against peak memory (y) at eviction."""
    return density_grid(peaks_at_eviction(task_events, task_usage), "peak_cpu", "peak_memory",
                        x_step, y_step)


EVICTION_PEAK_DENSITY_SQL = _DENSITY_TEMPLATE.format(x="peak_cpu", y="peak_memory",
                                                     src=PEAKS_AT_EVICTION_SQL)


def eviction_share_by_peak(task_events: DataFrame, task_usage: DataFrame, step: float = 0.01) -> DataFrame:
    """Share of (task, machine) pairs that were evicted, per band of peak CPU and of peak memory.

    A share that rises with the band means that heavy users are evicted more often.
    """
    pair = [*TASK, "machine_id"]
    evicted = task_events.filter(F.col("event_type") == EVICT).select(*pair).distinct().withColumn("evicted", F.lit(1))
    peaks = task_peak_usage(task_usage).join(evicted, pair, "left")
    bands = F.explode(F.array(*[
        F.struct(F.lit(name).alias("resource"), F.floor(F.col(f"peak_{name}") / step).cast("bigint").alias("band"))
        for name in ("cpu", "memory")]))
    return (peaks.select("evicted", bands.alias("b")).groupBy("b.resource", "b.band")
            .agg(F.count("*").alias("pair_count"), F.count("evicted").alias("evicted_count"))
            .withColumn("eviction_share", F.col("evicted_count") / F.col("pair_count")))


EVICTION_SHARE_BY_PEAK_SQL = f"""
WITH pairs AS (
  SELECT p.*, EXISTS (SELECT 1 FROM task_events e WHERE e.event_type = 2 AND e.job_id = p.job_id
                      AND e.task_index = p.task_index AND e.machine_id = p.machine_id) AS evicted
  FROM ({TASK_PEAK_USAGE_SQL}) p)
SELECT resource, CAST(floor(peak / 0.01) AS BIGINT) AS band, count(*) AS pair_count,
       count(*) FILTER (WHERE evicted) AS evicted_count,
       count(*) FILTER (WHERE evicted) / CAST(count(*) AS DOUBLE) AS eviction_share
FROM (SELECT 'cpu' AS resource, peak_cpu AS peak, evicted FROM pairs
      UNION ALL SELECT 'memory', peak_memory, evicted FROM pairs)
GROUP BY resource, band
"""


def top_cpu_tasks(task_usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tasks with the highest mean CPU usage, ranked 1..k."""
    means = task_mean_usage(task_usage).filter(F.col("avg_cpu_used").isNotNull())
    order = [F.col("avg_cpu_used").desc(), F.col("job_id").asc(), F.col("task_index").asc()]
    return top_k(means, order, k, rank="rank").select(
        F.col("rank").cast("int").alias("rank"), *TASK, "avg_cpu_used")


TOP_CPU_TASKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_cpu_used DESC, job_id, task_index) AS INTEGER) AS rank,
       job_id, task_index, avg_cpu_used
FROM ({TASK_MEAN_USAGE_SQL}) WHERE avg_cpu_used IS NOT NULL
ORDER BY avg_cpu_used DESC, job_id, task_index LIMIT 10
"""


def task_usage_by_outcome(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean CPU and memory use of tasks by how a run ended (evict, fail, finish, kill).

    Each terminal event is paired with its task's mean usage (one row per
    task, so the join is N:1); repeated events pair again.
    """
    ends = (task_events.filter(F.col("event_type").isin(2, 3, 4, 5))
            .select(*TASK, outcome_label_2011("event_type").alias("outcome")))
    pairs = ends.join(task_mean_usage(task_usage), TASK)
    return pairs.groupBy("outcome").agg(F.count(F.lit(1)).alias("event_count"),
                                        F.avg("avg_cpu_used").alias("avg_cpu_used"),
                                        F.avg("avg_memory_used").alias("avg_memory_used"))


TASK_USAGE_BY_OUTCOME_SQL = f"""
SELECT CASE e.event_type WHEN 2 THEN 'EVICT' WHEN 3 THEN 'FAIL' WHEN 4 THEN 'FINISH' ELSE 'KILL' END AS outcome,
       count(*) AS event_count, avg(u.avg_cpu_used) AS avg_cpu_used, avg(u.avg_memory_used) AS avg_memory_used
FROM task_events e JOIN ({TASK_MEAN_USAGE_SQL}) u ON e.job_id = u.job_id AND e.task_index = u.task_index
WHERE e.event_type IN (2, 3, 4, 5) GROUP BY 1
"""


REQUEST_USAGE_CORRELATION_SQL = f"""
SELECT greatest(-1.0, least(1.0, coalesce(covar_pop(cpu_request, avg_cpu_used)
         / nullif(stddev_pop(cpu_request) * stddev_pop(avg_cpu_used), 0), 0.0))) AS cpu_corr,
       greatest(-1.0, least(1.0, coalesce(covar_pop(memory_request, avg_memory_used)
         / nullif(stddev_pop(memory_request) * stddev_pop(avg_memory_used), 0), 0.0))) AS memory_corr
FROM ({REQUEST_VS_USAGE_SQL})
"""


def _fit_sql(resource: str, x: str, y: str) -> str:
    return f"""
SELECT '{resource}' AS resource,
       CASE WHEN var_pop({x}) > 0 THEN covar_pop({x}, {y}) / var_pop({x}) END AS slope,
       avg({y}) - CASE WHEN var_pop({x}) > 0 THEN covar_pop({x}, {y}) / var_pop({x}) END * avg({x}) AS intercept,
       CASE WHEN var_pop({x}) > 0 THEN pow(coalesce(covar_pop({x}, {y})
            / nullif(stddev_pop({x}) * stddev_pop({y}), 0), 0.0), 2) END AS r_squared,
       count(*) AS n_points
FROM ({REQUEST_VS_USAGE_SQL})"""


REQUEST_USAGE_REGRESSION_SQL = (_fit_sql("cpu", "cpu_request", "avg_cpu_used") + "\nUNION ALL\n"
                                + _fit_sql("memory", "memory_request", "avg_memory_used"))
