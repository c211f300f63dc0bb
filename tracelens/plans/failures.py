"""Newer-trace machine failures: gaps, histogram, quantiles, rankings, trends, repairs.

A machine event of type 2 is a removal, which the analyses treat as a
failure; type 1 adds a machine back.  Times are microseconds, so durations
are divided by 1,000,000 to give seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.codes import EVENT_2019, INSTANCE_EVENT_CODE_SQL, instance_event_code
from tracelens.functions.expressions import ratio, row_digest, time_bucket
from tracelens.operators.intervals import around_moments
from tracelens.operators.running import running
from tracelens.operators.sequence import HOUR_US, transitions, with_neighbor
from tracelens.operators.stats import approx_quantiles, histogram, top_k

FAILURE, ADD = 2, 1
US_PER_SECOND = 1_000_000
DAY_US = 86_400_000_000
HISTOGRAM_BINS = 50


def failures(machine_events_2019: DataFrame) -> DataFrame:
    return machine_events_2019.filter(F.col("type") == FAILURE)


def time_between_failures(machine_events_2019: DataFrame,
                          ticks_per_unit: float = US_PER_SECOND) -> DataFrame:
    """Time since the same machine's previous failure, repair time included.

    Other event types are removed before the gaps are taken; each machine's
    first failure has no gap and gives no row.  An exact repeated failure row
    gives a gap of 0.
    """
    f = failures(machine_events_2019).select("machine_id", "time")
    prev = with_neighbor(f, ["machine_id"], ["time"], {"prev_time": "time"}, "prev")
    return (prev.filter(F.col("prev_time").isNotNull())
            .select("machine_id", "time",
                    ((F.col("time") - F.col("prev_time")).cast("double") / F.lit(float(ticks_per_unit)))
                    .alias("time_to_failure")))


TIME_BETWEEN_FAILURES_SQL = """
SELECT machine_id, time, CAST(time - prev_time AS DOUBLE) / 1000000.0 AS time_to_failure
FROM (SELECT machine_id, time, lag(time) OVER (PARTITION BY machine_id ORDER BY time) AS prev_time
      FROM machine_events_2019 WHERE type = 2)
WHERE prev_time IS NOT NULL
"""


def failure_gap_histogram(machine_events_2019: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of the times between failures, empty bins included."""
    return histogram(time_between_failures(machine_events_2019), "time_to_failure", bins)


FAILURE_GAP_HISTOGRAM_SQL = f"""
WITH v AS (SELECT time_to_failure AS x FROM ({TIME_BETWEEN_FAILURES_SQL})),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v
      HAVING count(*) > 0),
c AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 50.0)), 49) AS INTEGER) AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 50.0) AS lower,
       lo + (g.bin + 1) * ((hi - lo) / 50.0) AS upper, coalesce(c.n, 0) AS frequency
FROM b, (SELECT range AS bin FROM range(50)) g LEFT JOIN c ON c.bin = g.bin
"""


def failure_gap_quantiles(machine_events_2019: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the times between failures."""
    return approx_quantiles(time_between_failures(machine_events_2019), "time_to_failure",
                            [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def failure_counts(machine_events_2019: DataFrame) -> DataFrame:
    return failures(machine_events_2019).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("failure_count"))


def top_failing_machines(machine_events_2019: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` machines with most failures (ties by ascending machine id)."""
    return top_k(failure_counts(machine_events_2019),
                 [F.col("failure_count").desc(), F.col("machine_id").asc()], k)


TOP_FAILING_MACHINES_SQL = """
SELECT machine_id, count(*) AS failure_count FROM machine_events_2019 WHERE type = 2
GROUP BY machine_id ORDER BY failure_count DESC, machine_id ASC LIMIT 20
"""


def failure_trend(machine_events_2019: DataFrame, bucket_us: int = DAY_US) -> DataFrame:
    """Failures and distinct failing machines per time bucket (default: per day)."""
    return (failures(machine_events_2019)
            .groupBy(time_bucket("time", bucket_us).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("failure_count"),
                 F.count_distinct("machine_id").alias("machines_affected")))


FAILURE_TREND_SQL = """
SELECT time - time % 86400000000 AS bucket_start, count(*) AS failure_count,
       count(DISTINCT machine_id) AS machines_affected
FROM machine_events_2019 WHERE type = 2 GROUP BY 1
"""


def machine_failure_rate(machine_events_2019: DataFrame) -> DataFrame:
    """Failures as a fraction of each machine's events."""
    return (machine_events_2019.groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_if(F.col("type") == FAILURE).alias("failure_count"))
            .withColumn("failure_rate", ratio("failure_count", "total_events")))


MACHINE_FAILURE_RATE_SQL = """
SELECT machine_id, count(*) AS total_events, count(*) FILTER (WHERE type = 2) AS failure_count,
       CAST(count(*) FILTER (WHERE type = 2) AS DOUBLE) / count(*) AS failure_rate
FROM machine_events_2019 GROUP BY machine_id
"""


def machine_repair_times(machine_events_2019: DataFrame) -> DataFrame:
    """For each failure directly followed by an add, how long the machine stayed out."""
    ev = machine_events_2019.select("machine_id", "time", "type")
    back = transitions(ev, ["machine_id"], ["time", "type"], "type", "time", FAILURE, ADD)
    return back.select("machine_id", F.col("time").alias("failed_at"), F.col("next_time").alias("back_at"),
                       ((F.col("next_time") - F.col("time")).cast("double") / F.lit(float(US_PER_SECOND)))
                       .alias("repair_seconds"))


MACHINE_REPAIR_TIMES_SQL = """
SELECT machine_id, time AS failed_at, back_at, CAST(back_at - time AS DOUBLE) / 1000000.0 AS repair_seconds
FROM (SELECT machine_id, time, type, lead(time) OVER w AS back_at, lead(type) OVER w AS next_type
      FROM machine_events_2019 WINDOW w AS (PARTITION BY machine_id ORDER BY time, type))
WHERE type = 2 AND next_type = 1
"""


def machine_capacity_2019(machine_events_2019: DataFrame) -> DataFrame:
    """Distinct machines per recorded (cpus, memory) capacity."""
    cap = machine_events_2019.filter(F.col("capacity.cpus").isNotNull()
                                     & F.col("capacity.memory").isNotNull())
    return (cap.groupBy(F.col("capacity.cpus").alias("cpus"), F.col("capacity.memory").alias("memory"))
            .agg(F.count_distinct("machine_id").alias("machine_count")))


MACHINE_CAPACITY_2019_SQL = """
SELECT capacity.cpus AS cpus, capacity.memory AS memory, count(DISTINCT machine_id) AS machine_count
FROM machine_events_2019 WHERE capacity.cpus IS NOT NULL AND capacity.memory IS NOT NULL
GROUP BY 1, 2
"""


def machine_failure_impact(machine_events_2019: DataFrame, instance_usage: DataFrame,
                           instance_events: DataFrame) -> DataFrame:
    """Per failure: the instances running on the machine, those it interrupted, and the CPU time those lost.

    An instance is interrupted if the next end after the failure is anything
    but a finish.  It loses all CPU time it had used on that machine until then.
    """
    instance = ["collection_id", "instance_index"]
    here = ["machine_id", *instance]
    failed = failures(machine_events_2019).select("machine_id", F.col("time").alias("failed_at")).distinct()
    cpus = F.col("average_usage.cpus")
    usage = (instance_usage.select(*here, "start_time", "end_time", cpus.alias("cpus"), row_digest(instance_usage).alias("__row"))
             .join(failed.select("machine_id").distinct(), "machine_id", "left_semi").distinct())

    # Instances with a measurement around the failure, and what they used within it up to then.
    hit = (around_moments(failed, usage, ["machine_id"], "failed_at", "start_time", "end_time")
           .groupBy(*here, "failed_at").agg(F.sum(F.col("cpus") * (F.col("failed_at") - F.col("start_time"))).alias("current")))

    # Ends and failures on one time line per instance; the least end from a failure on is the next one.
    code = instance_event_code("type")
    ends = (instance_events.where(code.between(EVENT_2019["EVICT"], EVENT_2019["LOST"]))
            .select(*instance, "time", code.alias("code"), F.lit(None).cast("bigint").alias("machine_id")).distinct())
    asked = hit.select(*instance, F.col("failed_at").alias("time"), F.lit(None).cast("int").alias("code"), "machine_id")
    next_end = F.when(F.col("code").isNotNull(), F.struct("time", "code"))
    followed = running(ends.unionByName(asked), instance, "time", {"next_end": ("min", next_end)}, backward=True)
    interrupted = followed.where(F.col("code").isNull() & (F.col("next_end.code") != EVENT_2019["FINISH"])).select(
        *here, F.col("time").alias("failed_at"))

    # Measurements that were over by the failure, added up along each instance's stay on the machine.
    done = F.col("cpus") * (F.col("end_time") - F.col("start_time"))
    past = usage.where(F.col("end_time") > F.col("start_time")).select(
        *here, F.col("end_time").alias("time"), done.alias("used"), F.lit(False).alias("asks"))
    stays = past.join(interrupted.select(*here).distinct(), here, "left_semi").unionByName(
        interrupted.select(*here, F.col("failed_at").alias("time"), F.lit(None).cast("double").alias("used"),
                           F.lit(True).alias("asks")))
    lost = running(stays, here, "time", {"past": ("sum", F.col("used"))}).where("asks").select(
        *here, F.col("time").alias("failed_at"), "past", F.lit(1).alias("interrupted"))

    per_failure = hit.join(lost, [*here, "failed_at"], "left").groupBy("machine_id", "failed_at").agg(
        F.count(F.lit(1)).alias("instances_running"), F.count("interrupted").alias("instances_interrupted"),
        F.sum(F.when(F.col("interrupted") == 1, F.coalesce("past", F.lit(0.0)) + F.coalesce("current", F.lit(0.0)))).alias("lost"))
    return failed.join(per_failure, ["machine_id", "failed_at"], "left").select(
        "machine_id", "failed_at", F.coalesce("instances_running", F.lit(0)).alias("instances_running"),
        F.coalesce("instances_interrupted", F.lit(0)).alias("instances_interrupted"),
        (F.coalesce("lost", F.lit(0.0)) / HOUR_US).alias("cpu_hours_lost"))


MACHINE_FAILURE_IMPACT_SQL = f"""
WITH failed AS (SELECT DISTINCT machine_id, time AS failed_at FROM machine_events_2019 WHERE type = 2),
usage AS (SELECT DISTINCT * FROM instance_usage),
hit AS (
  SELECT DISTINCT f.machine_id, failed_at, collection_id, instance_index FROM failed f
  JOIN usage u ON u.machine_id = f.machine_id AND start_time <= failed_at AND failed_at < end_time),
ends AS (SELECT * FROM (SELECT collection_id, instance_index, time, {INSTANCE_EVENT_CODE_SQL} AS code FROM instance_events) WHERE code BETWEEN 4 AND 8),
next_end AS (
  SELECT h.machine_id, failed_at, h.collection_id, h.instance_index, code,
         row_number() OVER (PARTITION BY h.machine_id, failed_at, h.collection_id, h.instance_index ORDER BY time, code) AS place
  FROM hit h LEFT JOIN ends e ON h.collection_id = e.collection_id AND h.instance_index = e.instance_index AND time >= failed_at),
lost AS (
  SELECT n.machine_id, failed_at, sum(average_usage.cpus * (least(end_time, failed_at) - start_time) / 3600000000.0) AS hours
  FROM next_end n JOIN usage u ON u.machine_id = n.machine_id AND u.collection_id = n.collection_id AND u.instance_index = n.instance_index
  WHERE place = 1 AND code <> 6 AND start_time < failed_at GROUP BY 1, 2),
counts AS (
  SELECT machine_id, failed_at, count(*) AS running, count(*) FILTER (WHERE code <> 6) AS interrupted
  FROM next_end WHERE place = 1 GROUP BY 1, 2)
SELECT f.machine_id, f.failed_at, coalesce(running, 0) AS instances_running, coalesce(interrupted, 0) AS instances_interrupted,
       coalesce(hours, 0) AS cpu_hours_lost
FROM failed f LEFT JOIN counts c ON f.machine_id = c.machine_id AND f.failed_at = c.failed_at
LEFT JOIN lost l ON f.machine_id = l.machine_id AND f.failed_at = l.failed_at
"""
