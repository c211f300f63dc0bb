"""Streaming analyses over arriving task and machine events.

Event time is the trace time in microseconds.  Windows are tumbling and
aligned at trace time 0, computed with the same integer arithmetic as the
batch analyses, so a stream that has seen the whole log gives exactly the
batch result.  Rows at the after-trace marker are removed before any
event-time logic; one of them would otherwise move a watermark past all real
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.expressions import ratio, time_bucket

AFTER_TRACE = 9223372036854775807
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def stamped_task_events(task_events: DataFrame) -> DataFrame:
    """Task events with ``event_time``, the timestamp ``time`` microseconds after the epoch."""
    return (task_events.filter(F.col("time") != AFTER_TRACE)
            .withColumn("event_time", F.timestamp_micros("time")))


def tasks_per_class_stream(task_events: DataFrame) -> DataFrame:
    """Running count of task events per scheduling class (complete output)."""
    return task_events.groupBy("scheduling_class").agg(F.count(F.lit(1)).alias("task_count"))


def windowed_eviction_rate_stream(task_events: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Eviction rate per class and tumbling window; no event is dropped as late."""
    ev = task_events.filter(F.col("time") != AFTER_TRACE)
    return (ev.groupBy(time_bucket("time", window_us).alias("window_start"), "scheduling_class")
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.count_if(F.col("event_type") == 2).alias("evicted_count"))
            .withColumn("eviction_rate", ratio("evicted_count", "total_count")))


def late_event_eviction_rate_stream(task_events: DataFrame, window: str = "1 hour",
                                    lateness: str = "2 hours") -> DataFrame:
    """Hourly eviction rate per class, emitted once when a window closes.

    The watermark trails the largest event time seen by ``lateness``; a
    window is emitted (append mode) when the watermark passes its end, and
    events arriving for an already closed window are dropped.  State is thus
    bounded by the windows still open.
    """
    ev = stamped_task_events(task_events).withWatermark("event_time", lateness)
    return (ev.groupBy(F.window("event_time", window).alias("w"), "scheduling_class")
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.count_if(F.col("event_type") == 2).alias("evicted_count"))
            .select(F.unix_micros(F.col("w.start")).alias("window_start"),
                    F.unix_micros(F.col("w.end")).alias("window_end"), "scheduling_class",
                    "total_count", "evicted_count",
                    ratio("evicted_count", "total_count").alias("eviction_rate")))


def failure_trend_stream(machine_events_2019: DataFrame, bucket_us: int = DAY_US,
                         lg_k: int = 14) -> DataFrame:
    """Daily failures (exact) and distinct failing machines (HLL sketch estimate).

    The sketch is the state kept per day: small while a day has few failing
    machines, at most 2^lg_k registers (about 0.8% relative error for the
    default), and mergeable across batches.
    """
    f = machine_events_2019.filter(F.col("type") == 2)
    return (f.groupBy(time_bucket("time", bucket_us).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("failure_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("machine_id", lg_k)).cast("double")
                 .alias("machines_estimate")))


# Once the whole log has arrived, the streams equal these batch statements.
WINDOWED_EVICTION_RATE_SQL = """
SELECT time - time % 3600000000 AS window_start, scheduling_class, count(*) AS total_count,
       count(*) FILTER (WHERE event_type = 2) AS evicted_count,
       CAST(count(*) FILTER (WHERE event_type = 2) AS DOUBLE) / count(*) AS eviction_rate
FROM task_events WHERE time <> 9223372036854775807 GROUP BY 1, 2
"""

TASK_EVENT_STREAM_INGEST_SQL = """
SELECT *, make_timestamp(time) AS event_time FROM task_events WHERE time <> 9223372036854775807
"""

STREAMING_TASKS_PER_CLASS_SQL = "SELECT scheduling_class, count(*) AS task_count FROM task_events GROUP BY 1"
