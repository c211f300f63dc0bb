"""Newer-trace collections (jobs and alloc sets) and their instances.

Instance event codes arrive as raw text, mixing digits and upper-case labels;
:func:`tracelens.functions.codes.instance_event_code` turns both into one
integer code.  Usage members are read from the nested ``average_usage`` and
``maximum_usage`` structs, which Parquet scans prune to the members used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.codes import (
    EVENT_2019, INSTANCE_EVENT_CODE_SQL, instance_event_code, instance_event_label, is_label_text)
from tracelens.operators.graph import longest_chain, root_ancestors
from tracelens.operators.stats import density_grid

INSTANCE = ["collection_id", "instance_index"]
FAIL, FINISH = 5, 6
OUTCOMES = {"FINISH": FINISH, "FAIL": FAIL}


def collection_utilization(instance_usage: DataFrame, peak_from: str = "average_usage") -> DataFrame:
    """Mean and peak CPU and memory per collection.

    Means come from ``average_usage``; peaks by default are the largest
    period average, or the recorded maxima with ``peak_from='maximum_usage'``.
    """
    avg_u, peak_u = F.col("average_usage"), F.col(peak_from)
    return instance_usage.groupBy("collection_id").agg(
        F.avg(avg_u.getField("cpus")).alias("avg_cpu"),
        F.max(peak_u.getField("cpus")).alias("peak_cpu"),
        F.avg(avg_u.getField("memory")).alias("avg_memory"),
        F.max(peak_u.getField("memory")).alias("peak_memory"))


_UTILIZATION_TEMPLATE = """
SELECT collection_id, avg(average_usage.cpus) AS avg_cpu, max({p}.cpus) AS peak_cpu,
       avg(average_usage.memory) AS avg_memory, max({p}.memory) AS peak_memory
FROM instance_usage GROUP BY collection_id
"""
COLLECTION_UTILIZATION_SQL = _UTILIZATION_TEMPLATE.format(p="average_usage")
COLLECTION_PEAK_UTILIZATION_SQL = _UTILIZATION_TEMPLATE.format(p="maximum_usage")


def collection_utilization_density(instance_usage: DataFrame, x_step: float = 0.001,
                                   y_step: float = 0.001) -> DataFrame:
    """Grid counts of collections by average CPU (x) and average memory (y)."""
    return density_grid(collection_utilization(instance_usage), "avg_cpu", "avg_memory", x_step, y_step)


COLLECTION_UTILIZATION_DENSITY_SQL = f"""
SELECT CAST(floor(avg_cpu / 0.001) AS BIGINT) AS x_bin, CAST(floor(avg_memory / 0.001) AS BIGINT) AS y_bin,
       count(*) AS point_count
FROM ({COLLECTION_UTILIZATION_SQL}) WHERE avg_cpu IS NOT NULL AND avg_memory IS NOT NULL GROUP BY 1, 2
"""


def with_event_code(instance_events: DataFrame) -> DataFrame:
    """Add the integer ``code`` of each instance event's type text."""
    return instance_events.withColumn("code", instance_event_code("type"))


def instance_outcome_counts(instance_events: DataFrame) -> DataFrame:
    """Instance event rows per normalised code, and how many were written as labels."""
    ev = instance_events.select(instance_event_code("type").alias("code"),
                                is_label_text("type").alias("is_label"))
    return ev.groupBy("code").agg(F.count(F.lit(1)).alias("event_count"),
                                  F.count_if("is_label").alias("labelled_count")).select(
        "code", instance_event_label("code").alias("label"), "event_count", "labelled_count")


def cpu_by_outcome(instance_events: DataFrame, instance_usage: DataFrame,
                   outcomes: tuple[str, ...] = ("FINISH", "FAIL"), dedupe_events: bool = False) -> DataFrame:
    """Mean CPU of usage rows paired with finish and fail events, per outcome and collection.

    Every kept event row pairs with every usage row of its instance (an
    instance failing twice weighs double), unless ``dedupe_events`` counts
    each (instance, outcome) once.  The many-to-many join is never built:
    usage is reduced to (sum, count) per instance and events to a count per
    (instance, outcome), and sum(n * sum) / sum(n * count) is the mean over
    all pairs.
    """
    codes = {OUTCOMES[o]: o for o in outcomes}
    ev = with_event_code(instance_events).filter(F.col("code").isin(*codes))
    label = F.when(F.col("code") == FAIL, "FAIL").otherwise("FINISH")
    per_event = ev.groupBy(*INSTANCE, label.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    if dedupe_events:
        per_event = per_event.withColumn("n", F.lit(1).cast("bigint"))
    per_usage = instance_usage.groupBy(*INSTANCE).agg(
        F.sum(F.col("average_usage.cpus")).alias("s"),
        F.count(F.col("average_usage.cpus")).alias("c"))
    return (per_event.join(per_usage, INSTANCE)
            .groupBy("outcome", "collection_id")
            .agg(F.try_divide(F.sum(F.col("n") * F.col("s")),
                              F.sum(F.col("n") * F.col("c")).cast("double")).alias("avg_cpu")))


CPU_BY_OUTCOME_SQL = f"""
WITH e AS (SELECT collection_id, instance_index, {INSTANCE_EVENT_CODE_SQL} AS code FROM instance_events)
SELECT CASE e.code WHEN 5 THEN 'FAIL' ELSE 'FINISH' END AS outcome, e.collection_id,
       avg(u.average_usage.cpus) AS avg_cpu
FROM e JOIN instance_usage u ON e.collection_id = u.collection_id AND e.instance_index = u.instance_index
WHERE e.code IN (5, 6) GROUP BY 1, 2
"""

CPU_BY_OUTCOME_DEDUPED_SQL = f"""
WITH e AS (SELECT DISTINCT collection_id, instance_index, {INSTANCE_EVENT_CODE_SQL} AS code FROM instance_events)
SELECT CASE e.code WHEN 5 THEN 'FAIL' ELSE 'FINISH' END AS outcome, e.collection_id,
       avg(u.average_usage.cpus) AS avg_cpu
FROM e JOIN instance_usage u ON e.collection_id = u.collection_id AND e.instance_index = u.instance_index
WHERE e.code IN (5, 6) GROUP BY 1, 2
"""

INSTANCE_OUTCOME_COUNTS_SQL = f"""
WITH e AS (SELECT {INSTANCE_EVENT_CODE_SQL} AS code,
                  NOT regexp_full_match(regexp_replace(type, '^\\s+|\\s+$', '', 'g'), '[0-9]+') AND upper(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) IN
                  ('SUBMIT','QUEUE','ENABLE','SCHEDULE','EVICT','FAIL','FINISH','KILL','LOST',
                   'UPDATE_PENDING','UPDATE_RUNNING') AS is_label
           FROM instance_events)
SELECT code, CASE WHEN code BETWEEN 0 AND 10 THEN
         ['SUBMIT','QUEUE','ENABLE','SCHEDULE','EVICT','FAIL','FINISH','KILL','LOST',
          'UPDATE_PENDING','UPDATE_RUNNING'][code + 1] END AS label,
       count(*) AS event_count, count(*) FILTER (WHERE is_label) AS labelled_count
FROM e GROUP BY code
"""


def instance_request_vs_usage(instance_events: DataFrame, instance_usage: DataFrame) -> DataFrame:
    """Each distinct request of an instance beside its mean used CPU and memory."""
    req = (instance_events.select(*INSTANCE, F.col("resource_request.cpus").alias("cpu_request"),
                                  F.col("resource_request.memory").alias("memory_request"))
           .dropna(subset=["cpu_request", "memory_request"]).distinct())
    use = (instance_usage.groupBy(*INSTANCE).agg(
        F.avg("average_usage.cpus").alias("avg_cpu_used"),
        F.avg("average_usage.memory").alias("avg_memory_used"))
        .dropna(subset=["avg_cpu_used", "avg_memory_used"]))
    return req.join(use, INSTANCE).select(*INSTANCE, "cpu_request", "avg_cpu_used",
                                          "memory_request", "avg_memory_used")


INSTANCE_REQUEST_VS_USAGE_SQL = """
SELECT r.collection_id, r.instance_index, r.cpu_request, u.avg_cpu_used, r.memory_request, u.avg_memory_used
FROM (SELECT DISTINCT collection_id, instance_index, resource_request.cpus AS cpu_request,
             resource_request.memory AS memory_request FROM instance_events) r
JOIN (SELECT collection_id, instance_index, avg(average_usage.cpus) AS avg_cpu_used,
             avg(average_usage.memory) AS avg_memory_used FROM instance_usage
      GROUP BY collection_id, instance_index) u
  ON r.collection_id = u.collection_id AND r.instance_index = u.instance_index
WHERE r.cpu_request IS NOT NULL AND r.memory_request IS NOT NULL
  AND u.avg_cpu_used IS NOT NULL AND u.avg_memory_used IS NOT NULL
"""


def _latest_parent():
    """The parent id of a collection's latest row that has one, the greatest of several."""
    return F.max(F.when(F.col("parent_collection_id").isNotNull(), F.struct("time", "parent_collection_id")))


def collection_ancestry_depth(collection_events: DataFrame) -> DataFrame:
    """Root ancestor and depth of every collection along parent links.

    A collection's parent is the parent id of its latest row that has one
    (ties: the greatest id).  Links to ids that are not collections of the
    table end the walk.  Collections on or leading into a cycle get NULLs.
    """
    parents = collection_events.groupBy("collection_id").agg(_latest_parent().alias("p"))
    links = parents.select(F.col("collection_id").alias("node"),
                           F.col("p.parent_collection_id").alias("parent"))
    walked = root_ancestors(links, "node", "parent")
    return walked.select(F.col("node").alias("collection_id"), "root_id", "depth")


def collection_dependency_depth(collection_events: DataFrame) -> DataFrame:
    """Longest chain of start-after dependencies behind every collection.

    Dependencies are the union of a collection's start-after lists, limited
    to ids that are collections of the table.  NULL depth on or behind a cycle.
    """
    nodes = collection_events.select(F.col("collection_id").alias("node")).distinct()
    edges = (collection_events
             .select(F.col("collection_id").alias("node"),
                     F.explode("start_after_collection_ids").alias("dep"))
             .filter(F.col("dep").isNotNull())
             .join(nodes.select(F.col("node").alias("dep")), "dep", "left_semi"))
    chained = longest_chain(nodes, edges, "node", "dep")
    return chained.select(F.col("node").alias("collection_id"), "dependency_count", "depth")


def parent_end_cascade(collection_events: DataFrame, parts: int = 16) -> DataFrame:
    """What became of the children that still ran when their parent ended.

    Children meet their parent in ``parts`` groups, so that one parent with
    very many of them does not fill a task; each group sends one row on.
    """
    terminal = F.col("type").between(EVENT_2019["EVICT"], EVENT_2019["LOST"])
    lives = collection_events.groupBy("collection_id").agg(
        F.min("time").alias("started_at"), F.max(F.when(terminal, F.struct("time", "type"))).alias("end"),
        _latest_parent().getField("parent_collection_id").alias("parent_id"))
    children = lives.where(F.col("parent_id") != F.col("collection_id")).select(
        "parent_id", "started_at", F.col("end").alias("own_end"),
        F.pmod(F.xxhash64("collection_id"), F.lit(parts)).alias("part"))
    parents = lives.where(F.col("end").isNotNull()).select(
        F.col("collection_id").alias("parent_id"), F.col("end.time").alias("ended_at"), F.col("end.type").alias("end_type"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"))
    running = (F.col("started_at") <= F.col("ended_at")) & (
        F.col("own_end").isNull() | (F.col("own_end.time") >= F.col("ended_at")))
    grouped = children.join(parents, ["parent_id", "part"]).groupBy("parent_id", "part", "ended_at", "end_type").agg(
        F.count(F.lit(1)).alias("child_count"), F.count_if(running).alias("open_children"),
        F.count_if(running & (F.col("own_end.type") == EVENT_2019["KILL"])).alias("killed_children"),
        F.max(F.when(running, F.col("own_end.time"))).alias("last_end"))
    return grouped.groupBy("parent_id", "ended_at", "end_type").agg(
        *[F.sum(c).alias(c) for c in ("child_count", "open_children", "killed_children")],
        ((F.max("last_end") - F.col("ended_at")) / 1_000_000).alias("cleanup_seconds"))


PARENT_END_CASCADE_SQL = """
WITH latest AS (
  SELECT collection_id, parent_collection_id, row_number() OVER (PARTITION BY collection_id ORDER BY time DESC, parent_collection_id DESC) AS place
  FROM collection_events WHERE parent_collection_id IS NOT NULL),
ends AS (
  SELECT collection_id, time, type, row_number() OVER (PARTITION BY collection_id ORDER BY time DESC, type DESC) AS place
  FROM collection_events WHERE type BETWEEN 4 AND 8),
lives AS (
  SELECT s.collection_id, s.started_at, e.time AS ended_at, e.type AS end_type, l.parent_collection_id AS parent_id
  FROM (SELECT collection_id, min(time) AS started_at FROM collection_events GROUP BY 1) s
  LEFT JOIN ends e ON e.collection_id = s.collection_id AND e.place = 1
  LEFT JOIN latest l ON l.collection_id = s.collection_id AND l.place = 1),
pairs AS (
  SELECT p.collection_id AS parent_id, p.ended_at, p.end_type, c.ended_at AS own_end, c.end_type AS own_type,
         c.started_at <= p.ended_at AND (c.ended_at IS NULL OR c.ended_at >= p.ended_at) AS running
  FROM lives p JOIN lives c ON c.parent_id = p.collection_id AND c.collection_id <> p.collection_id
  WHERE p.ended_at IS NOT NULL)
SELECT parent_id, ended_at, end_type, count(*) AS child_count, count(*) FILTER (WHERE running) AS open_children,
       count(*) FILTER (WHERE running AND own_type = 7) AS killed_children,
       (max(own_end) FILTER (WHERE running) - ended_at) / 1000000.0 AS cleanup_seconds
FROM pairs GROUP BY 1, 2, 3
"""
