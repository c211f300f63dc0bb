"""Older-trace machine analyses: capacity, outages, lost capacity, inventory.

A machine's log has one row per state change: 0 added, 1 removed, 2 capacity
update.  Rows of a machine are ordered by (time, event_type, cpus), all
numeric and ascending with NULL first; rows equal in all three are
interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.expressions import percent
from tracelens.operators.sequence import state_intervals, transitions

ORDER = ("time", "event_type", "cpus")
REMOVED, ADDED = 1, 0


# ---------------------------------------------------------------- capacity

def machine_capacity_distribution(machine_events: DataFrame, distinct: bool = True) -> DataFrame:
    """Machines per CPU capacity; a resized machine counts under every capacity it had.

    ``distinct=False`` counts event rows instead (the undeduplicated variant).
    """
    rows = machine_events.filter(F.col("cpus").isNotNull())
    if distinct:
        return (rows.groupBy(F.col("cpus").alias("cpu_capacity"))
                .agg(F.count_distinct("machine_id").alias("machine_count")))
    return rows.groupBy(F.col("cpus").alias("cpu_capacity")).agg(F.count(F.lit(1)).alias("event_count"))


MACHINE_CAPACITY_DISTRIBUTION_SQL = """
SELECT cpus AS cpu_capacity, count(DISTINCT machine_id) AS machine_count
FROM machine_events WHERE cpus IS NOT NULL GROUP BY cpus
"""

CAPACITY_EVENT_DISTRIBUTION_SQL = """
SELECT cpus AS cpu_capacity, count(*) AS event_count
FROM machine_events WHERE cpus IS NOT NULL GROUP BY cpus
"""


# ---------------------------------------------------------------- outages

def _complete(machine_events: DataFrame) -> DataFrame:
    return machine_events.dropna(subset=["time", "machine_id", "event_type", "cpus"])


def machine_state_intervals(machine_events: DataFrame) -> DataFrame:
    """Every machine event with the machine's next event and the time until it."""
    ev = machine_events.select("machine_id", "time", "event_type", "cpus")
    return (state_intervals(ev, ["machine_id"], "time", "event_type", tiebreak=["cpus"])
            .withColumnRenamed("next_state", "next_event_type"))


MACHINE_STATE_INTERVALS_SQL = """
SELECT machine_id, time, event_type, cpus, next_time, next_event_type, next_time - time AS duration
FROM (SELECT machine_id, time, event_type, cpus,
             lead(time) OVER w AS next_time, lead(event_type) OVER w AS next_event_type
      FROM machine_events
      WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type, cpus NULLS FIRST))
"""


def downtime_intervals(machine_events: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Each removal directly followed by a return: when, how long, and CPU-time lost.

    With ``drop_incomplete`` (the default) rows lacking time, id, type or cpus
    are removed before ordering, so a capacity-less row inside an outage does
    not break it; otherwise such rows stay in the sequence and a removal with
    unknown cpus loses an unknown (NULL) amount.
    """
    ev = (_complete(machine_events) if drop_incomplete else machine_events).select(
        "machine_id", "time", "event_type", "cpus")
    outages = transitions(ev, ["machine_id"], list(ORDER), "event_type", "time", REMOVED, ADDED)
    duration = F.col("next_time") - F.col("time")
    return outages.select("machine_id", F.col("time").alias("down_at"), F.col("next_time").alias("up_at"),
                          duration.alias("downtime"),
                          (duration.cast("double") * F.col("cpus")).alias("capacity_lost"))


_DOWNTIME_TEMPLATE = """
SELECT machine_id, time AS down_at, next_time AS up_at, next_time - time AS downtime,
       CAST(next_time - time AS DOUBLE) * cpus AS capacity_lost
FROM (SELECT machine_id, time, event_type, cpus,
             lead(time) OVER w AS next_time, lead(event_type) OVER w AS next_event_type
      FROM machine_events {where}
      WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type, cpus NULLS FIRST))
WHERE event_type = 1 AND next_event_type = 0
"""
_COMPLETE = ("WHERE time IS NOT NULL AND machine_id IS NOT NULL AND event_type IS NOT NULL "
             "AND cpus IS NOT NULL")
DOWNTIME_INTERVALS_SQL = _DOWNTIME_TEMPLATE.format(where=_COMPLETE)
DOWNTIME_INTERVALS_RAW_SQL = _DOWNTIME_TEMPLATE.format(where="")


def capacity_lost(machine_events: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Share of machine CPU-time lost to outages, over the whole log, in one pass.

    available_capacity sums (next time - time) * cpus over every pair of
    consecutive events of a machine (its last event adds nothing, outages
    count as available); lost_capacity sums the same terms over removal ->
    return pairs.  Both sums come from one window and one aggregation.  This
    is a share of the time the machines were observed, not of whole-trace
    capacity.
    """
    ev = (_complete(machine_events) if drop_incomplete else machine_events).select(
        "machine_id", "time", "event_type", "cpus")
    # copies of a row border each other with zero duration, so they add nothing
    # to either sum and each distinct row is taken once
    seq = state_intervals(ev, ["machine_id"], "time", "event_type", tiebreak=["cpus"], copies="drop")
    term = F.col("duration").cast("double") * F.col("cpus")
    outage = (F.col("event_type") == REMOVED) & (F.col("next_state") == ADDED)
    sums = seq.agg(F.coalesce(F.sum(F.when(outage, term)), F.lit(0.0)).alias("lost_capacity"),
                   F.coalesce(F.sum(term), F.lit(0.0)).alias("available_capacity"))
    return sums.withColumn("pct_lost", percent("lost_capacity", "available_capacity"))


_CAPACITY_TEMPLATE = """
SELECT lost_capacity, available_capacity,
       CASE WHEN available_capacity <> 0 THEN 100.0 * lost_capacity / available_capacity END AS pct_lost
FROM (SELECT coalesce(sum(CASE WHEN event_type = 1 AND next_event_type = 0
                               THEN CAST(next_time - time AS DOUBLE) * cpus END), 0.0) AS lost_capacity,
             coalesce(sum(CAST(next_time - time AS DOUBLE) * cpus), 0.0) AS available_capacity
      FROM (SELECT time, event_type, cpus, lead(time) OVER w AS next_time,
                   lead(event_type) OVER w AS next_event_type
            FROM machine_events {where}
            WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type, cpus NULLS FIRST)))
"""
CAPACITY_LOST_SQL = _CAPACITY_TEMPLATE.format(where=_COMPLETE)
CAPACITY_LOST_RAW_SQL = _CAPACITY_TEMPLATE.format(where="")


# ---------------------------------------------------------------- inventory

def machine_current_state(machine_events: DataFrame) -> DataFrame:
    """Each machine's state and capacity after its whole log, by aggregation.

    The latest row (in the machine order) decides the state: 'down' after a
    removal, else 'up'.  cpus and memory come from the latest row carrying
    each.  Computed with max-by aggregates, so it combines map-side and a
    machine with a very long log costs no more than any other.  Also takes a
    log joined by :func:`add_machine_events`.
    """
    order = F.struct("time", "event_type", "cpus")
    events = F.sum("copies") if "copies" in machine_events.columns else F.count(F.lit(1))
    return (machine_events.groupBy("machine_id").agg(
        F.max(order).alias("last"),
        F.max_by("cpus", F.when(F.col("cpus").isNotNull(), order)).alias("cpus"),
        F.max_by("memory", F.when(F.col("memory").isNotNull(),
                                  F.struct("time", "event_type", "cpus", "memory"))).alias("memory"),
        events.alias("event_count"))
        .select("machine_id",
                F.when(F.col("last.event_type") == REMOVED, "down").otherwise("up").alias("state"),
                F.col("last.time").alias("last_event_time"), "cpus", "memory", "event_count"))


MACHINE_CURRENT_STATE_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id
                               ORDER BY time DESC, event_type DESC, cpus DESC NULLS LAST) AS rn
  FROM machine_events),
c AS (
  SELECT machine_id, cpus, row_number() OVER (PARTITION BY machine_id
                               ORDER BY time DESC, event_type DESC, cpus DESC) AS rn
  FROM machine_events WHERE cpus IS NOT NULL),
m AS (
  SELECT machine_id, memory, row_number() OVER (PARTITION BY machine_id
                               ORDER BY time DESC, event_type DESC, cpus DESC NULLS LAST, memory DESC) AS rn
  FROM machine_events WHERE memory IS NOT NULL),
n AS (SELECT machine_id, count(*) AS event_count FROM machine_events GROUP BY machine_id)
SELECT o.machine_id, CASE WHEN o.event_type = 1 THEN 'down' ELSE 'up' END AS state,
       o.time AS last_event_time, c.cpus, m.memory, n.event_count
FROM o JOIN n ON o.machine_id = n.machine_id
LEFT JOIN c ON c.machine_id = o.machine_id AND c.rn = 1
LEFT JOIN m ON m.machine_id = o.machine_id AND m.rn = 1
WHERE o.rn = 1
"""


def add_machine_events(known: DataFrame | None, machine_events: DataFrame) -> DataFrame:
    """Add a piece of the machine log to the rows ``known`` from earlier pieces.

    Returns distinct rows with the number of their copies.  Pieces may come in
    any order, overlap and be repeated: a row known from several pieces keeps
    its largest number of copies, so only copies of one row that are spread
    over pieces count as the same event.
    """
    row = ["machine_id", "time", "event_type", "cpus", "memory"]
    counted = machine_events.groupBy(*row).agg(F.count(F.lit(1)).alias("copies"))
    if known is None:
        return counted
    return known.unionByName(counted).groupBy(*row).agg(F.max("copies").alias("copies"))


def machine_attribute_current(machine_attributes: DataFrame) -> DataFrame:
    """Current value of every (machine, attribute) from the attribute change log.

    Among the rows at the latest time of a pair, a deletion wins (no row);
    otherwise the greatest value in binary order, NULL only if all are NULL.
    One aggregation: struct maxima compare time first, then the flag/value.
    """
    ev = machine_attributes
    return (ev.groupBy("machine_id", "attribute_name").agg(
        F.max(F.struct("time", F.col("attribute_deleted").cast("int").alias("d"))).alias("del"),
        F.max(F.struct("time", F.col("attribute_value").alias("v"))).alias("val"))
        .filter(F.col("del.d").isNull() | (F.col("del.d") == 0))
        .select("machine_id", "attribute_name", F.col("val.v").alias("attribute_value"),
                F.col("del.time").alias("updated_at")))


MACHINE_ATTRIBUTE_CURRENT_SQL = """
WITH latest AS (
  SELECT a.* FROM machine_attributes a
  JOIN (SELECT machine_id, attribute_name, max(time) AS t FROM machine_attributes
        GROUP BY machine_id, attribute_name) m
    ON a.machine_id = m.machine_id AND a.attribute_name = m.attribute_name AND a.time = m.t)
SELECT machine_id, attribute_name, max(attribute_value) AS attribute_value, max(time) AS updated_at
FROM latest GROUP BY machine_id, attribute_name
HAVING NOT bool_or(coalesce(attribute_deleted, false))
"""


def add_attribute_changes(known: DataFrame | None, machine_attributes: DataFrame) -> DataFrame:
    """Add a piece of the attribute change log to what is ``known`` from earlier pieces.

    Returns the latest change of every (machine, attribute), deletions
    included, in the columns of the log.  A deleted attribute thus stays
    deleted when an older piece follows; order and repetition of pieces do
    not matter.
    """
    columns = ["machine_id", "attribute_name", "time", "attribute_value", "attribute_deleted"]
    changes = machine_attributes.select(*columns)
    if known is not None:
        changes = known.select(*columns).unionByName(changes)
    return (changes.groupBy("machine_id", "attribute_name").agg(
        F.max(F.struct("time", "attribute_value")).alias("latest"),
        F.max(F.struct("time", "attribute_deleted")).alias("deletion"))
        .select("machine_id", "attribute_name", "latest.time", "latest.attribute_value", "deletion.attribute_deleted"))


def machine_attribute_coverage(machine_attributes: DataFrame) -> DataFrame:
    """Per attribute name: machines carrying it now, distinct current values, NULL values."""
    cur = machine_attribute_current(machine_attributes)
    return cur.groupBy("attribute_name").agg(
        F.count_distinct("machine_id").alias("machine_count"),
        F.count_distinct("attribute_value").alias("distinct_values"),
        F.count_if(F.col("attribute_value").isNull()).alias("null_values"))


MACHINE_ATTRIBUTE_COVERAGE_SQL = f"""
SELECT attribute_name, count(DISTINCT machine_id) AS machine_count,
       count(DISTINCT attribute_value) AS distinct_values,
       count(*) FILTER (WHERE attribute_value IS NULL) AS null_values
FROM ({MACHINE_ATTRIBUTE_CURRENT_SQL}) GROUP BY attribute_name
"""


def machine_uptime_share(machine_events: DataFrame) -> DataFrame:
    """Share of each machine's observed time spent in service.

    A machine is in service from an add or update event until its next event,
    and out of service from a removal until its next event.  observed is the
    span from the machine's first to last event; in_service sums the in-service
    spans; uptime_share = in_service / observed (NULL for a single instant).
    """
    seq = machine_state_intervals(machine_events)
    in_service = F.when(F.col("event_type") != REMOVED, F.col("duration"))
    return (seq.groupBy("machine_id").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.coalesce(F.sum(in_service), F.lit(0)).alias("in_service"))
        .withColumn("observed", F.col("last_seen") - F.col("first_seen"))
        .select("machine_id", "first_seen", "last_seen", "observed", "in_service",
                F.try_divide(F.col("in_service").cast("double"), F.col("observed").cast("double"))
                .alias("uptime_share")))


MACHINE_UPTIME_SHARE_SQL = """
SELECT machine_id, min(time) AS first_seen, max(time) AS last_seen, max(time) - min(time) AS observed,
       coalesce(sum(CASE WHEN event_type <> 1 THEN next_time - time END), 0) AS in_service,
       CASE WHEN max(time) > min(time) THEN
         CAST(coalesce(sum(CASE WHEN event_type <> 1 THEN next_time - time END), 0) AS DOUBLE)
         / (max(time) - min(time)) END AS uptime_share
FROM (SELECT machine_id, time, event_type,
             lead(time) OVER (PARTITION BY machine_id ORDER BY time, event_type, cpus NULLS FIRST) AS next_time
      FROM machine_events)
GROUP BY machine_id
"""
