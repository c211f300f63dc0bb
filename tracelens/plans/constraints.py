"""Task placement constraints against machine attributes (older trace).

A constraint row says that task (job_id, task_index), submitted at ``time``,
may only run on machines whose attribute ``attribute_name`` compares to
``attribute_value`` by ``comparison_operator``: 0 equal, 1 not equal,
2 less than, 3 greater than.  Attribute names and values are opaque strings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.operators.sequence import HOUR_US, running_total, with_neighbor

EQUAL, NOT_EQUAL, LESS_THAN, GREATER_THAN = 0, 1, 2, 3


def constraint_attribute_usage(task_constraints: DataFrame) -> DataFrame:
    """Per (attribute, operator): constraint rows, distinct constrained tasks, NULL values."""
    return task_constraints.groupBy("attribute_name", "comparison_operator").agg(
        F.count(F.lit(1)).alias("constraint_count"),
        F.count_distinct("job_id", "task_index").alias("task_count"),
        F.count_if(F.col("attribute_value").isNull()).alias("null_value_count"))


CONSTRAINT_ATTRIBUTE_USAGE_SQL = """
SELECT attribute_name, comparison_operator, count(*) AS constraint_count,
       count(DISTINCT (job_id, task_index)) AS task_count,
       count(*) FILTER (WHERE attribute_value IS NULL) AS null_value_count
FROM task_constraints GROUP BY 1, 2
"""


# ---------------------------------------------------------------- eligibility
#
# Satisfaction of one constraint by machine m at time t, given m's attribute
# value a at t (absent when never set or deleted):
#   equal v        a present and a == v        (v NULL: attribute absent)
#   not equal v    a absent or a != v          (v NULL: attribute present)
#   less than v    a and v numbers, a < v
#   greater than v a and v numbers, a > v

_FAR = 9223372036854775807


def attribute_intervals(machine_attributes: DataFrame) -> DataFrame:
    """Validity intervals of machine attribute values: (machine_id, attribute_name, value, valid_from, valid_to).

    Several changes at one time collapse as in the current-value rule (a
    deletion wins, else the greatest value); a deletion opens no interval.
    ``valid_to`` is the time of the next change, or the far future.
    """
    keys = ["machine_id", "attribute_name"]
    per_time = machine_attributes.groupBy(*keys, "time").agg(
        F.max(F.col("attribute_deleted").cast("int")).alias("deleted"),
        F.max("attribute_value").alias("value"))
    nxt = with_neighbor(per_time, keys, ["time"], {"valid_to": "time"}, copies="keep")
    return (nxt.filter(F.coalesce(F.col("deleted"), F.lit(0)) == 0)
            .select(*keys, "value", F.col("time").alias("valid_from"),
                    F.coalesce(F.col("valid_to"), F.lit(_FAR)).alias("valid_to")))


def machine_up_intervals(machine_events: DataFrame) -> DataFrame:
    """Intervals in which a machine is in service: after an add or update, until its next event."""
    ev = machine_events.select("machine_id", "time", "event_type")
    # copies would only add empty intervals
    nxt = with_neighbor(ev, ["machine_id"], ["time", "event_type"], {"valid_to": "time"}, copies="drop")
    return (nxt.filter(F.col("event_type") != 1)
            .select("machine_id", F.col("time").alias("valid_from"),
                    F.coalesce(F.col("valid_to"), F.lit(_FAR)).alias("valid_to")))


def state_epochs(times: DataFrame, machine_events: DataFrame, machine_attributes: DataFrame) -> DataFrame:
    """For each distinct ``time``, the number of distinct machine-state change times up to it.

    Two times with the same count see the same machine state.  Change times
    and query times are merged into one timeline (changes first at equal
    times) and counted with a bucketed running total, so no step holds the
    whole timeline in one partition.
    """
    changes = (machine_events.select("time").unionByName(machine_attributes.select("time")).distinct()
               .select("time", F.lit(1).alias("c"), F.lit(0).alias("q")))
    queries = times.select("time").distinct().select("time", F.lit(0).alias("c"), F.lit(1).alias("q"))
    counted = running_total(changes.unionByName(queries), "c", ["time", "q"], "epoch")
    return counted.filter(F.col("q") == 1).select("time", F.col("epoch").cast("bigint").alias("epoch"))


#: Machines, time span and submissions that one task looks at together.
BLOCK_MACHINES, SLICE_US, SLICE_QUERIES = 32_768, 72 * HOUR_US, 200_000

#: Bytes that a task spends on the answers to single constraints before it starts afresh.
ANSWER_BYTES = 256 << 20

#: Constraints without a value ask whether the attribute is there at all.
ABSENT, PRESENT = 4, 5


def eligible_in_block(queries: pa.Table, state: pa.Table) -> pa.Table:
    """For each query, how many machines of ``state`` are in service and meet all its constraints at its time.

    A machine's time is cut wherever its state changes between two queries.
    Each constraint is answered once for all these spans, as one bit per span;
    a query combines the bits of its constraints and of the spans it falls in.
    """
    queries = queries.sort_by("time")
    times, count = queries["time"].to_numpy(), len(queries)
    first = np.searchsorted(times, state["valid_from"].to_numpy())
    ends = state["valid_to"].to_numpy()
    after = np.where(ends == _FAR, count, np.searchsorted(times, ends))
    machine = np.unique(state["machine_id"].to_numpy(), return_inverse=True)[1] * (count + 1)
    cuts = np.unique(np.concatenate([machine + first, machine + after]))
    begin, end = np.searchsorted(cuts, machine + first), np.searchsorted(cuts, machine + after)

    def covered(rows: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
        # The rows asked about never overlap, so this lists each span once at most.
        first, lengths = begin[rows], end[rows] - begin[rows]
        inside = np.zeros(size, bool)
        inside[np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)] = True
        return inside

    in_service = state["in_service"].to_numpy()
    served = covered(in_service, begin, end, len(cuts))
    place = np.concatenate([[0], np.cumsum(served)])
    begin, end, spans = place[begin], place[end], int(place[-1])
    size = -(-spans // 64) * 64  # bits beyond the last span count for nothing: no query falls in them

    def packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, bitorder="little").view(np.uint64)

    by_name = np.flatnonzero(~in_service)
    by_name = by_name[np.lexsort((state["value"].to_numpy()[by_name], state["name"].to_numpy()[by_name]))]
    names, values, numbers = (state[c].to_numpy()[by_name] for c in ("name", "value", "number"))

    def answer(test: int, name: int, value: int, number: float) -> np.ndarray:
        own = slice(np.searchsorted(names, name), np.searchsorted(names, name, "right"))
        rows = by_name[own]
        if test in (EQUAL, NOT_EQUAL):
            rows = rows[slice(*(np.searchsorted(values[own], value, side) for side in ("left", "right")))]
        elif test in (LESS_THAN, GREATER_THAN):
            rows = rows[numbers[own] < number if test == LESS_THAN else numbers[own] > number]
        elif test not in (ABSENT, PRESENT):  # an unknown operator rules nothing out
            return packed(np.ones(size, bool))
        bits = covered(rows, begin, end, size)
        return packed(~bits if test in (NOT_EQUAL, ABSENT) else bits)

    # The spans that begin or end before each query, for the bits of those it falls in.
    turns = np.concatenate([np.flatnonzero(served), np.flatnonzero(served) + 1])
    rows, turned = cuts[turns] % (count + 1), np.tile(np.arange(spans), 2)
    order = np.argsort(rows, kind="stable")
    turned, upto = turned[order], np.searchsorted(rows[order], np.arange(count), "right")
    current = np.zeros(size // 8, np.uint8)

    members = queries["members"].combine_chunks()
    tests, name, value, number = (members.flatten().field(c).to_pylist() for c in ("test", "name", "value", "number"))
    asked = list(zip(tests, name, value))
    bounds = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())]).tolist()
    answers, eligible, done = {}, np.zeros(count, np.int64), 0
    for query, (start, stop, turn) in enumerate(zip(bounds, bounds[1:], upto.tolist())):
        if turn > done:
            changed = turned[done:turn]
            np.bitwise_xor.at(current, changed >> 3, np.left_shift(1, changed & 7).astype(np.uint8))
            done = turn
        met = current.view(np.uint64)
        for i in range(start, stop):
            if asked[i] not in answers:
                if len(answers) * size // 8 > ANSWER_BYTES:
                    answers.clear()
                answers[asked[i]] = answer(*asked[i], number[i])
            met = met & answers[asked[i]]
        eligible[query] = np.bitwise_count(met).sum()
    return queries.select(["sig", "constraint_count", "epoch"]).append_column("eligible", pa.array(eligible))


def constraint_eligible_machines(task_constraints: DataFrame, machine_attributes: DataFrame,
                                 machine_events: DataFrame,
                                 materialize: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Machines in service and satisfying every placement constraint of a task submission.

    A submission is a (job_id, task_index, time) of the constraint table with
    all its constraint rows.  Machine state (attributes, in service or not)
    only changes at the times of machine events and attribute changes, so two
    submissions with the same constraint set (identified by an order-free hash
    of its members) between the same two changes have the same answer: each
    such (set, state epoch) is evaluated once, at one of its submission times.
    The epoch of a time is the number of change times up to it, a running
    count over the merged timeline.

    Sets that differ share few answers, so every set has to be held against
    every machine.  That is done for blocks of machines and slices of time:
    each pair of a block and a slice is one group of bounded size, in which a
    machine takes one bit (see :func:`eligible_in_block`), and the counts of
    the blocks are added up.

    ``materialize`` is applied to the intermediate tables that several
    branches read (submissions, queries, machine state); a job can pass a
    checkpoint so they are computed once.

    Returns (job_id, task_index, submitted_at, constraint_count, eligible_machines).
    """
    sub = ["job_id", "task_index", "time"]
    rows = task_constraints.select(*sub, "comparison_operator", "attribute_name", "attribute_value").distinct()
    op, value = F.col("comparison_operator"), F.col("attribute_value")
    member = F.xxhash64("comparison_operator", "attribute_name", F.coalesce("attribute_value", F.lit("\u0000null")))
    test = F.when(value.isNull() & (op == EQUAL), ABSENT).when(value.isNull() & (op == NOT_EQUAL), PRESENT).otherwise(op)

    def hashed(value: Column) -> list[Column]:
        number = F.coalesce(value.try_cast("double"), F.lit(float("nan")))
        return [F.xxhash64("attribute_name").alias("name"), F.xxhash64(value).alias("value"), number.alias("number")]

    subs = rows.groupBy(*sub).agg(F.bit_xor(member).alias("sig"), F.count(F.lit(1)).alias("constraint_count"),
                                  F.collect_list(F.struct(test.alias("test"), *hashed(value))).alias("members"))
    epochs = state_epochs(subs.select("time"), machine_events, machine_attributes)
    subs = materialize(subs.join(epochs, "time"))
    # one evaluation per (constraint set, state epoch), at the set's first submission in the epoch
    key = ["sig", "constraint_count", "epoch"]
    queries = subs.groupBy(*key).agg(F.min("time").alias("time"), F.first("members").alias("members")).withColumn(
        "slice", F.floor(F.col("time") / F.lit(float(SLICE_US))))
    parts = queries.groupBy("slice").agg(F.ceil(F.count(F.lit(1)) / SLICE_QUERIES).alias("parts"))
    queries = materialize(queries.join(parts, "slice").withColumn("part", F.pmod(F.hash("sig"), "parts")).drop("parts"))

    # A machine without an id can be in service, but no attribute is known to be its own.
    attributes = attribute_intervals(machine_attributes.dropna(subset=["machine_id", "attribute_name"])).select(
        "machine_id", *hashed(F.col("value")), "valid_from", "valid_to", F.lit(False).alias("in_service"))
    service = machine_up_intervals(machine_events).select(
        F.coalesce("machine_id", F.lit(-_FAR)).alias("machine_id"), *[F.lit(0).cast(t).alias(c) for c, t in (("name", "bigint"), ("value", "bigint"), ("number", "double"))],
        "valid_from", "valid_to", F.lit(True).alias("in_service"))
    state = materialize(attributes.union(service).where("valid_from < valid_to"))
    machines = state.where("in_service").agg(F.approx_count_distinct("machine_id")).first()[0]
    blocks = 1 + machines // BLOCK_MACHINES
    spans = (queries.groupBy(F.col("slice").alias("in_slice"), F.col("part").alias("in_part"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last")))
    seen = (F.col("valid_from") <= F.col("last")) & ((F.col("valid_to") > F.col("first")) | (F.col("valid_to") == _FAR))
    # one row per slice: small beside the state, which each slice needs as far as it lies in its time
    state = state.join(F.broadcast(spans), seen).withColumn("in_block", F.pmod(F.hash("machine_id"), F.lit(blocks))).drop("first", "last")
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    counted = asked.groupBy("slice", "part", "block").cogroup(state.groupBy("in_slice", "in_part", "in_block")).applyInArrow(
        eligible_in_block, "sig bigint, constraint_count bigint, epoch bigint, eligible bigint")
    eligible = counted.groupBy(*key).agg(F.sum("eligible").alias("eligible_machines"))
    return subs.join(eligible, key).select("job_id", "task_index", F.col("time").alias("submitted_at"),
                                           F.col("constraint_count").cast("int").alias("constraint_count"), "eligible_machines")
