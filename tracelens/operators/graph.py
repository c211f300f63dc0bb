"""Walks over id links between rows: parent chains and dependency chains.

Both are bulk-synchronous iterations of joins.  Each round is a Spark job;
between rounds the state is checkpointed to the shared checkpoint folder, so
the plan does not grow with the number of rounds and a lost executor only
costs the current round.  Only a row count per round reaches the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import checkpoint_root


def _persist_round(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def root_ancestors(links: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Root and depth of every node of a forest given as (node, parent) links.

    ``links`` holds one row per node; ``parent`` is NULL for a node without a
    parent.  A parent that is not itself a node ends the walk (the node is a
    root).  Uses pointer jumping: each round replaces a node's pointer by its
    pointer's pointer, so a chain of length d is resolved in about log2(d)
    rounds.  Nodes whose walk never reaches a root (they lie on a cycle or
    lead into one) get NULL ``root_id`` and ``depth``.

    Returns (node, root_id, depth).
    """
    nodes = links.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    known = nodes.select(F.col("n").alias("p"), F.lit(True).alias("known"))
    # anc: current pointer; dist: links between n and anc; done: anc is a root
    state = (nodes.join(known, "p", "left")
             .select("n",
                     F.when(F.col("known"), F.col("p")).otherwise(F.col("n")).alias("anc"),
                     F.when(F.col("known"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
                     F.col("known").isNull().alias("done")))
    state = _persist_round(state)
    total = state.count()
    pending = state.filter(~F.col("done")).count()
    max_rounds = int(math.ceil(math.log2(total + 1))) + 2
    for _ in range(max_rounds):
        if pending == 0:
            break
        hop = state.select(F.col("n").alias("anc"), F.col("anc").alias("anc2"),
                           F.col("dist").alias("dist2"), F.col("done").alias("done2"))
        nxt = (state.join(hop, "anc", "left")
               .select("n",
                       F.when(F.col("done"), F.col("anc")).otherwise(F.col("anc2")).alias("anc"),
                       F.when(F.col("done"), F.col("dist"))
                       .otherwise(F.col("dist") + F.col("dist2")).alias("dist"),
                       (F.col("done") | F.col("done2")).alias("done")))
        state = _persist_round(nxt)
        now_pending = state.filter(~F.col("done")).count()
        if now_pending == pending:
            break
        pending = now_pending
    return state.select(F.col("n").alias(node),
                        F.when(F.col("done"), F.col("anc")).alias("root_id"),
                        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))


#: Results of this many rounds are joined into one table, so that no plan grows with their number.
ROUNDS_KEPT = 12


def longest_chain(nodes: DataFrame, edges: DataFrame, node: str = "node", dep: str = "dep") -> DataFrame:
    """Longest dependency chain behind every node of a directed graph.

    ``nodes`` has one row per node; ``edges`` has (node, dep) pairs meaning
    ``node`` waits for ``dep`` (duplicates are ignored; deps that are not nodes
    must be removed by the caller).  depth is 0 without dependencies, else
    1 + the largest depth of its dependencies.  Nodes on a cycle, or depending
    on one, never settle and get NULL.

    A pending node's depth is the maximum of a number already known and, for
    each dependency still open, that one's depth plus a distance.  Each round
    replaces a settled dependency by its depth, and one that itself waits for a
    single node by that node and the summed distance.  Runs of single
    dependencies thus halve in every round: a chain of n needs about log2(n)
    rounds, and beyond that there is at most one round per level of nodes with
    several open dependencies.  Dependencies are replaced one by one, so their
    number never grows, and settled nodes leave the rounds.

    Returns (node, dependency_count, depth).
    """
    links = _persist_round(edges.select(F.col(node).alias("n"), F.col(dep).alias("d")).distinct())
    known = _persist_round(nodes.select(F.col(node).alias("n")).distinct())
    # No chain is longer than this; distances around a cycle would double for ever.
    most = known.count()
    counts = links.groupBy("n").agg(F.count(F.lit(1)).cast("int").alias("dependency_count"))
    open_links = links.withColumn("distance", F.lit(1).cast("bigint"))
    pending = known.withColumn("least", F.lit(0).cast("bigint"))
    settled: list[DataFrame] = []
    while True:
        waits = open_links.groupBy("n").agg(F.count(F.lit(1)).alias("open"), F.max("d").alias("next"),
                                            F.max("distance").alias("step"))
        pending = _persist_round(pending.join(waits, "n", "left"))
        done = pending.where(F.col("open").isNull()).select("n", "least")
        if done.isEmpty():
            break
        settled.append(done)
        if len(settled) == ROUNDS_KEPT:
            settled = [_persist_round(reduce(DataFrame.unionAll, settled))]
        # A node that waits for one settled just now stays: it settles in the next round itself.
        single = pending.where(F.col("open") == 1).join(done.select(F.col("n").alias("next")), "next", "left_anti")
        short = pending.where(F.col("open").isNull()).unionByName(single).select(
            F.col("n").alias("d"), F.col("least").alias("known"), "next", "step", F.lit(True).alias("short"))
        part = lambda d, distance: F.struct(d.alias("d"), distance.alias("distance"))
        nobody = F.lit(None).cast(links.schema["d"].dataType)
        replaced = F.when(F.col("short"), F.array(
            part(nobody, F.col("distance") + F.col("known")), part(F.col("next"), F.col("distance") + F.col("step"))
        )).otherwise(F.array(part(F.col("d"), F.col("distance"))))
        moved = _persist_round(open_links.join(short, "d", "left").select("n", F.explode(replaced).alias("p"))
                               .select("n", "p.d", "p.distance").where(F.col("distance").isNotNull())
                               .groupBy("n", "d").agg(F.least(F.max("distance"), F.lit(most)).alias("distance")))
        open_links = moved.where(F.col("d").isNotNull())
        reached = moved.where(F.col("d").isNull()).select("n", F.col("distance").alias("reached"))
        pending = pending.where(F.col("open").isNotNull()).join(reached, "n", "left").select(
            "n", F.greatest("least", "reached").alias("least"))
    depths = reduce(DataFrame.unionAll, [*settled, pending.select("n", F.lit(None).cast("bigint").alias("least"))])
    return depths.join(counts, "n", "left").select(
        F.col("n").alias(node), F.coalesce("dependency_count", F.lit(0)).alias("dependency_count"),
        F.col("least").cast("int").alias("depth"))
