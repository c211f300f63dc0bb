"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours at its smallest neighbour,
then does the same for the smaller ones.  The rounds needed grow with the
logarithm of the longest chain.  Links live in Spark throughout, and each
round is cut off by a checkpoint in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links handled by one task.  They are few beside the documents, and many small tasks would cost more than they save.
LINKS_PER_TASK = 1_000_000


def _star(links: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Re-point neighbours at each node's smallest one; ``larger`` moves those above the node, else those below."""
    both = links.union(links.select("b", "a")).coalesce(tasks) if larger else links
    least = both.groupBy("b").agg(F.min("a").alias("least"))
    if larger:
        least = least.select("b", F.least("least", "b").alias("least"))
        moved = both.join(least, "b").where("a > b").select(F.col("least").alias("a"), F.col("a").alias("b"))
    else:
        moved = both.join(least, "b")
        moved = moved.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.where("a < b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (columns a, b); component is the smallest id reachable.

    ``links`` is read more than once.
    """
    tasks = 1 + links.count() // LINKS_PER_TASK
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").coalesce(tasks)
    while True:
        links = _star(_star(links, True, tasks), False, tasks).checkpoint()
        # Done when every node below a root has that root only and nothing below it.
        no_root = F.lit(None).cast(links.schema["a"].dataType)
        roles = links.select(F.col("b").alias("id"), "a").union(links.select("a", no_root)).coalesce(tasks)
        mixed = roles.groupBy("id").agg(F.count("a").alias("above"), F.count("*").alias("links")).where(
            "above > 1 or (above = 1 and links > 1)")
        if mixed.isEmpty():
            break
    roots = links.select(F.col("a").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(roots)
