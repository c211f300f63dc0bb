"""Mixing sources to target weights, by weighted sampling without replacement.

Each source gets a number of words to contribute.  As many complete epochs of
it as fit are taken first.  For the rest, every document draws the exponential
key ``-ln(u) / weight`` of Efraimidis and Spirakis from a hash of its id, and
documents are taken in the order of their keys until the words run out, so
better ones are likelier to get in.  The last of them is taken in part: its
first words fill the source's share exactly.

A source may hold any part of the corpus, so its documents are never sorted
together.  Words are summed per source and interval of ln(key); because that
logarithm has density 1/e at most whatever the weights are, an interval holds
few documents, and only those of the one where the words run out are sorted.

Defined results: documents without words are never taken and change nothing;
a null source is a source of its own; a null, negative or invalid weight counts
as the smallest one; repeated rows are documents of their own that share a key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tracelens.llm.quality import read_training_labels, score_quality, train_quality
from tracelens.llm.words import derive, find_words
from tracelens.session import checkpoint_root

#: Weights of the sources in their order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: Width of the intervals of ln(key) in which words are summed.
INTERVAL = 1 / 512
#: Documents weigh this much at least, so that none is ruled out.
LEAST_WEIGHT = 0.001
#: Plans for up to this many sources go to every task; beyond, they are joined by shuffling.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, share: float, most_epochs: int, weights: tuple[int, ...]) -> DataFrame:
    """``sizes`` (source, source_size) with the target of each source.

    Sources, in the order of their code points and null last, share ``share``
    of all words by weight, none getting more than ``most_epochs`` times its
    own size.  What such a limit leaves over goes to the others by weight: all
    of them end at one level of words per weight, the highest that any order
    of reaching the limits gives.
    """
    order = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)), (order + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * F.lit(float(most_epochs))
    by_limit = Window.orderBy(F.col("__limit") / F.col("__weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("__limit").over(before), F.lit(0.0)))
             / F.sum("__weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (weighed.withColumn("__limit", limit).withColumn("__level", level)
            .withColumn("target", F.least("__limit", F.max("__level").over(everything) * F.col("__weight")))
            .select("source", "source_size", "target"))


def exponential_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """ln(-ln(u) / weight) with u from a hash of the id; the smallest keys are taken first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12).cast("double") + 0.5) / float(1 << 52)
    usable = F.when(weight.isNotNull() & ~F.isnan(weight) & (weight < float("inf")), weight).otherwise(0.0)
    return F.log(-F.log(uniform)) - F.log(F.greatest(usable, F.lit(LEAST_WEIGHT)))


def mix_sources(docs: DataFrame, share: float = 1.5, most_epochs: int = 2, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                seed: int = 1) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``docs`` has doc_id, source, size (in words) and weight.  Returns doc_id,
    source, size, source_size, target (both of the source) and taken, the
    words to take: whole copies of the document first, then its first words.
    """
    checkpoint_root(docs.sparkSession)
    key = exponential_key(F.col("doc_id"), F.col("weight").cast("double"), seed)
    keyed = docs.select("doc_id", "source", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"), key.alias("__key"))
    keyed = keyed.withColumn("__interval", F.floor(F.col("__key") / INTERVAL)).checkpoint()

    summed = keyed.groupBy("source", "__interval").agg(F.sum("size").alias("__words")).checkpoint()
    sizes = summed.groupBy("source").agg(F.sum("__words").alias("source_size"))
    targets = source_targets(sizes, share, most_epochs, weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("__epochs", epochs).withColumn(
        "__rest", (F.round("target") - F.col("__epochs") * F.col("source_size")).cast("long"))

    # The interval in which the rest of a source runs out, and the words before it.
    up_to = Window.partitionBy("source").orderBy("__interval")
    running = summed.withColumn("__before", F.sum("__words").over(up_to) - F.col("__words"))
    last = (running.withColumnRenamed("source", "__source").join(targets, F.col("__source").eqNullSafe(F.col("source")))
            .where((F.col("__before") < F.col("__rest")) & (F.col("__before") + F.col("__words") >= F.col("__rest")))
            .select("__source", F.col("__interval").alias("__last"), "__before"))
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("__source")), "left").select(
        F.col("source").alias("__source"), "source_size", "target", "__epochs", "__rest", "__last", "__before").checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    planned = keyed.join(plan, F.col("source").eqNullSafe(F.col("__source")))

    inside = F.coalesce(F.col("__interval") == F.col("__last"), F.lit(False))
    whole = F.when(F.col("__interval") < F.col("__last"), F.col("size")).otherwise(0)
    in_order = (Window.partitionBy("source").orderBy("__key", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    room = F.col("__rest") - F.col("__before") - (F.sum("size").over(in_order) - F.col("size"))
    parts = (planned.where(~inside).withColumn("__part", whole)
             .unionByName(planned.where(inside).withColumn("__part", F.greatest(F.lit(0), F.least(F.col("size"), room)))))
    return parts.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("__epochs") * F.col("size") + F.col("__part")).cast("long").alias("taken"))


def count_words(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and size, the number of words of each whole text."""
    return derive(docs, "text", keep, [StructField("size", LongType())],
                  lambda part: [find_words(part.column("__text")).counts])


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, one row for each copy: doc_id, copy (from 0), text.

    ``docs`` has doc_id and text, and ``mix`` is what ``mix_sources`` returned
    for it.  Ids must be unique and not null.
    """
    copies = (mix.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) div size").cast("int"))))
              .select("doc_id", "copy", F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size")).alias("__take")))

    def cut(part: pa.RecordBatch) -> list:
        words = find_words(part.column("__text"))
        take = part.column("__take").to_numpy()
        whole = take == words.counts
        starts = words.text_bounds[:-1]
        ends = np.where(whole, words.text_bounds[1:], words.ends[words.first[:-1] + take - 1])
        return [[words.data[a:b].tobytes().decode() for a, b in zip(starts, ends)]]

    joined = docs.select("doc_id", "text").join(copies, "doc_id")
    return derive(joined, "text", ["doc_id", "copy", "__take"], [docs.schema["text"]], cut).drop("__take")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of ``folder``, those that the quality classifier rates higher being likelier to be taken."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    rated = score_quality(docs, train_quality(docs, read_training_labels(spark, folder)), "weight")
    # Rounded, since the last bits of a score depend on the texts that were rated together.
    measured = count_words(rated, ["doc_id", "source", "weight"]).withColumn("weight", F.round("weight", 3))
    return mix_sources(measured).select("doc_id", "size", "source_size", "target", "taken")
