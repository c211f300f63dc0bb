"""Near-duplicate groups by an inverted join of MinHash signature coordinates.

1. Every text becomes its set of five-word shingles and a signature of 32
   minima.  Texts with equal sets form a class; one representative goes on, so
   copies never multiply.
2. Representatives are posted under each (coordinate, value) pair they share
   with another.  Near copies agree on about three quarters of the
   coordinates; with a match threshold of ``MIN_MATCHES``, each may leave out
   its ``MIN_MATCHES - 1`` most common values (prefix and skip merging), which
   removes the lists that frequent passages fill.
3. Members of a short list are paired with each other.  In a long list each
   member is paired with the most typical one, which edited copies of one text
   have in common.  Pairs that agree on enough coordinates are confirmed on
   their full shingle sets.
4. Whatever links the chosen partners left unfound are found by an exact join:
   members of different components meet on the rarest shingles of their full
   sets, of which near copies must share one.  A component is met as a whole,
   and only those of its texts that can be near copies are compared.
5. Links become components; each document gets the smallest id it can reach.

Defined results: null and empty texts and texts of white space have an empty
set and stay alone; repeated ids count as one document with several texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from tracelens.llm.components import connected_components
from tracelens.llm.minhash import as_lists, near_pairs, shingle_sets, signatures, text_shingles
from tracelens.llm.words import derive, distinct_in_text, mix
from tracelens.session import checkpoint_root

COORDINATES = 32

#: Texts with 75 % common shingles agree on fewer coordinates with a chance of about 1 in 100,000.
MIN_MATCHES = 12

#: Lists up to this length are paired out in full; longer ones through chosen partners.
SHORT_LIST = 12

PIVOTS = 3


def signature_table(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two keys that are equal for equal sets, and the signature's (coordinate, value) pairs."""
    salt = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)

    def compute(part: pa.RecordBatch) -> list:
        values, bounds = distinct_in_text(*text_shingles(part.column("__text")))
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(v)]) for v in (values, mix(values * np.uint64(3)))]
        keys = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
        coordinates = signatures(values, bounds, COORDINATES) | salt
        filled = np.diff(bounds) > 0
        ends = np.concatenate([[0], np.cumsum(filled * COORDINATES)])
        return [np.diff(bounds), *keys, as_lists(coordinates[filled].ravel(), ends)]

    fields = [StructField(n, LongType()) for n in ("n_shingles", "key_1", "key_2")]
    return derive(docs, "text", ["doc_id"], fields + [StructField("coordinates", ArrayType(LongType()))], compute)


def postings(classes: DataFrame) -> DataFrame:
    """Inverted lists: (posted, id, n_shingles, list_size), without each class's most common values."""
    tokens = classes.select("id", "n_shingles", F.explode("coordinates").alias("posted"))
    shared = tokens.groupBy("posted").agg(F.count("*").alias("members")).where("members > 1")
    own = Window.partitionBy("id")
    ranked = (tokens.join(shared, "posted")
              .withColumn("rank", F.row_number().over(own.orderBy("members", "posted"))
                          + COORDINATES - F.count("*").over(own)))
    # A value nobody else has ranks first: it takes a place in the prefix but needs no list.
    return ranked.where(F.col("rank") <= COORDINATES - MIN_MATCHES + 1).drop("rank").withColumnRenamed(
        "members", "list_size")


def _ordered(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _similar_size(x: str, y: str):
    return 4 * F.least(x, y) >= 3 * F.greatest(x, y)


def short_list_candidates(posts: DataFrame) -> DataFrame:
    """All pairs of similar size from lists of at most ``SHORT_LIST`` members."""
    short = posts.where(F.col("list_size") <= SHORT_LIST)
    other = short.select("posted", F.col("id").alias("id_2"), F.col("n_shingles").alias("n_2"))
    return (short.join(other, "posted").where((F.col("id") < F.col("id_2")) & _similar_size("n_shingles", "n_2"))
            .select(*_ordered("id", "id_2")))


def typical_member_candidates(long: DataFrame) -> DataFrame:
    """Each member of long lists with the most typical member of the longest ones it is in."""
    longest = Window.partitionBy("id").orderBy(F.col("list_size").desc(), "posted")
    own = long.withColumn("rank", F.row_number().over(longest)).where(F.col("rank") <= PIVOTS)
    pivots = long.groupBy("posted").agg(F.max(F.struct("typical", "id", "n_shingles")).alias("p")).select(
        "posted", F.col("p.id").alias("id_2"), F.col("p.n_shingles").alias("n_2"))
    return (own.join(pivots, "posted").where((F.col("id") != F.col("id_2")) & _similar_size("n_shingles", "n_2"))
            .select(*_ordered("id", "id_2")))


def outside_largest(long: DataFrame, components: DataFrame) -> DataFrame:
    """The members of long lists that do not belong to their list's largest component."""
    placed = (long.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")))
    sizes = placed.groupBy("posted", "component").agg(F.count("*").alias("size"))
    largest = (sizes.groupBy("posted").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"))
               .where("parts > 1").select("posted", F.col("top.component").alias("main")))
    return placed.join(largest, "posted").where("component <> main").select(*long.columns)


def remaining_candidates(long: DataFrame, outside: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that link every member in ``outside`` to each other component it has a near copy in.

    Shingles are ordered by how many sets have them, those of one component only
    first.  Near copies have 3/7 of their summed sizes in common, so the first
    common shingle has at least that many places from its own to the end of
    either set: it is within the first quarter of both.

    The texts of a component meet a member as a group, so that a large group of
    near copies is not paired out (see :func:`group_candidates`).
    """
    apart = outside.select("id").distinct().withColumn("apart", F.lit(True))
    involved = long.join(outside.select("posted").distinct(), "posted", "left_semi").select("id").distinct()
    texts = (sets.withColumnRenamed("doc_id", "id").join(involved, "id")
             .join(components, "id", "left").join(apart, "id", "left")
             .select("id", F.size("shingles").alias("n"), F.coalesce("component", "id").alias("component"),
                     F.coalesce("apart", F.lit(False)).alias("apart"), "shingles"))
    shingles = texts.select("id", F.xxhash64("shingles").alias("version"), "n", "component", "apart",
                            F.explode("shingles").alias("shingle"))
    across = (shingles.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                              F.count("*").alias("texts")).where("low < high").select("shingle", "texts"))
    own = Window.partitionBy("id", "version")
    first = (shingles.join(across, "shingle")
             .withColumn("place", F.row_number().over(own.orderBy("texts", "shingle")) + F.col("n")
                         - F.count("*").over(own))
             .where("place <= floor(n / 4) + 1").withColumn("rest", F.col("n") - F.col("place") + 1)
             .select("shingle", "id", "n", "component", "apart", "rest").checkpoint())
    groups = first.groupBy("shingle", F.col("component").alias("group"), F.col("n").alias("n_2")).agg(F.max("rest").alias("rest_2"))
    met = (first.where("apart").join(groups, "shingle")
           .where("component <> group and 7 * least(rest, rest_2) >= 3 * (n + n_2)").select("id", "group").distinct().checkpoint())
    return group_candidates(met, texts)


def group_candidates(met: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that link each text of ``met`` (id, group) to the component ``group``, if it has a near copy there.

    Texts are described by how they differ from the core of the group, the
    shingles that most of its members have.  Near copies differ from each other
    in at most 1/7 of their summed sizes.  If both together differ less from the
    core, they are near copies: the member closest to the core decides that.
    Otherwise they must have differences in common, and only members that have
    enough of them from the rarest common one on are paired with the text.
    """
    members = texts.select(F.col("component").alias("group"), "id", "n", "shingles").join(
        met.select("group").distinct(), "group", "left_semi")
    sizes = members.groupBy("group").agg(F.count("*").alias("texts"), F.min("id").alias("only")).checkpoint()
    several = sizes.where("texts > 1").select("group", "texts")
    cores = (members.join(several, "group").select("group", "texts", F.explode("shingles").alias("shingle"))
             .groupBy("group", "texts", "shingle").agg(F.count("*").alias("having")).where("2 * having > texts")
             .groupBy("group").agg(F.collect_list("shingle").alias("core")))
    cores = several.join(cores, "group", "left").select(
        "group", F.coalesce("core", F.array().cast("array<bigint>")).alias("core")).checkpoint()

    def differences(texts: DataFrame) -> DataFrame:
        differing = F.concat(F.array_except("shingles", "core"), F.array_except("core", "shingles"))
        return (texts.join(cores, "group").select("group", "id", F.xxhash64("shingles").alias("version"), "n", differing.alias("differing"))
                .withColumn("excess", F.expr("7 * size(differing) - n")).drop("n").checkpoint())

    held = differences(members)
    closest = held.groupBy("group").agg(F.min(F.struct("excess", "id")).alias("closest"))
    asked = differences(met.join(texts.select("id", "n", "shingles"), "id")).join(closest, "group")
    common = held.select("group", F.explode("differing").alias("shingle")).groupBy("group", "shingle").agg(F.count("*").alias("texts"))

    def ranked(texts: DataFrame) -> DataFrame:
        order = Window.partitionBy("group", "id", "version").orderBy(F.desc("texts"), "shingle")
        return (texts.withColumn("shingle", F.explode("differing")).drop("differing").join(common, ["group", "shingle"])
                .withColumn("rest", F.row_number().over(order)))

    theirs = ranked(held).select("group", "shingle", F.col("id").alias("id_2"), F.col("excess").alias("excess_2"), F.col("rest").alias("rest_2"))
    sharing = (ranked(asked.where("excess + closest.excess > 0")).where("14 * rest >= excess + closest.excess")
               .join(theirs, ["group", "shingle"]).where("14 * least(rest, rest_2) >= excess + excess_2"))
    return (met.join(sizes.where("texts = 1"), "group").select(*_ordered("id", "only"))
            .union(asked.where("excess + closest.excess <= 0").select(*_ordered("id", "closest.id")))
            .union(sharing.select(*_ordered("id", "id_2"))).distinct())


def matching(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs that agree on at least ``MIN_MATCHES`` coordinates."""
    left = classes.select(F.col("id").alias("a"), F.col("coordinates").alias("__a"))
    right = classes.select(F.col("id").alias("b"), F.col("coordinates").alias("__b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(F.size(F.array_intersect("__a", "__b")) >= MIN_MATCHES).select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that near-copy links reach) of every document."""
    checkpoint_root(docs.sparkSession)
    table = signature_table(docs.select("doc_id", "text")).checkpoint()
    keys = ["n_shingles", "key_1", "key_2"]
    filled = table.where("n_shingles > 0")
    members = filled.join(filled.groupBy(*keys).agg(F.min("doc_id").alias("id")), keys)
    classes = members.where("doc_id = id").select("id", "n_shingles", "coordinates").dropDuplicates(["id"])
    posts = postings(classes).checkpoint()
    posted = posts.select(F.col("id").alias("doc_id")).distinct()
    near_classes = classes.join(posted.withColumnRenamed("doc_id", "id"), "id").checkpoint()
    sets = shingle_sets(docs.select("doc_id", "text").join(posted, "doc_id", "left_semi")).checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        return near_pairs(pairs, sets).checkpoint()

    popularity = Window.partitionBy("id")
    long = (posts.withColumn("typical", F.sum("list_size").over(popularity))
            .where(F.col("list_size") > SHORT_LIST).checkpoint())
    components = connected_components(
        confirmed(matching(short_list_candidates(posts).union(typical_member_candidates(long)).distinct(), near_classes)))
    # Chosen partners join most of a group with few pairs; the exact join finds every link they leave.
    outside = outside_largest(long, components).checkpoint()
    if not outside.isEmpty():
        found = confirmed(remaining_candidates(long, outside, components, sets))
        known = components.select(F.col("component").alias("a"), F.col("id").alias("b"))
        components = connected_components(found.union(known))

    grouped = members.select("doc_id", "n_shingles", "id").join(components, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    alone = table.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of ``folder``; the first of each group is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
