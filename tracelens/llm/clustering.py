"""Centroid clustering of vectors in whole numbers, with Ptolemaic lower bounds.

Vectors are scaled and rounded down to whole numbers once, so that every
distance, sum and centroid is exact and the result depends neither on the
order of rows nor on how they are spread over tasks.

A few of the start vectors serve as fixed pivots, and each vector is stored
with its distances to them.  For two pivots p and q, Ptolemy's inequality
gives a lower bound for the distance of a vector x from a centroid c::

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

A centroid whose bound, less a margin for rounding, is above the best distance
found so far is left out; the others are compared exactly.

Defined results: vectors of another length, with a null, an infinite or a
missing component or with one beyond ``LARGEST`` (whose distances need more
than 64 bits) belong to no cluster and are left out; repeated rows count each;
with fewer vectors than clusters, every vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tracelens.session import checkpoint_root

#: Components reach this size at most after scaling, or squared distances would not fit into 64 bits.
LARGEST = 1 << 26
#: Pivots whose distances are kept with every vector.
PIVOTS = 6
#: Part of a bound given away for rounding, far above the error of the few operations behind it.
MARGIN = 1e-9


def whole_vectors(vectors: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """``vectors`` with ``column`` as an array of floor(scale * x), without rows that cannot be clustered."""
    value = F.col(f"`{column}`").cast("array<double>")
    fine = F.forall(value, lambda x: F.coalesce((F.abs(x) <= LARGEST / scale) & ~F.isnan(x), F.lit(False)))
    kept = vectors.where((F.size(value) == size) & fine)
    return kept.withColumn(column, F.transform(value, lambda x: F.floor(x * scale).cast("int")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances, correctly rounded from exact squares."""
    squares = [((vectors - point) ** 2).sum(axis=1) for point in points]
    return np.sqrt(np.array(squares, np.float64).reshape(len(points), len(vectors)))


def choose_pivots(start: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` different start vectors, each as far as possible from those before it."""
    chosen = start[:1]
    while 0 < len(chosen) < count:
        apart = _distances(start, chosen).min(axis=0)
        if apart.max() == 0:
            break
        chosen = np.vstack([chosen, start[apart.argmax()]])
    return chosen


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector, the smaller of equal ones, and its squared distance.

    ``to_pivots`` has a row for each pivot with its distance from every vector.
    """
    between, of_centroids = _distances(pivots, pivots), _distances(centroids, pivots)
    bounds = np.zeros((len(centroids), len(vectors)))
    for p, q in combinations(range(len(pivots)), 2):
        products = np.outer(of_centroids[q], to_pivots[p]), np.outer(of_centroids[p], to_pivots[q])
        # The error grows with the products, not with their difference.
        certain = np.abs(products[0] - products[1]) - MARGIN * (products[0] + products[1])
        np.maximum(bounds, certain / between[p, q], out=bounds)
    best = bounds.argmin(axis=0)
    distance = ((vectors - centroids[best]) ** 2).sum(axis=1)
    reach = np.sqrt(distance.astype(np.float64)) * (1 + MARGIN)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[number] <= reach) & (best != number))
        own = ((vectors[left] - centroid) ** 2).sum(axis=1)
        closer = (own < distance[left]) | ((own == distance[left]) & (number < best[left]))
        at = left[closer]
        best[at], distance[at] = number, own[closer]
        reach[at] = np.sqrt(distance[at].astype(np.float64)) * (1 + MARGIN)
    return best, distance


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
            vec_id: str = "vec_id", column: str = "embedding", seed: str = "1") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of moving them to their vectors' means.

    Starts from the vectors whose ids have the smallest hashes.  Returns
    (id, cluster, distance) for each vector, the distance squared, and the
    centroids, one row each.
    """
    checkpoint_root(vectors.sparkSession)
    whole = whole_vectors(vectors.select(F.col(f"`{vec_id}`").alias("__id"), F.col(f"`{column}`").alias("__vector")),
                          "__vector", size, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("__id").cast("string"), F.lit(""))), 256)
    first = whole.select("__vector").orderBy(rank, "__vector").limit(clusters).collect()
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, size)
    pivots = choose_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("__vector"), size)
            apart = _distances(vectors, pivots).T.ravel()
            offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(apart))], measured.names)

    measured = StructType([*whole.schema.fields, StructField("__pivots", ArrayType(DoubleType()))])
    stored = whole.mapInArrow(measure, measured).checkpoint()

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch.column("__vector"), size)
        apart = batch.column("__pivots").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(pivots)).T
        return vectors, *nearest(vectors, apart, pivots, centroids)

    def moved(centroids: np.ndarray) -> np.ndarray:
        """Each centroid at the mean of its vectors, rounded down; those without any stay."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, best, _ = assigned(batch, centroids)
                used = np.unique(best)
                sums = np.array([np.append(vectors[best == c].sum(axis=0), np.count_nonzero(best == c)) for c in used])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(used, size + 1)), pa.array(np.tile(np.arange(size + 1), len(used))),
                     pa.array(sums.ravel())], ["cluster", "at", "total"])

        total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        sums = stored.mapInArrow(add_up, "cluster long, at long, total long").groupBy("cluster", "at").agg(total)
        # One row for each component of each centroid.
        found = {(row["cluster"], row["at"]): int(row["total"]) for row in sums.collect()}
        return np.array([[found[c, i] // found[c, size] if (c, size) in found else centroids[c, i] for i in range(size)]
                         for c in range(len(centroids))], np.int64).reshape(-1, size)

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("__id"), pa.array(best.astype(np.int32)), pa.array(distance)], result.names)

    result = StructType([StructField(vec_id, whole.schema["__id"].dataType), StructField("cluster", IntegerType()),
                         StructField("distance", LongType())])
    return stored.mapInArrow(assign, result).checkpoint(), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings of ``folder``, with each cluster's sum of distances and a digest of its centroid."""
    assigned, centroids = cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))
    # One row for each cluster.
    inertia = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                               "inertia", "centroid_sha256")
