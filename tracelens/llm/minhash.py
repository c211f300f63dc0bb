"""MinHash signatures of shingle sets, and exact similarity of given pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from tracelens.llm.words import derive, distinct_in_text, find_words, shingles

SHINGLE_WORDS = 5

#: Two sets are near copies from this percentage of common shingles.
NEAR_PERCENT = 75


def permutations(count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``count`` universal hash functions on 64-bit values."""
    random = np.random.default_rng(seed)
    factors, offsets = random.integers(0, 1 << 63, (2, count), dtype=np.uint64)
    return factors * np.uint64(2) + np.uint64(1), offsets


def signatures(values: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """One row of ``count`` 32-bit minima per text; a text without shingles gets the largest value throughout."""
    out = np.full((len(bounds) - 1, count), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        starts = bounds[filled]
        for k, (factor, offset) in enumerate(zip(*permutations(count))):
            hashed = values * factor
            hashed += offset
            out[filled, k] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
    return out


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text (five words, A-Z lower-cased), repeats included."""
    words = find_words(texts)
    return shingles(words.hashes(lower=True), words.first, SHINGLE_WORDS)


def as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the full set of distinct shingles of each text, as 64-bit hashes."""
    return derive(docs, "text", ["doc_id"], [StructField("shingles", ArrayType(LongType()))],
                  lambda part: [as_lists(*distinct_in_text(*text_shingles(part.column("__text"))))])


def near_pairs(pairs: DataFrame, sets: DataFrame, percent: int = NEAR_PERCENT) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose full shingle sets are near copies.

    ``sets`` has doc_id and shingles, one row per document of a pair.
    """
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("__left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("__right"))
    common = F.size(F.array_intersect("__left", "__right"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("__common"), (F.size("__left") + F.size("__right")).alias("__sum"))
            .where((F.col("__common") > 0)
                   & (100 * F.col("__common") >= percent * (F.col("__sum") - F.col("__common"))))
            .select("a", "b"))
