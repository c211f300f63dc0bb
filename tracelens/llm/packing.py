"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Only the lengths decide how pieces fit together, and there are at most as many
different lengths as a sequence has places.  So Spark counts the pieces of each
length, a plan is made from those counts alone (its size depends on the
capacity, not on the corpus), and every piece looks up its place from its
length and its rank among pieces of that length.

The plan works by exact complements: for the longest piece left, look for one,
two or three available lengths that sum to exactly the gap, and repeat that
combination as often as the counts allow.  What has no exact partner is packed
best-fit, largest first, together with short pieces held back for it.

Defined results: a null or empty text is a document of its closing token only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tracelens.llm.bpe import read_ranks, word_encoder
from tracelens.llm.words import derive
from tracelens.session import checkpoint_root

SEQUENCE_TOKENS = 1024

#: Pieces up to these shares of a sequence are kept for the best fit; each share gives a plan of its own.
HELD_BACK = (0, 0.03, 0.1, 0.2, 0.35, 1)

#: Closes every document.
END_TOKEN = 2


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS, end: int = END_TOKEN,
                 with_ids: bool = False) -> DataFrame:
    """doc_id and its pieces: piece, start, length, and ids_crc32 or the ids themselves.

    A document longer than ``capacity`` is cut into full pieces from its end,
    so only its first piece may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(part: pa.RecordBatch) -> list:
        ids, bounds = word_encoder(shared.value).encode(part.column("__text"))
        ids = np.insert(ids, bounds[1:], end).astype("<u4")
        bounds = bounds + np.arange(len(bounds))
        sizes = np.diff(bounds)
        counts = -(-sizes // capacity)
        ends = np.concatenate([[0], np.cumsum(counts)])
        piece = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
        stop = np.repeat(sizes, counts) - (np.repeat(counts, counts) - 1 - piece) * capacity
        start = np.maximum(stop - capacity, 0)
        first = np.repeat(bounds[:-1], counts)
        spans = list(zip((first + start).tolist(), (first + stop).tolist()))
        columns = {"piece": pa.array(piece, pa.int64()), "start": pa.array(start, pa.int64()),
                   "length": pa.array(stop - start, pa.int64())}
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                pa.array([*(a for a, _ in spans), len(ids)], pa.int32()), pa.array(ids.view(np.int32)))
        else:
            columns["ids_crc32"] = pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64())
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.StructArray.from_arrays(list(columns.values()), list(columns)))]

    fields = [StructField(n, LongType()) for n in ("piece", "start", "length")]
    fields.append(StructField("ids", ArrayType(IntegerType())) if with_ids else StructField("ids_crc32", LongType()))
    return derive(docs, "text", ["doc_id"], [StructField("pieces", ArrayType(StructType(fields)))],
                  compute).select("doc_id", F.inline("pieces"))


def _exact_partners(gap: int, counts: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the largest first."""
    if counts[gap]:
        return [gap]
    have = counts > 0
    sizes = np.arange(gap + 1)
    pairs = sizes[have[:gap + 1] & have[gap::-1] & (2 * sizes >= gap)]
    for x in pairs[::-1].tolist():
        if 2 * x != gap or counts[x] > 1:
            return [x, gap - x]
    present = np.flatnonzero(have[:gap])[::-1]
    for x in present[3 * present >= gap].tolist():
        rest = gap - x
        other = present[(present <= min(x, rest - 1)) & (2 * present >= rest)]
        for y in other[have[rest - other]].tolist():
            z = rest - y
            if all(counts[v] >= [x, y, z].count(v) for v in (x, y, z)):
                return [x, y, z]
    return None


def _best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Each piece, longest first, into the fullest sequence that has room for it; equal sequences move together."""
    groups: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    is_open = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            gap = length + int(is_open[length:].argmax())
            parts, times = groups[gap].pop() if is_open[gap] else ([], left)
            gap = gap if parts else capacity
            fit = min(gap // length, left)
            used = min(times, left // fit)
            if parts and used < times:
                groups[gap].append((parts, times - used))
            groups[gap - fit * length].append((parts + [length] * fit, used))
            is_open[gap], is_open[gap - fit * length] = bool(groups[gap]), True
            left -= used * fit
    return [group for same_gap in groups for group in same_gap]


def _plan(lengths: dict[int, int], capacity: int, held_back: int) -> list[tuple[list[int], int]]:
    """Exact combinations of pieces of at least ``held_back`` tokens, then best fit for all others."""
    counts, rest = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        (counts if length >= held_back else rest)[length] = count
    plan = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            partners = [] if length == capacity else _exact_partners(capacity - length, counts)
            counts[length] += 1
            if partners is None:
                rest[length], counts[length] = counts[length], 0
                continue
            parts = [length, *partners]
            times = min(int(counts[x]) // parts.count(x) for x in parts)
            for x in parts:
                counts[x] -= times
            plan.append((parts, times))
    return plan + _best_fit_decreasing(rest, capacity)


def plan_sequences(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each, for ``lengths`` (length to number of pieces).

    Short pieces fill the gaps that exact combinations leave, so plans that
    hold back more or fewer of them are compared and the shortest is taken.
    """
    plans = (_plan(lengths, capacity, int(share * capacity) + 1) for share in HELD_BACK)
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with the sequence_id and offset of each."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.withColumn("__part", F.spark_partition_id()).checkpoint()
    per_part = pieces.groupBy("length", "__part").agg(F.count("*").alias("__count"))
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_part.select("length", "__part", F.coalesce(F.sum("__count").over(before), F.lit(0)).alias("__earlier"))
    own = Window.partitionBy("length", "__part").orderBy("doc_id", "piece")
    ranked = pieces.join(earlier, ["length", "__part"]).withColumn(
        "__rank", F.row_number().over(own) - 1 + F.col("__earlier")).drop("__part", "__earlier")

    # At most ``capacity`` rows.
    counted = {row["length"]: row["n"] for row in per_part.groupBy("length").agg(F.sum("__count").alias("n")).collect()}
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = dict.fromkeys(counted, 0), 0
    for parts, times in plan_sequences(counted, capacity):
        offset = 0
        for length in parts:
            slots.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = {length: np.array(rows).T for length, rows in slots.items()}
    kept = [c for c in ranked.columns if c not in ("__rank", "sequence_id", "offset")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "__rank"))
            found = np.zeros((2, len(ranks)), np.int64)
            for length in np.unique(lengths):
                mine = np.flatnonzero(lengths == length)
                first_rank, first_sequence, offset = places[int(length)]
                at = np.searchsorted(first_rank, ranks[mine], "right") - 1
                found[:, mine] = first_sequence[at] + ranks[mine] - first_rank[at], offset[at]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(x) for x in found],
                                             [*kept, "sequence_id", "offset"])

    schema = StructType([ranked.schema[c] for c in kept]
                        + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(look_up, schema).select(
        *[c for c in pieces.columns if c in kept], "sequence_id", "offset")


def default_ranks() -> bytes:
    """The English rank file in TOKENIZER_DIR."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def pack_documents(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of ``SEQUENCE_TOKENS`` tokens."""
    return place_pieces(token_pieces(docs, ranks or default_ranks()))


def token_sequences(docs: DataFrame, places: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """The packed sequences (sequence_id, ids) of ``docs``, from the places ``pack_documents`` gave its pieces."""
    pieces = token_pieces(docs, ranks or default_ranks(), with_ids=True).select("doc_id", "piece", "ids")
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (pieces.join(places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
            .groupBy("sequence_id").agg(inside.alias("parts")).select("sequence_id", F.flatten("parts.ids").alias("ids")))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of ``folder`` into training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
