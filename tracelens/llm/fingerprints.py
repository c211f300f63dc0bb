"""Document fingerprints: MinHash signatures under many universal hash functions.

``fingerprint`` gives each whole text a signature in vectorised numpy, and
``likeness`` of two signatures estimates the share of five-word shingles the
texts have in common.  ``similar_documents`` joins bands of the signatures in
Spark and confirms each candidate on the full shingle sets.
``compare_with_next`` shows how a fingerprint reacts to an edit: half of each
text is replaced by the beginning of its successor.

Defined results: null counts as the empty text; a text without words has the
highest value everywhere, so it is like other such texts and unlike all else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from tracelens.llm.compression import press, release
from tracelens.llm.minhash import as_lists, near_pairs, shingle_sets, signatures, text_shingles
from tracelens.llm.words import SLICE_BYTES, derive, mix, slices
from tracelens.session import checkpoint_root

PERMUTATIONS = 128

#: Signatures are joined on 32 bands of 4 values: a pair at 75 % is missed about once in 200,000.
BAND_VALUES = 4


def _signatures(texts: list[str]) -> np.ndarray:
    return signatures(*text_shingles(pa.array(texts, pa.string())), PERMUTATIONS)


def _as_hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of equal values in two fingerprints, 0 to 1."""
    left, right = (np.frombuffer(bytes.fromhex(x), np.uint32) for x in (one, other))
    return float((left == right).mean())


def fingerprint(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text, as hexadecimal digits."""
    return derive(docs, "text", docs.columns, [StructField(column, StringType())], lambda part: [
        [_as_hex(row) for row in signatures(*text_shingles(part.column("__text")), PERMUTATIONS)]])


def similar_documents(docs: DataFrame) -> DataFrame:
    """Confirmed near copies (a, b): each document with the first one of every band it shares.

    A band held by many documents gives one pair per member, not all pairs.
    """
    checkpoint_root(docs.sparkSession)

    def bands(part: pa.RecordBatch) -> list:
        values, bounds = text_shingles(part.column("__text"))
        rows = signatures(values, bounds, PERMUTATIONS).astype(np.uint64)
        keys = np.zeros((len(rows), PERMUTATIONS // BAND_VALUES), np.uint64)
        for k in range(BAND_VALUES):
            keys = mix(keys * np.uint64(31) + rows[:, k::BAND_VALUES])
        keys += np.arange(keys.shape[1], dtype=np.uint64)
        filled = np.diff(bounds) > 0
        return [as_lists(keys[filled].ravel(), np.concatenate([[0], np.cumsum(filled * keys.shape[1])]))]

    posted = (derive(docs, "text", ["doc_id"], [StructField("bands", ArrayType(LongType()))], bands)
              .select(F.col("doc_id").alias("b"), F.explode("bands").alias("band")).checkpoint())
    first = posted.groupBy("band").agg(F.min("b").alias("a"), F.count("*").alias("members")).where("members > 1")
    pairs = posted.join(first, "band").where("a < b").select("a", "b").distinct().checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return near_pairs(pairs, shingle_sets(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")))


def in_order_with_successor(docs: DataFrame) -> DataFrame:
    """Texts dealt into ranges of doc_id, each range followed by the first text of the next.

    Returns range, is_successor and packed (the compressed text) in order of
    doc_id within partitions.  Range borders are ids that occur, so a task
    knows from the id alone whether a row also closes the range before it.
    The row after the last is the first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10_000)).first()
    borders = np.unique([found[0] or 0, *(found[1] or [])]).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, "text", 8 * SLICE_BYTES)):
            ids = batch.column("doc_id").fill_null(int(borders[0])).to_numpy(zero_copy_only=False)
            texts = [x.encode() for x in batch.column("text").fill_null("").to_pylist()]
            part = np.maximum(np.searchsorted(borders, ids, "right") - 1, 0)
            again = np.flatnonzero(borders[part] == ids)
            rows = np.concatenate([np.arange(len(ids)), again])
            packed = [press(x) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([part, (part[again] - 1) % len(borders)]), pa.int64()),
                 pa.array(np.arange(len(rows)) >= len(ids)), batch.column("doc_id").take(pa.array(rows)),
                 pa.array([packed[i] for i in rows], pa.binary())], ["range", "is_successor", "doc_id", "packed"])

    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        deal, "range long, is_successor boolean, doc_id long, packed binary")
    return dealt.repartition(parts, "range").sortWithinPartitions("range", "is_successor", "doc_id", "packed")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited version, and compare them.

    The edited text has its last half (rounded down) replaced by as many
    characters from the start of the next document, or by all of a shorter one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, successor, packed in zip(*(batch.column(c) for c in ("doc_id", "is_successor", "packed"))):
                yield doc_id.as_py(), successor.as_py(), release(packed.as_py()).decode()

    def finish(block: list[tuple]) -> pa.RecordBatch:
        """Rows for all but the last of the block, which only serves as a successor."""
        texts = [text for _, _, text in block]
        own = _signatures(texts)
        at = [i for i in range(len(block) - 1) if not block[i][1]]
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in at]
        changed = _signatures(edited)
        after = [i + 1 for i in at]
        return pa.RecordBatch.from_arrays([
            pa.array([block[i][0] for i in at], pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            pa.array([_as_hex(own[i]) for i in at], pa.string()), pa.array([_as_hex(x) for x in changed], pa.string()),
            pa.array((own[at] == changed).mean(axis=1), pa.float64()),
            pa.array((own[at] == own[after]).mean(axis=1), pa.float64())],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for row in rows(batches):
            block.append(row)
            size += len(row[2])
            if size > SLICE_BYTES and len(block) > 1:
                yield finish(block)
                block, size = block[-1:], len(block[-1][2])
        if len(block) > 1:
            yield finish(block)

    return in_order_with_successor(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of ``folder``, of their edited texts, and how like they are."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
