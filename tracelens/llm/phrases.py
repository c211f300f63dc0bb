"""Removal of passages that an earlier document already has.

A window is 13 consecutive words of one document.  Every word is removed that
lies in a window whose word sequence also starts in a document with a smaller
doc_id.  Windows are judged on the texts as given, not on what removal leaves.

1. Each window is represented by its anchor, the five-word run in it with the
   smallest hash.  Equal windows have equal anchors and neighbouring windows
   mostly share theirs, so a text has few.  An anchor found in one document
   only rules out all its windows.
2. Documents that are a copy of an earlier one throughout lose everything and
   are set aside.  The passages around shared anchors in the others are reduced
   to distinct ones, each with the first document that has it.  All others that
   have it lose it whole.
3. For the first document it remains to see which parts of the passage an even
   earlier one has in other surroundings.  Distinct passages are dealt out by
   anchor; each task confirms which word sequences recur, compiles them into an
   Aho-Corasick automaton of bounded size, and streams its passages through it.
   An anchor with more different passages than a task should hold has them
   compared window by window in Spark instead.
4. The word ranges found are joined back to the documents and cut out.

Defined results: null texts stay null and lose nothing; texts under 13 words
are unchanged; rows without a doc_id are neither changed nor a reason to
change others; rows that share an id never count as earlier than each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tracelens.llm.compression import pack, packed_slices, release
from tracelens.llm.minhash import as_lists
from tracelens.llm.words import Words, derive, distinct_in_text, find_words, ngrams
from tracelens.session import checkpoint_root, fresh_dir

WINDOW = 13
ANCHOR_WORDS = 5

#: Different passages around one anchor that one task compares; more are spread over tasks.
CROWDED_ANCHOR = 20_000

#: Words compiled into one automaton; a single larger group of passages is taken whole.
AUTOMATON_WORDS = 100_000

_PASSAGES = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int64()), ("from", pa.int32()),
                       ("to", pa.int32()), ("passage", pa.string())])
_LOCATED = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("low", pa.int64()),
                      ("ranges", pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))), ("crowded", pa.string())])


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and each text's bounds among them."""
    runs, bounds = ngrams(words.hashes(), words.first, ANCHOR_WORDS)
    inside = WINDOW - ANCHOR_WORDS + 1
    per_text = np.maximum(np.diff(bounds) - inside + 1, 0)
    out = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], per_text)
    least = runs[at]
    for k in range(1, inside):
        np.minimum(least, runs[at + k], out=least)
    return least, out


def shared_anchors(docs: DataFrame) -> DataFrame:
    """Per document the anchors that another document has too."""
    def compute(part: pa.RecordBatch) -> list:
        anchors, bounds = window_anchors(find_words(part.column("__text")))
        change = np.ones(len(anchors), bool)
        change[1:] = anchors[1:] != anchors[:-1]
        change[bounds[:-1][np.diff(bounds) > 0]] = True
        kept = np.concatenate([[0], np.cumsum(change)])
        return [as_lists(*distinct_in_text(anchors[change], kept[bounds]))]

    rows = (derive(docs, "text", ["doc_id"], [StructField("anchors", ArrayType(LongType()))], compute)
            .where("doc_id is not null").select("doc_id", F.explode("anchors").alias("anchor")))
    shared = rows.groupBy("anchor").agg(F.count("*").alias("documents")).where("documents > 1").select("anchor")
    return rows.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("__anchors"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """doc_id of every document whose whole text an earlier one has."""
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key_1"), F.xxhash64(F.lit(1), "text").alias("key_2"))
    first = texts.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # An id with several texts is left to the comparison of passages.
    single = texts.groupBy("doc_id").agg(F.min("key_1").alias("key_1"), F.min("key_2").alias("key_2"), F.count("*").alias("texts"))
    return single.where("texts = 1").join(first, ["key_1", "key_2"]).where("low < doc_id").select("doc_id")


def passages(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The stretches of words whose windows have a shared anchor, one row each; ``copies`` are left out.

    ``key`` is a hash of the words.  A task writes the words themselves only for
    the first document that it finds them in, so copies stay small.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in packed_slices(batches):
            rows = []
            for doc_id, version, packed, known in zip(*(c.to_pylist() for c in batch.columns)):
                text = b"" if packed is None else release(packed)
                words = text.split()
                anchors, _ = window_anchors(find_words(pa.array([text.decode()])))
                anchors = anchors.view(np.int64)
                starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)])
                ends = np.append(starts[1:], len(anchors)) + WINDOW - 1
                own = np.isin(anchors[starts], np.array(known, np.int64))
                for anchor, start, end in zip(*(x[own].tolist() for x in (anchors[starts], starts, ends))):
                    passage = b" ".join(words[start:end])
                    key = int.from_bytes(hashlib.blake2b(passage, digest_size=8).digest(), "little", signed=True)
                    rows.append((anchor, key, doc_id, version, start, end, None if key in seen else passage.decode()))
                    seen.add(key)
            yield _table(rows, _PASSAGES)

    packed = pack(docs.select(F.col("doc_id").cast("long"), "text"))
    return (packed.join(shared_anchors(docs).join(copies, "doc_id", "left_anti"), "doc_id")
            .select("doc_id", "__version", "__packed", "__anchors").sortWithinPartitions("doc_id").mapInArrow(cut, from_arrow_schema(_PASSAGES)))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema.names)


class _Letters(dict):
    """Gives every distinct word a character of its own, so that word sequences become short strings."""

    def __missing__(self, word: str) -> str:
        code = len(self) + 1
        self[word] = letter = chr(code if code < 0xD800 else code + 0x800)
        return letter


def locate_repeats(rows: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of words that an earlier document of the group has, for (doc_id, version, start, passage) rows."""
    letters = _Letters()
    spelt = ["".join([letters[w] for w in passage.split(" ")]) for _, _, _, passage in rows]
    first: dict[str, int] = {}
    recurring = set()
    for (doc_id, _, _, _), word_string in zip(rows, spelt):
        for i in range(len(word_string) - WINDOW + 1):
            window = word_string[i:i + WINDOW]
            known = first.setdefault(window, doc_id)
            if known != doc_id:
                recurring.add(window)
                first[window] = min(known, doc_id)
    if not recurring:
        return
    automaton = ahocorasick.Automaton()
    for window in recurring:
        automaton.add_word(window, first[window])
    automaton.make_automaton()
    for (doc_id, version, start, _), word_string in zip(rows, spelt):
        begin = end = -1
        for last, owner in automaton.iter(word_string):
            if owner < doc_id:
                if last - WINDOW + 1 > end:
                    if end > 0:
                        yield doc_id, version, start + begin, start + end
                    begin = last - WINDOW + 1
                end = last + 1
        if end > 0:
            yield doc_id, version, start + begin, start + end


def locate_in_first(found: DataFrame) -> DataFrame:
    """For each distinct passage its first document, and the ranges of it that earlier ones have in other passages.

    Those of a crowded anchor come back with their text and without ranges.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []  # the distinct passages of one anchor: anchor, key, first document, words
        waiting: list[tuple] = []  # those of anchors with several, until they fill an automaton
        done: list[tuple] = []
        last, size, crowded = (None, None), 0, False

        def compare() -> None:
            ranges: dict[int, list] = {}
            for _, i, begin, end in locate_repeats([(low, i, 0, text) for i, (_, _, low, text) in enumerate(waiting)]):
                ranges.setdefault(i, []).append({"from": begin, "to": end})
            done.extend((*row[:3], ranges.get(i, []), None) for i, row in enumerate(waiting))
            waiting.clear()

        def close() -> int:
            words = 0
            if crowded:
                done.extend((*row[:3], [], row[3]) for row in group)
            elif len(group) > 1:
                waiting.extend(group)
                words = sum(row[3].count(" ") + 1 for row in group)
            else:
                done.extend((*row[:3], [], None) for row in group)
            group.clear()
            return words

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != last[0]:
                    size += close()
                    crowded = False
                    if size > AUTOMATON_WORDS:
                        compare()
                        size = 0
                if row[:2] != last:
                    group.append(row)
                last = row[:2]
                if len(group) > CROWDED_ANCHOR:
                    crowded = True
                    close()
            if done:
                yield _table(done, _LOCATED)
                done.clear()
        close()
        compare()
        if done:
            yield _table(done, _LOCATED)

    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (found.where("passage is not null").select("anchor", "key", "doc_id", "passage").repartition(parts, "anchor")
            .sortWithinPartitions("anchor", "key", "doc_id").mapInArrow(run, from_arrow_schema(_LOCATED)))


def ranges_by_window(crowded: DataFrame) -> DataFrame:
    """The same for the passages of crowded anchors, by the first document of each window."""
    words = F.split("crowded", " ")
    windows = crowded.select("anchor", "key", "low", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.concat_ws(" ", F.slice(words, i, WINDOW)))
    ).alias("at", "window")).withColumn("window", F.sha2("window", 256))
    first = windows.groupBy("window").agg(F.min("low").alias("owner"))
    own = F.struct(F.col("at").alias("from"), (F.col("at") + WINDOW).alias("to"))
    return windows.join(first, "window").where("owner < low").groupBy("anchor", "key").agg(F.collect_list(own).alias("found"))


def repeated_ranges(found: DataFrame) -> DataFrame:
    """The word ranges of each document (doc_id, version) that an earlier one has, for its ``passages``."""
    located = locate_in_first(found).checkpoint()
    crowded = located.where("crowded is not null")
    if not crowded.isEmpty():
        located = located.join(ranges_by_window(crowded), ["anchor", "key"], "left").withColumn(
            "ranges", F.coalesce("found", "ranges"))
    located = located.select("anchor", "key", "low", "ranges")
    shifted = F.transform("ranges", lambda r: F.struct((r["from"] + F.col("from")).alias("from"), (r["to"] + F.col("from")).alias("to")))
    own = F.when(F.col("low") < F.col("doc_id"), F.array(F.struct("from", "to"))).otherwise(shifted)
    return (found.select("anchor", "key", "doc_id", "version", "from", "to")
            .join(located, ["anchor", "key"]).select("doc_id", "version", own.alias("ranges")).where("size(ranges) > 0"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated words cut out of text, and n_words and n_removed of each row.

    A cut takes the white space after the removed words with it.
    """
    checkpoint_root(docs.sparkSession)
    folder = fresh_dir(docs.sparkSession, "passages")
    copies = exact_copies(docs).checkpoint()
    passages(docs, copies).write.option("compression", "zstd").parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    ranges = repeated_ranges(found)
    # A copy goes without a version: all of it is removed.
    whole = copies.select("doc_id", *[F.lit(None).cast(ranges.schema[c].dataType).alias(c) for c in ("version", "ranges")])
    marks = ranges.union(whole).groupBy(F.col("doc_id").alias("__doc_id")).agg(
        F.collect_list(F.struct("version", "ranges")).alias("__marks"))
    packed = pack(docs.drop("n_words", "n_removed"))
    joined = packed.join(marks, F.col("doc_id") == F.col("__doc_id"), "left").drop("__doc_id")
    keep = [c for c in joined.columns if not c.startswith("__")]
    schema = StructType([joined.schema[c] for c in keep] + [
        StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed_slices(batches):
            texts, counts, removed = [], [], []
            for packed_text, version, marks in zip(*(batch.column(c).to_pylist() for c in ("__packed", "__version", "__marks"))):
                text = None if packed_text is None else release(packed_text)
                marks = marks or []
                if any(m["version"] is None for m in marks) and len(words := text.split()) >= WINDOW:
                    texts.append(text[:text.index(words[0])])
                    counts.append(len(words))
                    removed.append(len(words))
                    continue
                spans = [span for m in marks if m["version"] == version for span in m["ranges"]]
                if not spans:
                    texts.append(text)
                    counts.append(len(text.split()) if text else 0)
                    removed.append(0)
                    continue
                words = find_words(pa.array([text.decode()]))
                gone = np.zeros(len(words.starts) + 1, np.int32)
                np.add.at(gone, [s["from"] for s in spans], 1)
                np.add.at(gone, [s["to"] for s in spans], -1)
                gone = np.cumsum(gone)[:-1] > 0
                following = np.append(words.starts[1:], len(text))
                pieces, at = [], 0
                for i in np.flatnonzero(gone):
                    pieces.append(text[at:words.starts[i]])
                    at = following[i]
                texts.append(b"".join([*pieces, text[at:]]))
                counts.append(len(gone))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(texts, pa.binary()).cast(pa.string()),
                                                   pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                [f.name for f in schema])

    return joined.mapInArrow(cut, schema).select(*docs.columns, *[
        c for c in ("n_words", "n_removed") if c not in docs.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document of ``folder``, how many an earlier document already has, and a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
