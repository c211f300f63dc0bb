"""Byte-level BPE for a whole corpus: every distinct word is encoded once.

1. Texts are split into the units BPE works on (a word with the space before
   it, a number, a run of punctuation or of white space).  Blocks of texts
   become lists of positions into the block's own distinct words.
2. The distinct words of all blocks meet in one shuffle and are encoded once.
3. The ids are joined back to the blocks' words, and each block puts its texts
   together again by position.
4. Decoding looks every id up in the table of token bytes.

A frequent word costs one row per block, never one per occurrence, and the
join on words can be split where a word is in very many blocks.

Defined results: a null text counts as empty and has no ids; ids and bytes of
equal texts are equal; any text comes back unchanged from decoding.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.compression import press, release
from tracelens.llm.words import Words, slices, text_bytes

#: How a text is split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], _OTHER) for i in range(sys.maxunicode + 1)], np.uint8)
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
           0x3000]] = _SPACE
    return table


def split_units(texts: pa.Array) -> Words:
    """What ``SPLIT_PATTERN`` finds in each text, for a whole column at once; the units cover their text."""
    data, bounds = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    size = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
    offset = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    borders = np.searchsorted(offset, bounds)
    kind = _classes()[points]
    n = len(points)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(data, empty, empty, np.zeros(len(bounds), np.int64), bounds)

    begins = np.zeros(n + 1, bool)
    begins[borders] = True
    fresh = begins[:n].copy()
    change = fresh.copy()
    change[1:] |= kind[1:] != kind[:-1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (points[:-1] == 0x20) & ~fresh[1:]
    space = kind == _SPACE
    # A run of white space begins a unit; so does its last character if a word follows in the
    # same text; a word begins one unless it takes the blank before it along.
    start = change & (space | ~after_blank)
    start[:-1] |= space[:-1] & ~space[1:] & ~fresh[1:]
    for p in np.flatnonzero((points == 0x27) & change & ~after_blank):
        text_end = borders[np.searchsorted(borders, p, "right")]
        following = "".join(map(chr, points[p + 1:min(p + 3, text_end)]))
        ending = next((c for c in _CONTRACTIONS if following.startswith(c)), None)
        if ending:
            start[p + 1] = False
            if p + 1 + len(ending) < text_end:
                start[p + 1 + len(ending)] = True
    at = np.flatnonzero(start)
    starts = offset[at]
    return Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(at, borders), bounds)


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: one token per line, its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(4)
def token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of every token, by id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {int(number): base64.b64decode(token) for token, number in pairs}
    return [table.get(i, b"") for i in range(max(table) + 1)]


@lru_cache(4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={token: i for i, token in enumerate(token_bytes(ranks)) if token})


def gather(values: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``values[bounds[i]:bounds[i + 1]]`` for each i of ``at``, end to end, and their bounds."""
    sizes = np.diff(bounds)[at]
    out = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(out[-1])
    index += np.repeat(bounds[at] - out[:-1], sizes)
    return values[index], out


class WordEncoder:
    """Encodes texts word by word and remembers the words, up to ``limit`` of them."""

    def __init__(self, ranks: bytes, limit: int = 1_000_000):
        self.encoding, self.limit = _encoding(ranks), limit
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def slots_of(self, hashes: np.ndarray, words: Words, example: np.ndarray) -> np.ndarray:
        """Where the ids of each distinct word are kept; ``example`` is one place of each in ``words``."""
        if len(self.hashes) > self.limit:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            encode = self.encoding.encode_ordinary
            found = [encode(words.word_bytes(i).decode()) for i in example[new]]
            slots = np.arange(len(new)) + len(self.bounds) - 1
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, sizes.sum())])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.slots = np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.hashes, hashes)
        return self.slots[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and each text's bounds among them."""
        words = split_units(texts)
        hashes, example, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        ids, bounds = gather(self.ids, self.bounds, np.zeros(0, np.int64)) if not len(hashes) else gather(
            *self._tables(hashes, words, example), inverse)
        return ids, bounds[words.first]

    def _tables(self, hashes: np.ndarray, words: Words, example: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = self.slots_of(hashes, words, example)
        return gather(self.ids, self.bounds, slots)


@lru_cache(2)
def word_encoder(ranks: bytes) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(ranks)


#: Text bytes whose words are listed together; a single longer text makes a block of its own.
BLOCK_BYTES = 8 << 20

_LAST = 1 << 30


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Cut a task's input into blocks named by a digest of their texts.

    The same input gives the same blocks again; equal blocks share their words.
    """
    size, parts, name = 0, [], hashlib.blake2b(digest_size=8)
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = text_bytes(part.column("text"))
            name.update(bounds.tobytes())
            name.update(data)
            size += len(data)
            parts.append(part)
            if size >= BLOCK_BYTES:
                yield int.from_bytes(name.digest(), "little", signed=True), parts
                size, parts, name = 0, [], hashlib.blake2b(digest_size=8)
    if parts:
        yield int.from_bytes(name.digest(), "little", signed=True), parts


def _distinct_words(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, list[bytes]]:
    """Hashes of the distinct words of a block in rising order, and the words."""
    hashes, found = [], []
    for part in parts:
        words = split_units(part.column("text"))
        own, example = np.unique(words.hashes(), return_index=True)
        hashes.append(own)
        found += [words.word_bytes(i) for i in example]
    every, first = np.unique(np.concatenate(hashes), return_index=True)
    return every, [found[i] for i in first]


def _frame(rows: list[tuple]) -> pa.RecordBatch:
    block, bucket, payload = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(bucket, pa.int32()),
                                       pa.array(payload, pa.binary())], ["block", "bucket", "payload"])


def encode_corpus(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and ids (array) of every text.

    ``docs`` is read twice and must give the same rows in the same order both
    times, as files do; write out a shuffled DataFrame first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = "block long, bucket int, payload binary"
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in _blocks(batches):
            hashes, words = _distinct_words(part)
            edges = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
            for bucket in np.flatnonzero(np.diff(edges)):
                own = words[edges[bucket]:edges[bucket + 1]]
                sizes = np.fromiter(map(len, own), np.uint32, len(own))
                payload = len(own).to_bytes(4, "little") + sizes.tobytes() + b"".join(own)
                yield _frame([(block, bucket, press(payload))])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = _encoding(shared.value).encode_ordinary, {}
        for batch in batches:
            for block, bucket, payload in zip(*(c.to_pylist() for c in batch.columns)):
                raw = release(payload)
                count = int.from_bytes(raw[:4], "little")
                ends = np.cumsum(np.frombuffer(raw, np.uint32, count, 4), dtype=np.int64) + 4 + 4 * count
                ids, start = [], 4 + 4 * count
                for end in ends.tolist():
                    word = raw[start:end]
                    start = end
                    if word not in known:
                        known[word] = np.array(encode(word.decode()), np.uint32).tobytes()
                    ids.append(known[word])
                sizes = np.fromiter(map(len, ids), np.uint32, count) // 4
                yield _frame([(block, bucket, press(count.to_bytes(4, "little") + sizes.tobytes() + b"".join(ids)))])

    def carry_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in _blocks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part[0].schema) as writer:
                for piece in part:
                    writer.write_batch(piece)
            yield _frame([(block, _LAST, press(sink.getvalue().to_pybytes()))])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, ids, last = [], [], None
        for batch in batches:
            for block, bucket, payload in zip(*(batch.column(i) for i in range(3))):
                if last and last[0] != block:
                    sizes, ids = [], []
                elif last == (block, bucket) and bucket.as_py() != _LAST:
                    continue  # the words of an equal block
                last = (block, bucket)
                raw = release(payload.as_py())
                if bucket.as_py() != _LAST:
                    count = int.from_bytes(raw[:4], "little")
                    sizes.append(np.frombuffer(raw, np.uint32, count, 4))
                    ids.append(np.frombuffer(raw, np.uint32, -1, 4 + 4 * count))
                    continue
                bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes or [[]]), dtype=np.int64)])
                table = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
                pieces = list(pa.ipc.open_stream(raw))
                units = [split_units(piece.column("text")) for piece in pieces]
                hashes = [words.hashes() for words in units]
                distinct = np.unique(np.concatenate([np.unique(h) for h in hashes]))
                for piece, words, own in zip(pieces, units, hashes):
                    found, ends = gather(table, bounds, np.searchsorted(distinct, own))
                    lists = pa.ListArray.from_arrays(pa.array(ends[words.first], pa.int32()),
                                                     pa.array(found.view(np.int32)))
                    yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists], ["doc_id", "ids"])

    encoded = (source.mapInArrow(list_words, schema).repartition(parts, "bucket").mapInArrow(encode_words, schema))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (encoded.union(source.mapInArrow(carry_texts, schema)).repartition(parts, "block")
            .sortWithinPartitions("block", "bucket").mapInArrow(put_together, f"doc_id {id_type}, ids array<int>"))


def decode_ids(ids: np.ndarray, table: list[bytes]) -> bytes:
    """The bytes that a list of ids stands for."""
    return b"".join([table[i] for i in ids.tolist()])


def document_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every document of ``folder``, decode it again, and return sizes and digests of both.

    ``ranks_file`` is a rank file; by default the multilingual one in TOKENIZER_DIR.
    """
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    shared = spark.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(shared.value)
        digits = [str(i) for i in range(len(table))]
        for batch in batches:
            lists = batch.column("ids")
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            ids, decoded = [], []
            for i in range(len(lists)):
                own = values[bounds[i]:bounds[i + 1]]
                ids.append(hashlib.sha256(",".join([digits[k] for k in own.tolist()]).encode()).hexdigest())
                decoded.append(hashlib.sha256(decode_ids(own, table)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = encode_corpus(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
