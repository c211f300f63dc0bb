"""Words and word n-grams of whole texts, found and hashed for many texts at once.

A word is a maximal run of characters other than ASCII white space.  All
positions are found on the UTF-8 bytes of an Arrow text column with numpy, so
a text costs a few nanoseconds per byte whatever its length.  Texts are never
cut: the batches Spark hands over are only divided between texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: The definition of a word as a regular expression.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Text bytes worked on at once; a single longer text is taken whole.
SLICE_BYTES = 1 << 19

_GAP = np.zeros(256, np.uint8)
_GAP[[0x20, *range(0x09, 0x0E)]] = 1

#: Byte classes: 0 white space, 1 part of a word.
PLAIN = 1 - _GAP
#: The same with ASCII punctuation as a class of its own, which splits "end.***" into two tokens.
PUNCTUATED = PLAIN.copy()
PUNCTUATED[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2

_SCATTER = np.random.default_rng(20_11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_SCATTER_LOWER = _SCATTER[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        grown = np.empty((2, max(n + 1, SLICE_BYTES + 1)), np.uint64)
        grown[0], grown[1] = _BASE, _BASE_INVERSE
        grown[:, 0] = 1
        _powers = np.multiply.accumulate(grown, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of a run of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word; ``lower`` reads A-Z as a-z."""
        power = _powers_up_to(len(self.data))
        terms = (_SCATTER_LOWER if lower else _SCATTER)[self.data]
        terms *= power[0, :len(terms)]
        total = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * power[1, self.starts])

    def word_bytes(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and each text's bounds; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def find_words(texts: pa.Array, classes: np.ndarray = PLAIN) -> Words:
    """Find every word of every text of an Arrow column."""
    data, bounds = text_bytes(texts)
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[bounds] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] != 0 if len(data) else np.zeros(0, bool)
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return Words(data, starts, ends, np.searchsorted(starts, bounds), bounds)


def ngrams(values: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n consecutive words inside one text, and each text's bounds among them.

    ``values`` are word hashes.  A text with fewer than n words has none.
    """
    per_text = np.maximum(np.diff(first) - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], per_text)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + values[at + k]
    return mix(total), bounds


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Divide a batch between rows so that each part has at most ``limit`` bytes in a column, or one row."""
    texts = batch.column(column)
    sizes = np.frombuffer(texts.buffers()[1], np.int64 if str(texts.type).startswith("large") else np.int32)
    ends = sizes[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def derive(docs: DataFrame, text: str, keep: list[str], fields: list[StructField],
           compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Columns ``keep`` of ``docs`` next to new columns computed from whole texts.

    ``compute`` gets a part of a batch with the columns ``keep`` and ``text``
    and returns one array per new field.  A kept column that has the name of
    a new one gives way to it.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in new]
    schema = StructType([docs.schema[c] for c in keep] + list(fields))
    source = docs.select(*[F.col(f"`{c}`") for c in keep],
                         F.col(f"`{text}`").cast("string").alias("__text"))
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))] + [pa.array(x) for x in compute(part)], names)

    return source.mapInArrow(run, schema)


def shingles(values: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``ngrams``, but a text with 1 to n - 1 words has its whole word sequence as the only one."""
    grams, bounds = ngrams(values, first, n)
    counts, per_text = np.diff(first), np.diff(bounds)
    out_bounds = np.concatenate([[0], np.cumsum(per_text + ((counts > 0) & (counts < n)))])
    out = np.empty(out_bounds[-1], np.uint64)
    out[np.arange(len(grams)) + np.repeat(out_bounds[:-1] - bounds[:-1], per_text)] = grams
    for length in range(1, n):
        texts = np.flatnonzero(counts == length)
        total = np.zeros(len(texts), np.uint64)
        for k in range(length):
            total = total * np.uint64(_BASE) + values[first[texts] + k]
        out[out_bounds[texts]] = mix(total)
    return out, out_bounds


def distinct_in_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in rising order, and each text's bounds among them."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
