"""Compressed values, for texts that have to travel through a shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField

from tracelens.llm.words import SLICE_BYTES, derive, slices


def press(value: bytes) -> bytes:
    return len(value).to_bytes(8, "little") + pa.Codec("zstd").compress(value, asbytes=True)


def release(value: bytes) -> bytes:
    return pa.Codec("zstd").decompress(value[8:], int.from_bytes(value[:8], "little"), asbytes=True)


def packed_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches whose ``__packed`` texts fit into little memory once released."""
    for batch in batches:
        yield from slices(batch, "__packed", SLICE_BYTES // 2)


def pack(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with the text column replaced by ``__packed`` (null stays null) and ``__version``.

    The version is a hash of the text; it tells rows with the same id apart.
    """
    def compute(part: pa.RecordBatch) -> list:
        texts = [x if x is None else x.encode() for x in part.column("__text").to_pylist()]
        return [[0 if x is None else int.from_bytes(hashlib.blake2b(x, digest_size=8).digest(), "little", signed=True)
                 for x in texts],
                pa.array([None if x is None else press(x) for x in texts], pa.binary())]

    return derive(rows, text, [c for c in rows.columns if c != text],
                  [StructField("__version", LongType()), StructField("__packed", BinaryType())], compute)
