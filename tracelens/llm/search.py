"""Ranked lexical search: the highest-scoring documents for each of a set of queries.

The corpus stays in place.  A first scan counts terms over all documents; a
second one ranks each block of documents for every query, term at a time:

1. a query's terms are taken rarest first, and each opens an accumulator for
   every document of the block that holds it;
2. once the bounds of the terms still to come cannot lift a new document to
   the k-th best partial score, no accumulators are opened any more;
3. the documents that have one are updated by all further terms, so their
   scores are exact.

A block returns its own best documents, and Spark merges those per query, in
two steps, so that no task meets the results of all blocks.  Only the terms of
the queries travel to the tasks, in portions of bounded size.

Defined results: a null or empty text has no terms, neither finds nor is found;
rows that share a query id form one query; repeated documents are ranked one by
one; documents without an id come last among equal scores.  Terms are compared
by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tracelens.llm.words import find_words, slices

#: Byte classes of terms: ASCII letters and digits, and all other characters beyond ASCII.
TERMS = np.ones(256, np.uint8)
TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 0

#: Characters of query text handled in one pass over the corpus, if no single query has more.
PORTION_CHARS = 16_000_000
#: Postings ranked together in one block, if no single document has more.
BLOCK_POSTINGS = 4_000_000
#: Groups in which the results of blocks are merged first.
MERGE_GROUPS = 64


@dataclass
class Queries:
    """Queries as positions in ``terms``, the rising hashes of all their terms."""

    ids: pa.Array
    terms: np.ndarray
    of_query: list[np.ndarray]


@dataclass
class Statistics:
    """Documents with a term, terms in all of them, and for each query term the documents holding it."""

    documents: int
    length: int
    frequency: np.ndarray

    def weights(self) -> np.ndarray:
        """How much each term counts: rare ones more."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(f) + 1)))
                         for f in self.frequency], np.int64)

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Larger for longer documents, 100 at the mean length; whole numbers of any size."""
        return np.array([10 + 90 * int(n) * self.documents // max(1, self.length) for n in lengths], np.int64)


def read_queries(ids: pa.Array, texts: pa.Array) -> Queries:
    """The distinct terms of every query; texts with the same id belong together."""
    words = find_words(texts, TERMS)
    terms, at = np.unique(words.hashes(lower=True), return_inverse=True)
    encoded = pc.dictionary_encode(ids, null_encoding="encode")
    owner = encoded.indices.to_numpy()[words.text_of_word()]
    pairs = np.unique(owner * max(1, len(terms)) + at)
    ends = np.searchsorted(pairs // max(1, len(terms)), np.arange(1, len(encoded.dictionary)))
    return Queries(encoded.dictionary, terms, np.split(pairs % max(1, len(terms)), ends))


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, text, occurrences) of the given terms, one entry per text and term, and the length of each text."""
    words = find_words(texts, TERMS)
    hashes = words.hashes(lower=True)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[at] == hashes
    pairs, count = np.unique(words.text_of_word()[hit] * len(terms) + at[hit], return_counts=True)
    return pairs % len(terms), pairs // len(terms), count, words.counts


def corpus_statistics(docs: DataFrame, queries: Queries, shared) -> Statistics:
    """Counts over all documents; ``shared`` is ``queries`` as broadcast."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "__text"):
                term, _, _, lengths = _postings(part.column("__text"), terms)
                total[:-2] += np.bincount(term, minlength=len(terms))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    # One row per query term and two more.
    rows = docs.select("__text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(queries.terms) + 2, np.int64)
    for row in rows:
        total[row["at"]] = row["n"]
    return Statistics(int(total[-2]), int(total[-1]), total[:-2])


class Block:
    """The postings of a run of documents, by term; documents count from 0 in the order of their ids."""

    def __init__(self, parts: list[tuple], n_terms: int, statistics: Statistics, weights: np.ndarray):
        ids = pa.concat_arrays([part[0] for part in parts])
        order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
        self.ids = ids.take(pa.array(order))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        first = np.cumsum([0] + [len(part[0]) for part in parts])
        term = np.concatenate([part[1] for part in parts])
        document = place[np.concatenate([part[2] + first[i] for i, part in enumerate(parts)])]
        count = np.concatenate([part[3] for part in parts])
        damping = statistics.damping(np.concatenate([part[4] for part in parts]))[order]
        gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[document]))
        by_term = np.lexsort((document, term))
        self.documents, self.gains = document[by_term], gain[by_term]
        self.bounds = np.searchsorted(term[by_term], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, term, gain)

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores for a query whose ``terms`` come rarest first."""
        to_come = np.append(np.cumsum(self.most[terms][::-1])[::-1], 0)
        scores = np.zeros(len(self.ids), np.int64)
        held: np.ndarray | None = None
        for step, term in enumerate(terms):
            own = slice(self.bounds[term], self.bounds[term + 1])
            documents, gains = self.documents[own], self.gains[own]
            # An equal score could still win by a smaller id, so the k-th must be above the bound.
            if held is None and k <= len(scores) and np.partition(scores, -k)[-k] > to_come[step]:
                held = np.flatnonzero(scores)
            if held is None:
                scores[documents] += gains
            elif len(documents):
                at = np.minimum(np.searchsorted(documents, held), len(documents) - 1)
                found = documents[at] == held
                scores[held[found]] += gains[at[found]]
        found = np.flatnonzero(scores)
        best = found[np.lexsort((found, -scores[found]))[:k]]
        return best, scores[best]


def _search_portion(docs: DataFrame, queries: Queries, k: int, schema: StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    statistics = corpus_statistics(docs, queries, shared)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value, statistics.weights()
        rarest_first = [terms[np.argsort(statistics.frequency[terms], kind="stable")] for terms in wanted.of_query]
        parts: list[tuple] = []

        def ranked() -> pa.RecordBatch:
            block = Block(parts, len(wanted.terms), statistics, weights)
            found = [block.best(terms, k) for terms in rarest_first]
            query = np.repeat(np.arange(len(found)), [len(best) for best, _ in found])
            return pa.RecordBatch.from_arrays(
                [wanted.ids.take(pa.array(query)), block.ids.take(pa.array(np.concatenate([x for x, _ in found]))),
                 pa.array(np.concatenate([x for _, x in found]))], schema.names)

        for batch in batches:
            for part in slices(batch, "__text"):
                parts.append((part.column("__id"), *_postings(part.column("__text"), wanted.terms)))
                if sum(len(p[1]) for p in parts) >= BLOCK_POSTINGS:
                    yield ranked()
                    parts.clear()
        if parts:
            yield ranked()

    return docs.mapInArrow(rank, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", query_id: str = "item_id",
           text: str = "text") -> DataFrame:
    """The ``k`` best documents of ``docs`` for each row of ``queries``, or all that share a term if fewer.

    Returns the query's id, rank (from 1), the document's id and score.  Both
    tables need an id and a text column; all others are ignored.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("__id"), F.col(f"`{text}`").cast("string").alias("__text"))
    queries = queries.select(F.col(f"`{query_id}`").alias("__id"), F.col(f"`{text}`").cast("string").alias("__text"))
    schema = StructType([StructField("__query", queries.schema["__id"].dataType),
                         StructField("__doc", docs.schema["__id"].dataType), StructField("score", LongType())])
    chars = queries.agg(F.sum(F.length("__text"))).first()[0] or 0
    portions = 1 + chars // PORTION_CHARS
    found = []
    for portion in range(portions):
        table = queries.where(F.pmod(F.xxhash64("__id"), F.lit(portions)) == portion).toArrow()
        wanted = read_queries(*[table.column(i).combine_chunks() for i in range(2)])
        if len(wanted.terms):
            found.append(_search_portion(docs, wanted, k, schema))
    if not found:
        found = [docs.sparkSession.createDataFrame([], schema)]
    order = [F.desc("score"), F.asc_nulls_last("__doc")]
    in_group = Window.partitionBy("__query", F.pmod(F.xxhash64("__doc"), F.lit(MERGE_GROUPS))).orderBy(*order)
    of_query = Window.partitionBy("__query").orderBy(*order)
    best = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(in_group)).where(F.col("rank") <= k)
    return best.withColumn("rank", F.row_number().over(of_query)).where(F.col("rank") <= k).select(
        F.col("__query").alias(query_id), "rank", F.col("__doc").alias(doc_id), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item of ``folder``, the ten documents most like it."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
