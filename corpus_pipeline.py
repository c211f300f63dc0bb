"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on everything the stage
before it kept, and is stored before the next one starts, so a lost executor
costs one stage at most.  ``folder`` holds documents.parquet (doc_id, text and
any other columns) and labels.parquet (doc_id, quality).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.neardup import near_duplicate_groups
from tracelens.llm.packing import pack_documents
from tracelens.llm.phrases import remove_repeated_passages
from tracelens.llm.pseudonyms import corpus_key, pseudonymise
from tracelens.llm.quality import read_training_labels, score_quality, train_quality
from tracelens.session import fresh_dir


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with n_chars brought up to date where there is one."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, read_training_labels(spark, folder))
    return score_quality(docs, model, "__score").where("__score >= 0.5").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the first, of each group of near copies."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages an earlier one already has."""
    return _measured(remove_repeated_passages(docs), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data.

    The key comes from the environment variable PSEUDONYM_KEY; without one it
    is drawn from the texts, and links hold within this corpus only.
    """
    return _measured(pseudonymise(docs, os.environ.get("PSEUDONYM_KEY") or corpus_key(docs)), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_personal_data),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
