"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Stages are written as Parquet and read
again, so a lost executor repeats one stage at most and every intermediate corpus can be inspected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridflux.llm.corpus import staged, table
from gridflux.llm.decontamination import without_leaks
from gridflux.llm.jaccard_join import one_of_each
from gridflux.llm.packing import pack_documents
from gridflux.llm.secrets import without_secrets
from gridflux.llm.toxicity import fit_toxicity, training_labels, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents below the toxicity threshold, judged by a model of the labelled ones."""
    labels = table(spark, data_root, "labels")
    return without_toxic(docs, fit_toxicity(training_labels(docs, labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, table(spark, data_root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """All documents, with secret values replaced in their texts."""
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the documents below ``data_root``."""
    docs = table(spark, data_root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_root), f"pipeline/{name}")
    return docs
