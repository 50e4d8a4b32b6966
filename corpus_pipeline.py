"""Prepares a corpus for training: from raw documents to packed token sequences.

Toxic documents and those in no language go, exact copies and near copies are reduced to one
document each, and what remains is packed into sequences. Every stage is written as Parquet to the
cluster's shared folder before the next one reads it, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import exact_copies, language, near_copies, packing, toxicity
from tillwise.sources.warehouse import Warehouse, new_run_id


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Without the documents that a model of the labelled ones predicts to be toxic."""
    labels = spark.read.parquet(f"{source}/labels.parquet").filter(~language.held_out())
    return toxicity.without_toxic(docs, toxicity.fit_toxicity_model(docs, labels))


def drop_unreadable(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Without the documents whose text is in no language."""
    return language.with_language(docs, language.fit_language_model(docs.filter(~language.held_out())))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """With the newest document of each group of equal texts."""
    return exact_copies.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """With one document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The sequences that the remaining documents fill."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``source``."""
    folder = Warehouse.of(spark).path("corpus", new_run_id())
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
