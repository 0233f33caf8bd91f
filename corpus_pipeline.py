"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet, and its decisions
take effect: rejected documents go, near-copies leave one document each, secrets
are masked in the text. The last stage returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.importance import keep_selected
from tessera.llm.packing import pack_documents
from tessera.llm.quality import keep_good
from tessera.llm.queries import tokenizer_file
from tessera.llm.secrets import redact_secrets
from tessera.llm.simhash import drop_near_copies
from tessera.sources.tables import read_table, written


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are neither repetitive nor incompressible."""
    return keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good."""
    return keep_selected(docs, read_table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_copies(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` following the text."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, with their ids and their places in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_copies", near_copies),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
