"""Prepares a documents table for training: from raw documents to token ids.

Each stage takes what the one before has kept, written as Parquet, and passes on the documents that it keeps with all their
columns; the last returns token ids. A document is referred to by its doc_id: rows that share one leave
together, and rows without one are never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.decontamination import find_leaks
from lumenflow.llm.exact_dedup import exact_duplicates
from lumenflow.llm.id_sets import without
from lumenflow.llm.pieces import default_model, encode_documents
from lumenflow.llm.shingle_join import shingle_components
from lumenflow.llm.toxicity import fit, score_documents
from lumenflow.session import materialize
from lumenflow.sources.tables import table_path

LEAKED_WORDS = 8


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are mostly toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return without(docs, score_documents(docs, fit(docs, labels)).where("predicted = 1"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return without(docs, exact_duplicates(docs).where("NOT kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return without(docs, shingle_components(docs).where("component_id <> doc_id"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least LEAKED_WORDS words; shorter ones stand in any text."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return without(docs, leaks.where(F.col("item_words") >= LEAKED_WORDS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_documents(docs, default_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
