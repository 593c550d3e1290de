"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; data_dir holds the
side tables (labels, benchmark). Every stage's result is stored and read again, so later
stages never repeat earlier ones, also when executors are lost. A new run starts afresh.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsgrain.llm.decontaminate import remove_contaminated
from newsgrain.llm.near_duplicates import first_of_each_group
from newsgrain.llm.packing import TOKENIZER, packed_documents
from newsgrain.llm.quality_network import accepted, quality_network
from newsgrain.llm.secrets import without_secrets
from newsgrain.sources.tables import load, new_run_folder


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the byte network, fitted on the quality labels, rejects."""
    return accepted(docs, quality_network(docs, load(spark, data_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_of_each_group(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return remove_contaminated(docs, load(spark, data_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return without_secrets(docs, new_run_folder(spark, "secret-ledger"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_text),
    ("secrets", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the last one's result."""
    folder = new_run_folder(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
