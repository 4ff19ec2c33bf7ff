"""Turn a table of raw documents into packed training sequences.

Each stage takes what the one before it kept: documents that are mostly
boilerplate go, one document of each group of near copies stays, documents with
benchmark passages go, personal data is blanked out, and the rest is tokenized
and cut into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition_lens.llm import line_labels, packing, personal_data, simhash, winnowing
from attrition_lens.llm.common import text_key, without
from attrition_lens.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly content."""
    field = line_labels.fit_lines(docs, line_labels.read_labels(spark, sf_dir))
    return line_labels.keep_documents(docs, field)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    leaks = winnowing.find_passages(docs, winnowing.read_benchmark(spark, sf_dir)).select("text_key")
    return without(docs, leaks, "text_key", text_key())


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs, personal_data.fit_judge(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in pieces with their place in sequences of 1024."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_documents),
    ("personal data", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
