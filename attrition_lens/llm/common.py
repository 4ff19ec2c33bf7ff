"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_AT_ONCE = 512


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id and text of every document under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, a null text as no bytes."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def text_key() -> Column:
    """Tells rows apart that share an id but not the text."""
    return F.xxhash64(F.col("doc_id").cast("string"), "text")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, a few at a time, so that Python objects stay few."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def id_type(docs: DataFrame) -> str:
    """SQL type of the document id, for the schema of a mapped result."""
    return docs.schema["doc_id"].dataType.simpleString()


def held_back(parts: int, part: int) -> Column:
    """True for ids whose CRC-32, taken of the id as text, leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def without(docs: DataFrame, dropped: DataFrame, key: str, value: Column) -> DataFrame:
    """``docs`` less the rows whose ``value`` is among the ``key`` column of ``dropped``; null values stay."""
    gone = dropped.select(F.col(key).alias("_dropped_key"))
    return docs.join(gone, value == F.col("_dropped_key"), "left_anti")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """doc_id, ``label`` and text of at most ``sample`` labelled ids; an id with several rows counts once."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).cast("int").alias(label))
              .orderBy(F.xxhash64("doc_id")).limit(sample))
    # ``chosen`` has at most ``sample`` rows.
    return (docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", label).agg(F.min("text").alias("text")))
