"""Parquet tables: staff records, saved cohort filters, export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens import schema as S


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _require(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
    return df


def read_staff(spark: SparkSession, source: str) -> DataFrame:
    """The employee records, projected to the ten employee columns.

    ``source`` is the folder that holds the tables or the path of a CSV file
    with a header.  CSV fields that do not parse as their column's type are
    null; the order of the columns in the file does not matter.
    """
    if source.lower().endswith((".csv", ".csv.gz")):
        raw = _require(spark.read.option("header", True).csv(source), S.STAFF_COLUMNS, source)
        return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in S.STAFF_SCHEMA])
    df = spark.read.parquet(table_path(source, "staff"))
    return _require(df, S.STAFF_COLUMNS, "staff").select(*S.STAFF_COLUMNS)


def read_cohort_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved dashboard filter states, one row per filter."""
    df = spark.read.parquet(table_path(base_dir, "cohort_filters"))
    return _require(df, S.COHORT_FILTER_SCHEMA.fieldNames(), "cohort_filters")


def read_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of delivered CSV export files with their delivery time."""
    df = spark.read.parquet(table_path(base_dir, "staff_export_lines"))
    return _require(df, S.EXPORT_LINE_SCHEMA.fieldNames(), "staff_export_lines").select(
        *S.EXPORT_LINE_SCHEMA.fieldNames())
