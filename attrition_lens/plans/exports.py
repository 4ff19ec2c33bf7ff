"""Jobs over delivered HR export files (the ``staff_export_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.operators import kpis
from attrition_lens.session import new_job_dir
from attrition_lens.sources import export_files as X
from attrition_lens.sources.tables import read_export_lines


def export_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the latest delivery of every export file into typed records.

    The complete records are written as a Parquet table (by default to a new
    folder under the cluster's shared folder) and returned from there, so
    later jobs read the loaded table instead of re-parsing the lines.
    """
    out = out_dir or new_job_dir(spark, "export_load")
    X.load_records(read_export_lines(spark, base_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.file_summary(read_export_lines(spark, base_dir))


def export_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fields that keep exported records from being loaded, for whoever corrects and resends them.

    Written as a Parquet table of their own (by default in a new folder under
    the cluster's shared folder) and returned from there.
    """
    out = out_dir or new_job_dir(spark, "export_rejects")
    X.rejected_fields(read_export_lines(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def export_records_by_delivery_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export day: files, late and redelivered files, lines loaded and dropped."""
    return X.day_summary(read_export_lines(spark, base_dir))


def monthly_attrition_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount, leavers, rate and mean salary per export month and department, and how the rate moved."""
    records = X.load_records(read_export_lines(spark, base_dir))
    return kpis.monthly_trend(records.withColumn("month", X.export_month(F.col("file_name"))))


def export_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.preview(read_export_lines(spark, base_dir))


def export_inferred_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.inferred_schema(read_export_lines(spark, base_dir))


def inferred_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw export record typed by the inferred schema (eager: the
    inference job runs first), incomplete records included."""
    return X.inferred_records(read_export_lines(spark, base_dir))


def export_numeric_coercion(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.numeric_coercion(read_export_lines(spark, base_dir))


def coerce_numeric_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.coerce_numeric_records(read_export_lines(spark, base_dir))
