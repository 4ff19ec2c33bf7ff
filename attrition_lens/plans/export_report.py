"""The whole attrition analysis over delivered CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.operators import classes, correlation, kpis
from attrition_lens.operators import features as FE
from attrition_lens.operators.cleaning import coerce_numeric, drop_incomplete
from attrition_lens.plans.dashboards import descriptive_tables, write_all
from attrition_lens.plans.training import evaluate_tree
from attrition_lens.session import new_job_dir
from attrition_lens.sources import export_files as X
from attrition_lens.sources.csv_files import numeric_columns
from attrition_lens.sources.tables import read_export_lines


def numeric_measures(records: DataFrame) -> DataFrame:
    """The columns of ``records`` that are numbers, or text that always parses as numbers.

    Rows that lack any of them go, as incomplete records do.
    """
    typed = coerce_numeric(records)
    return drop_incomplete(typed.select(*[F.col(f"`{c}`") for c in numeric_columns(typed)]))


def attrition_report_from_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export files, and report headline figures, charts and a model from one load.

    Shows the inferred column types and five records before cleaning. Complete
    records are written as ``records`` under ``out_dir`` (by default a new folder
    under the cluster's shared folder), and from them the five descriptive chart
    tables, ``class_shares`` and ``correlation_matrix``, which covers every
    numeric column the files turn out to have. A decision tree is trained on a
    random 70 % of the records and measured on the rest. Returns one row with the
    headline figures and the metrics, also written as ``report``.
    """
    out = out_dir or new_job_dir(spark, "attrition_report")
    lines = read_export_lines(spark, base_dir)
    parsed = X.parsed_lines(lines)
    X.inferred_schema(lines, parsed).show(truncate=False)
    X.preview(lines, files=parsed[1]).show()

    X.parsed_records(parsed).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records").drop("file_name", "line_no")
    write_all(descriptive_tables(records) | {
        "class_shares": classes.class_shares(records),
        "correlation_matrix": correlation.correlation_matrix(numeric_measures(records), columns=None),
        "headline_figures": kpis.headline_figures(records),
        "model_metrics": evaluate_tree(records, FE.random_train_flag()),
    }, out)
    # Two tables of one row each.
    figures = spark.read.parquet(f"{out}/headline_figures").first()
    spark.read.parquet(f"{out}/model_metrics").select(
        F.lit(parsed[0].count()).cast("long").alias("data_lines"),
        *[F.lit(figures[c]).cast(t).alias(c) for c, t in spark.read.parquet(f"{out}/headline_figures").dtypes],
        "*").write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
