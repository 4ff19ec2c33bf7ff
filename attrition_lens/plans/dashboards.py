"""Whole-report flows: several tables from one cleaned base.

Each flow cleans the staff table once and writes the cleaned rows as a
Parquet table in a fresh folder under the cluster's shared folder.  Every
chart table is computed from that written base (not by re-running the
cleaning lineage) and written beside it, so a lost executor costs at most
the stage it was running.  The chart tables do not depend on each other,
so they are written as concurrent Spark jobs: each is small (a few tasks
after the partial aggregate), and submitted together they keep the
executors busy instead of running one by one.  The flow returns its
headline table; the others are listed by :func:`report_tables`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from attrition_lens import schema as S
from attrition_lens.operators import boxplot, classes, cohorts, correlation, histogram, kpis
from attrition_lens.operators import saved_filters as SF
from attrition_lens.operators import scatter
from attrition_lens.plans import saved_filter_reports as FR
from attrition_lens.plans.staff_reports import cleaned_staff
from attrition_lens.session import new_job_dir
from attrition_lens.sources.tables import read_cohort_filters


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return spark.read.parquet(_write(df, path))


def _cleaned_base(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """The cleaned rows, written with only the columns that charts use."""
    return _materialize(spark, cleaned_staff(spark, base_dir).select(*S.CHART_COLUMNS), f"{out}/_cleaned")


CONCURRENT_WRITES = 4


def write_all(tables: dict[str, DataFrame], out: str, workers: int = CONCURRENT_WRITES) -> None:
    """Write independent tables under ``out`` as concurrent jobs.

    Every write is awaited; the first failure is raised after the others
    finish, so no job is left running behind the caller.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        futures = [pool.submit(_write, df, f"{out}/{name}") for name, df in tables.items()]
    for f in futures:
        f.result()


def report_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables a flow wrote under ``out_dir``, by name."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(jvm_path) if s.isDirectory()]
    return {n: spark.read.parquet(f"{out_dir}/{n}") for n in sorted(names)}


def descriptive_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The training script's five descriptive charts over cleaned rows, by table name."""
    return {
        "department_crosstab": classes.class_crosstab(clean, S.DEPARTMENT),
        "age_histogram": histogram.histogram(clean, S.AGE),
        "salary_box": boxplot.box_summary(clean, S.SALARY, by=[S.ATTRITION]),
        "experience_salary_points": scatter.point_counts(clean),
        "class_counts": classes.class_counts(clean),
    }


def descriptive_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training script's five descriptive charts as tables.

    Writes ``department_crosstab``, ``age_histogram``, ``salary_box`` and
    ``experience_salary_points`` next to ``class_counts``, all over the whole
    cleaned table, and returns the class counts.
    """
    out = out_dir or new_job_dir(spark, "descriptive_report")
    clean = _cleaned_base(spark, base_dir, out)
    write_all(descriptive_tables(clean), out)
    return spark.read.parquet(f"{out}/class_counts")


def dashboard_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard for its default filter state, as tables.

    The default state keeps every department and gender and each slider's
    full range, truncated to integers as the sliders show it.  Writes facet
    values and bounds, class shares, the department crosstab, the age
    histogram, the salary box by class, the coloured scatter and the
    correlation matrix of the cohort; returns the KPIs with tile labels.
    """
    out = out_dir or new_job_dir(spark, "dashboard_refresh")
    clean = _cleaned_base(spark, base_dir, out)
    bounds = _materialize(spark, cohorts.facet_bounds(clean), f"{out}/facet_bounds")
    cohort = clean.where(cohorts.default_cohort_predicate(clean, bounds))
    write_all({
        "facet_values": cohorts.facet_values(clean),
        "class_shares": classes.class_shares(cohort),
        "department_crosstab": classes.class_crosstab(cohort, S.DEPARTMENT),
        "age_histogram": histogram.histogram(cohort, S.AGE),
        "salary_box": boxplot.box_summary(cohort, S.SALARY, by=[S.ATTRITION]),
        "experience_salary_points": scatter.point_counts(cohort, hue=S.ATTRITION),
        "correlation_matrix": correlation.correlation_matrix(cohort),
        "kpis": kpis.with_kpi_labels(kpis.headline_figures(cohort)),
    }, out)
    return spark.read.parquet(f"{out}/kpis")


def dashboard_refresh_by_filter(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """The whole dashboard for every saved filter state over one cleaned base.

    The cleaned rows are written once; every table matches them to the filters
    and aggregates in the same stage, so no copy per filter is ever written.
    Returns the per-filter KPIs with tile labels.
    """
    out = out_dir or new_job_dir(spark, "dashboard_refresh_by_filter")
    filters = read_cohort_filters(spark, base_dir)
    matched = SF.match_filters(_cleaned_base(spark, base_dir, out), filters)
    write_all({
        "class_shares": FR.class_shares_by_filter(matched),
        "department_crosstab": FR.crosstab_by_filter(matched),
        "age_histogram": FR.age_histogram_by_filter(matched, filters),
        "correlation_matrix": FR.correlation_by_filter(matched, filters),
        "salary_box": FR.salary_box_by_filter(matched),
        "experience_salary_points": FR.points_by_filter(matched),
        "kpis": kpis.with_kpi_labels(FR.kpis_by_filter(matched, filters)),
    }, out)
    return spark.read.parquet(f"{out}/kpis")
