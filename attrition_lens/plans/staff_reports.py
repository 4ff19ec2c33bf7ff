"""Descriptive jobs over the cleaned staff table.

Each job scans ``staff`` once, drops incomplete rows (the predicate reaches
the Parquet scan), and answers one question with built-in aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.operators import boxplot, classes, cleaning, cohorts, correlation
from attrition_lens.operators import histogram, hotspots, kpis, scatter, spelling
from attrition_lens.operators.cohorts import STANDARD_COHORT, Cohort
from attrition_lens.sources.tables import read_staff


def cleaned_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff rows with every field present and a non-NaN salary."""
    return cleaning.drop_incomplete(read_staff(spark, base_dir))


# --- cleaning and cohorts -------------------------------------------------

def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned_staff(spark, base_dir)


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_summary(read_staff(spark, base_dir))


def standardised_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """All staff records with one spelling per value, each distinct record once."""
    return spelling.distinct_records(
        spelling.standardise(read_staff(spark, base_dir), S.CATEGORICAL_COLUMNS), S.EMPLOYEE_ID)


def cohort_rows(spark: SparkSession, base_dir: str, cohort: Cohort = STANDARD_COHORT) -> DataFrame:
    """The cleaned rows that a cohort's filters keep."""
    return cohorts.cohort_rows(cleaned_staff(spark, base_dir), cohort)


def cohort_kpis(spark: SparkSession, base_dir: str, cohort: Cohort = STANDARD_COHORT) -> DataFrame:
    """The four headline figures of a cohort."""
    return kpis.headline_figures(cohort_rows(spark, base_dir, cohort))


def kpi_labels(spark: SparkSession, base_dir: str, cohort: Cohort = STANDARD_COHORT) -> DataFrame:
    """The rate and salary texts of a cohort's tiles."""
    return kpis.kpi_labels(cohort_rows(spark, base_dir, cohort))


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.facet_values(cleaned_staff(spark, base_dir))


def facet_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.facet_bounds(cleaned_staff(spark, base_dir))


# --- grouped figures ------------------------------------------------------

def _grouped_kpis(spark: SparkSession, base_dir: str, *by: str) -> DataFrame:
    return kpis.headline_figures(cleaned_staff(spark, base_dir), by=list(by))


def department_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _grouped_kpis(spark, base_dir, S.DEPARTMENT)


def location_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _grouped_kpis(spark, base_dir, S.LOCATION)


def job_title_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _grouped_kpis(spark, base_dir, S.JOB_TITLE)


def education_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _grouped_kpis(spark, base_dir, S.EDUCATION)


def gender_department_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _grouped_kpis(spark, base_dir, S.GENDER, S.DEPARTMENT)


def experience_year_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _grouped_kpis(spark, base_dir, S.EXPERIENCE)


def attrition_by_tenure_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leavers, rate and share of all leavers per five-year band of experience."""
    return kpis.band_figures(cleaned_staff(spark, base_dir), S.EXPERIENCE)


def attrition_by_pay_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do people who earn less than others with their job title leave more often?"""
    return hotspots.leavers_by_pay_position(cleaned_staff(spark, base_dir))


def attrition_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of categories, such as a location and a job title, against the leavers to expect there."""
    return hotspots.pair_hotspots(cleaned_staff(spark, base_dir))


# --- classes and crosstabs ------------------------------------------------

def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return classes.class_counts(cleaned_staff(spark, base_dir))


def class_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return classes.class_shares(cleaned_staff(spark, base_dir))


def department_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return classes.pair_counts(cleaned_staff(spark, base_dir), [S.DEPARTMENT, S.ATTRITION])


def department_class_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return classes.class_crosstab(cleaned_staff(spark, base_dir), S.DEPARTMENT)


def class_crosstab_discovered(spark: SparkSession, base_dir: str) -> DataFrame:
    return classes.class_crosstab_discovered(cleaned_staff(spark, base_dir), S.DEPARTMENT)


def location_class_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return classes.class_crosstab(cleaned_staff(spark, base_dir), S.LOCATION)


# --- distributions --------------------------------------------------------

def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram.histogram(cleaned_staff(spark, base_dir), S.AGE)


def salary_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram.histogram(cleaned_staff(spark, base_dir), S.SALARY)


def age_histogram_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram.histogram(cleaned_staff(spark, base_dir), S.AGE, by=[S.ATTRITION])


def age_histogram_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram.histogram(cleaned_staff(spark, base_dir), S.AGE, by=[S.DEPARTMENT])


def salary_box_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return boxplot.box_summary(cleaned_staff(spark, base_dir), S.SALARY, by=[S.ATTRITION])


def salary_box_by_department_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return boxplot.box_summary(cleaned_staff(spark, base_dir), S.SALARY,
                               by=[S.DEPARTMENT, S.ATTRITION])


def salary_box_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return boxplot.box_summary(cleaned_staff(spark, base_dir), S.SALARY, by=[S.LOCATION])


def salary_box_by_class_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return boxplot.box_summary(cleaned_staff(spark, base_dir), S.SALARY, by=[S.ATTRITION],
                               approx=True)


def salary_box_by_department_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return boxplot.box_summary(cleaned_staff(spark, base_dir), S.SALARY,
                               by=[S.DEPARTMENT, S.ATTRITION], approx=True)


def salary_box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return boxplot.box_outliers(cleaned_staff(spark, base_dir), S.SALARY, by=[S.ATTRITION])


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.correlation_matrix(cleaned_staff(spark, base_dir))


def correlation_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.correlation_matrix(cleaned_staff(spark, base_dir), by=[S.DEPARTMENT])


def correlation_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation.correlation_matrix(cleaned_staff(spark, base_dir), by=[S.ATTRITION])


def experience_salary_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return scatter.point_counts(cleaned_staff(spark, base_dir))


def experience_salary_points_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return scatter.point_counts(cleaned_staff(spark, base_dir), hue=S.ATTRITION)


def fixed_rule_predictions(clean: DataFrame) -> DataFrame:
    """A fixed rule standing in for a model: predict a leaver below 6 years.

    The label is 1 for Attrition exactly ``Yes``.  It checks the metric
    definitions without depending on a fitted tree.
    """
    return clean.select(
        F.when(F.col(S.ATTRITION) == S.LEAVER, 1.0).otherwise(0.0).alias("label"),
        F.when(F.col(S.EXPERIENCE) < 6, 1.0).otherwise(0.0).alias("prediction"))
