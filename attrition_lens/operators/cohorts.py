"""Dashboard cohorts: set and range filters, facet choices and slider bounds."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.functions.expressions import truncate_to_long

Range = tuple[Optional[float], Optional[float]]


def in_range(col: Column, bounds: Range | None) -> Column:
    """Inclusive range test; a ``None`` end is open, an inverted range is empty."""
    cond = F.lit(True)
    if bounds is None:
        return cond
    lo, hi = bounds
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col <= F.lit(hi))
    return cond


def in_set(col: Column, values: Sequence[str] | None) -> Column:
    """Exact-text membership; ``None`` means no constraint, empty keeps nothing."""
    if values is None:
        return F.lit(True)
    values = [v for v in values if v is not None]
    if not values:
        return F.lit(False)
    return col.isin(list(values))


@dataclass(frozen=True)
class Cohort:
    """Two value-set filters and three inclusive range filters, ANDed."""

    departments: Sequence[str] | None = None
    genders: Sequence[str] | None = None
    age: Range | None = None
    salary: Range | None = None
    experience: Range | None = None

    def predicate(self) -> Column:
        return (in_set(F.col(S.DEPARTMENT), self.departments)
                & in_set(F.col(S.GENDER), self.genders)
                & in_range(F.col(S.AGE), self.age)
                & in_range(F.col(S.SALARY), self.salary)
                & in_range(F.col(S.EXPERIENCE), self.experience))


# The cohort the dashboard examples use throughout: three departments, women,
# ages 25 to 50, salaries 60000 to 120000 and 1 to 25 years of experience.
STANDARD_COHORT = Cohort(
    departments=("Engineering", "Human Resources", "Sales"),
    genders=("Female",),
    age=(25, 50),
    salary=(60000, 120000),
    experience=(1, 25),
)


def cohort_rows(df: DataFrame, cohort: Cohort) -> DataFrame:
    """The rows of one cohort; the predicate is pushed to the scan."""
    return df.where(cohort.predicate())


def default_cohort_predicate(df: DataFrame, bounds: DataFrame | None = None) -> Column:
    """The dashboard's untouched sliders: each range from the truncated min to
    the truncated max of the column, every Department and Gender kept.

    ``bounds`` is a :func:`facet_bounds` table of ``df`` if one is at hand;
    otherwise it is computed.  The ends are scalar subqueries over that
    three-row table, evaluated on the cluster, so nothing is fetched to the
    driver.  A fractional top value above its truncation falls out, as the
    sliders' integer ends imply.
    """
    bounds = bounds if bounds is not None else facet_bounds(df)
    cond = F.lit(True)
    for name in (S.AGE, S.SALARY, S.EXPERIENCE):
        row = bounds.where(F.col("column_name") == name)
        lo = row.select(F.max("min_int")).scalar()
        hi = row.select(F.max("max_int")).scalar()
        cond = cond & F.col(name).between(lo, hi)
    return cond


def facet_values(df: DataFrame, columns: Sequence[str] = (S.DEPARTMENT, S.GENDER)) -> DataFrame:
    """Sorted distinct choices of each set-filter column, numbered from 1.

    Distinct values are found with a distributed aggregate; the numbering
    window is partitioned by column and sees only distinct values.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    distinct = pairs.distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w))


def facet_bounds(df: DataFrame,
                 columns: Sequence[str] = (S.AGE, S.SALARY, S.EXPERIENCE)) -> DataFrame:
    """Exact and truncated minimum and maximum of each range-filter column.

    One aggregate pass computes every bound; the result is unpivoted to one
    row per column.  With no rows all bounds are null.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"{c}__lo"), F.max(c).cast("double").alias(f"{c}__hi")]
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__lo").alias("min_value"),
                 F.col(f"{c}__hi").alias("max_value"),
                 truncate_to_long(F.col(f"{c}__lo")).alias("min_int"),
                 truncate_to_long(F.col(f"{c}__hi")).alias("max_int"))
        for c in columns])
    return stats.select(F.inline(rows))
