"""Headline figures: headcount, leavers, attrition rate and mean salary."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.functions.expressions import (
    money_label, percent_label, round_half_even, safe_percent,
)

KPI_COLUMNS = ["total_employees", "employees_left", "attrition_rate", "avg_salary"]

DEFAULT_BAND_WIDTH = 5


def kpi_aggregates(target: str = S.ATTRITION, positive: str = S.LEAVER,
                   measure: str = S.SALARY, weight: str | None = None,
                   measure_sum: str | None = None) -> list[Column]:
    """Partial-aggregable sums from which the figures are derived.

    With ``weight`` each input row stands for that many records (a
    pre-aggregated cube); the figures are the same as over the records.
    ``measure_sum`` names a column already holding the measure's sum per row.
    """
    w = F.col(weight) if weight else F.lit(1)
    leaver = F.col(target) == F.lit(positive)
    total = F.col(measure_sum) if measure_sum else F.col(measure) * w
    return [
        F.sum(w).cast("long").alias("_n"),
        F.sum(F.when(leaver, w).otherwise(0)).cast("long").alias("_left"),
        F.sum(total).alias("_salary_sum"),
    ]


def finish_kpis(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Turn the sums of :func:`kpi_aggregates` into the four figures.

    The rate divides first and then multiplies by 100; both the rate and the
    mean are rounded to 2 decimals with ties to even.  Empty input gives
    0, 0, null, null.
    """
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    left = F.coalesce(F.col("_left"), F.lit(0)).cast("long")
    mean = F.try_divide(F.col("_salary_sum"), F.col("_n").cast("double"))
    return df.select(
        *keys,
        n.alias("total_employees"),
        left.alias("employees_left"),
        round_half_even(safe_percent(left, n), 2).alias("attrition_rate"),
        round_half_even(mean, 2).alias("avg_salary"),
    )


def headline_figures(df: DataFrame, by: Sequence[str] = (), target: str = S.ATTRITION,
                     positive: str = S.LEAVER, measure: str = S.SALARY,
                     weight: str | None = None) -> DataFrame:
    """The four KPIs, over all rows or per group of ``by``.

    Grouped figures use one hash aggregate with map-side partial sums, so a
    hot key (a site with a tenth of all rows) is combined inside each task
    before the shuffle.
    """
    aggs = kpi_aggregates(target, positive, measure, weight)
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return finish_kpis(grouped, list(by))


def with_kpi_labels(kpis: DataFrame) -> DataFrame:
    """Add the rate and salary tile texts, e.g. ``40.0%`` and ``$79600.0``."""
    return kpis.withColumn("rate_label", percent_label("attrition_rate")) \
               .withColumn("salary_label", money_label("avg_salary"))


def kpi_labels(df: DataFrame) -> DataFrame:
    """Only the two tile texts of one cohort's figures."""
    return with_kpi_labels(headline_figures(df)).select("rate_label", "salary_label")


def band_figures(df: DataFrame, column: str = S.EXPERIENCE, width: int = DEFAULT_BAND_WIDTH,
                 target: str = S.ATTRITION, positive: str = S.LEAVER,
                 measure: str = S.SALARY) -> DataFrame:
    """The four KPIs per fixed-width band of an integer column.

    A value ``v`` falls in the band ``[floor(v / width) * width, start +
    width - 1]``, so negative outliers get bands of their own and only bands
    that hold rows appear.  ``leaver_share`` is the band's percentage of all
    leavers (2 decimals, ties to even; null when there are none): it shows
    where exits concentrate, which the rate alone hides when bands differ in
    size.  The grouping is one partially aggregated hash aggregate; the share
    window runs over the band rows, whose number is bounded by the column's
    range over ``width``, never over detail rows.
    """
    if width < 1:
        raise ValueError("band width must be at least 1")
    start = (F.floor(F.col(column) / F.lit(width)) * F.lit(width)).cast("int")
    grouped = df.groupBy(start.alias("band_start")).agg(*kpi_aggregates(target, positive, measure))
    figures = finish_kpis(grouped, ["band_start"])
    all_left = F.sum("employees_left").over(Window.partitionBy())
    return figures.select(
        "band_start",
        (F.col("band_start") + F.lit(width - 1)).alias("band_end"),
        *KPI_COLUMNS,
        round_half_even(F.try_divide(F.col("employees_left").cast("double"),
                                     F.nullif(all_left, F.lit(0)).cast("double")) * 100.0,
                        2).alias("leaver_share"),
    )


def monthly_trend(records: DataFrame, month: str = "month", by: str = S.DEPARTMENT) -> DataFrame:
    """The four KPIs per month and group, with the change of the rate.

    ``rate_change`` compares with the group's latest earlier month that has
    records, however long ago. It is null for the first month and for records
    without a month. The window sees one row per group and month.
    """
    figures = headline_figures(records, by=[month, by])
    earlier = Window.partitionBy(by, F.col(month).isNull()).orderBy(month)
    change = F.col("attrition_rate") - F.lag("attrition_rate").over(earlier)
    return figures.withColumn("rate_change", F.when(F.col(month).isNotNull(), change))
