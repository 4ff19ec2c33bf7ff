"""Box-plot statistics: quartiles, fences, whiskers and outliers per group.

Quartiles use linear interpolation at position ``p * (n - 1)``; the fences lie
1.5 IQR beyond the quartiles; a whisker is the most extreme value on or inside
its fence, clamped so it never falls inside the box; outliers lie strictly
beyond the fences.

Exact quartiles come from the distinct values of each group with their
multiplicities (:mod:`attrition_lens.operators.quantiles`), which also give the
whiskers, so the detail rows are read once.  The approximate form reads the
rows twice: for ``percentile_approx``, a sketch of bounded size, and for the
whiskers.

The fences have one row per group and are written as a small table, so that
Spark knows their size and broadcasts them only when they are small.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.operators.quantiles import exact_quantiles, ordered_counts
from attrition_lens.session import materialize

QUARTILES = [0.25, 0.5, 0.75]
WHISKER_IQR = 1.5
APPROX_ACCURACY = 10000


def value_counts(df: DataFrame, measure: str, by: Sequence[str],
                 weight: str | None = None) -> DataFrame:
    """Distinct ``(group, value)`` pairs with multiplicity ``_n``."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return (df.select(*by, F.col(measure).cast("double").alias("_v"), w.alias("_w"))
            .groupBy(*by, "_v").agg(F.sum("_w").alias("_n")))


def fences(quartiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Quartiles and fences, one small row per group, written as a table."""
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    iqr = q3 - q1
    return materialize(quartiles.select(
        *by, F.col("n").cast("long").alias("n"), q1.alias("q1"), med.alias("median"), q3.alias("q3"),
        (q1 - WHISKER_IQR * iqr).alias("_lo_fence"), (q3 + WHISKER_IQR * iqr).alias("_hi_fence")), "box-fences")


def box_summary(df: DataFrame, measure: str = S.SALARY, by: Sequence[str] = (S.ATTRITION,),
                weight: str | None = None, approx: bool = False,
                whiskers: bool = True) -> DataFrame:
    """One row per group: n, q1, median, q3, whiskers and outlier counts.

    ``weight`` names a column with the number of records a row stands for;
    quartiles of such rows are always exact.
    """
    by = list(by)
    if approx and weight is None:
        values = df.select(*by, F.col(measure).cast("double").alias("_v"), F.lit(1).alias("_n"))
        quartiles = values.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", QUARTILES, APPROX_ACCURACY).alias("_q"))
    else:
        values = ordered_counts(value_counts(df, measure, by, weight), by)
        quartiles = exact_quantiles(values, by, QUARTILES)
    v, n, low, high = F.col("_v"), F.col("_n"), F.col("_lo_fence"), F.col("_hi_fence")
    box = ["n", "q1", "median", "q3"]
    out = values.join(fences(quartiles, by), by).groupBy(*by, *box).agg(
        F.min(F.when(v >= low, v)).alias("_wl"),
        F.max(F.when(v <= high, v)).alias("_wh"),
        F.sum(F.when(v < low, n).otherwise(0)).cast("long").alias("n_low_outliers"),
        F.sum(F.when(v > high, n).otherwise(0)).cast("long").alias("n_high_outliers"))
    ends = [F.least("_wl", "q1").alias("whisker_low"), F.greatest("_wh", "q3").alias("whisker_high")]
    return out.select(*by, *box, *(ends if whiskers else []), "n_low_outliers", "n_high_outliers")


def box_outliers(df: DataFrame, measure: str = S.SALARY, by: Sequence[str] = (S.ATTRITION,),
                 key: str = S.EMPLOYEE_ID) -> DataFrame:
    """The rows a box plot draws beyond its whiskers, with the side they lie on."""
    by = list(by)
    values = ordered_counts(value_counts(df, measure, by), by)
    limits = fences(exact_quantiles(values, by, QUARTILES), by).select(*by, "_lo_fence", "_hi_fence")
    m = F.col(measure)
    side = (F.when(m < F.col("_lo_fence"), F.lit("low"))
            .when(m > F.col("_hi_fence"), F.lit("high")))
    return (df.join(limits, by).select(key, *by, m.alias(measure), side.alias("side"))
            .where(F.col("side").isNotNull()))
