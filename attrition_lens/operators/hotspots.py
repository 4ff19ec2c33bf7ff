"""Groups of employees that lose more people than chance explains."""

from __future__ import annotations

from itertools import combinations
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.operators.quantiles import exact_quantiles, ordered_counts
from attrition_lens.operators.boxplot import QUARTILES, value_counts
from attrition_lens.operators.kpis import finish_kpis, kpi_aggregates
from attrition_lens.session import materialize


def pair_hotspots(df: DataFrame, features: Sequence[str] = tuple(S.FEATURE_CATEGORIES)) -> DataFrame:
    """Leavers against expectation for every pair of values of every two features.

    ``expected_left`` is the group's size times the overall share of leavers,
    and ``z_score`` tells how many standard deviations the leavers lie above it
    (null when nobody or everybody left).

    The rows are first added up by all features together. That table grows with
    the number of value combinations, not of employees, and serves all pairs.
    """
    cells = materialize(df.groupBy(*features).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(S.ATTRITION) == S.LEAVER).alias("k")), "feature-cells")
    pairs = F.array(*[F.struct(F.lit(x).alias("feature_x"), F.col(x).alias("value_x"),
                               F.lit(y).alias("feature_y"), F.col(y).alias("value_y"))
                      for x, y in combinations(features, 2)])
    groups = cells.select("n", "k", F.inline(pairs)).groupBy("feature_x", "value_x", "feature_y", "value_y").agg(
        F.sum("n").alias("total_employees"), F.sum("k").alias("employees_left"))
    totals = cells.agg(F.struct(F.sum("n").cast("double").alias("n"), F.sum("k").cast("double").alias("k"))).scalar()
    n, k = F.col("total_employees").cast("double"), F.col("employees_left").cast("double")
    all_n, all_k = totals["n"], totals["k"]
    spread = F.sqrt(n * all_k * (all_n - all_k))
    return groups.select("*", (n * all_k / all_n).alias("expected_left"),
                         F.try_divide(all_n * k - all_k * n, spread).alias("z_score"))


def leavers_by_pay_position(df: DataFrame, peers: str = S.JOB_TITLE, by: str = S.DEPARTMENT) -> DataFrame:
    """Leavers and their rate by ``by`` and pay position among all rows with the same ``peers`` value.

    The position is the number of the peers' salary quartiles that lie strictly
    below the row's salary: 0 for the lowest-paid quarter, 3 for the highest.
    """
    quartiles = materialize(exact_quantiles(
        ordered_counts(value_counts(df, S.SALARY, [peers]), [peers]), [peers], QUARTILES), "peer-quartiles")
    position = F.size(F.filter("_q", lambda q: q < F.col(S.SALARY)))
    placed = df.join(quartiles, peers).withColumn("pay_position", position)
    return finish_kpis(placed.groupBy(by, "pay_position").agg(*kpi_aggregates()), [by, "pay_position"]).drop("avg_salary")
