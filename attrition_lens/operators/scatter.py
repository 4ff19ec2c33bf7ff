"""Scatter plots as tables: distinct points with their multiplicity."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition_lens import schema as S


def point_counts(df: DataFrame, x: str = S.EXPERIENCE, y: str = S.SALARY,
                 hue: str | None = None, by: Sequence[str] = (),
                 weight: str | None = None) -> DataFrame:
    """One row per distinct ``(x, y[, hue])`` with ``n`` rows at that point.

    Nothing is sampled: the counts sum to the input row count.  Map-side
    partial counting keeps the shuffle to distinct points per task.
    """
    keys = [*by, x, y] + ([hue] if hue else [])
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return df.groupBy(*keys).agg(n.alias("n"))
