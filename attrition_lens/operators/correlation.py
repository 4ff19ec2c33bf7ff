"""Pearson correlation matrices, overall or per group.

``r`` is null, never an error, when a group has fewer than 2 rows or either
column is constant in it.  The guard compares each column's minimum and
maximum in the same aggregate: a division guard alone is not enough, because
merging partial aggregates can leave a constant column with a variance of
about 1e-15 and a meaningless ``r``.  Spark's own ``corr`` raises on a zero
variance under ANSI mode, so it is not used.

Two ways in:

* :func:`correlation_matrix` over rows: co-moments come from Spark's stable
  ``covar_samp`` in one aggregate pass, or, for weighted rows, from additive
  moments.
* :func:`correlation_from_moments` over pre-summed *moments*: the count, the
  sums of centred values and of their pairwise products, and each column's
  minimum and maximum.  Moments add up, so they can be summed into a cube
  once and re-summed per group (or per saved filter) later.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.sources.csv_files import numeric_columns

WEIGHT = "_m_n"


def _pairs(k: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(k), 2))


def moment_columns(columns: Sequence[str], centres: Sequence[Column],
                   weight: Column | None = None) -> list[Column]:
    """Per-row moments of ``columns`` around ``centres``, optionally weighted."""
    w = (weight if weight is not None else F.lit(1)).cast("double")
    dev = [F.col(c).cast("double") - centres[i] for i, c in enumerate(columns)]
    out = [w.alias(WEIGHT)]
    out += [(w * dev[i]).alias(f"_m_s{i}") for i in range(len(columns))]
    out += [(w * dev[i] * dev[j]).alias(f"_m_p{i}_{j}") for i, j in _pairs(len(columns))]
    out += [F.col(c).cast("double").alias(f"_m_min{i}") for i, c in enumerate(columns)]
    out += [F.col(c).cast("double").alias(f"_m_max{i}") for i, c in enumerate(columns)]
    return out


def moment_sums(k: int) -> list[Column]:
    """Aggregates that add moment columns up (usable again on their output)."""
    out = [F.sum(WEIGHT).alias(WEIGHT)]
    out += [F.sum(f"_m_s{i}").alias(f"_m_s{i}") for i in range(k)]
    out += [F.sum(f"_m_p{i}_{j}").alias(f"_m_p{i}_{j}") for i, j in _pairs(k)]
    out += [F.min(f"_m_min{i}").alias(f"_m_min{i}") for i in range(k)]
    out += [F.max(f"_m_max{i}").alias(f"_m_max{i}") for i in range(k)]
    return out


def moment_names(k: int) -> list[str]:
    return ([WEIGHT] + [f"_m_s{i}" for i in range(k)]
            + [f"_m_p{i}_{j}" for i, j in _pairs(k)]
            + [f"_m_min{i}" for i in range(k)] + [f"_m_max{i}" for i in range(k)])


def _guarded(cov: Column, var_x: Column, var_y: Column, ok: Column) -> Column:
    r = F.try_divide(cov, F.sqrt(var_x * var_y))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when(ok, r)


def _matrix(stats: DataFrame, columns: list[str], by: list[str], n: Column,
            cov: dict[tuple[int, int], Column], lo: list[Column], hi: list[Column]) -> DataFrame:
    varying = [lo[i] < hi[i] for i in range(len(columns))]
    cells = []
    for a in range(len(columns)):
        for b in range(len(columns)):
            i, j = min(a, b), max(a, b)
            ok = (n >= 2) & varying[i] & varying[j]
            r = F.when(ok, F.lit(1.0)) if i == j else _guarded(cov[(i, j)], cov[(i, i)], cov[(j, j)], ok)
            cells.append(F.struct(F.lit(columns[a]).alias("column_x"),
                                  F.lit(columns[b]).alias("column_y"), r.cast("double").alias("r")))
    return stats.select(*by, F.inline(F.array(*cells)))


def correlation_from_moments(moments: DataFrame, columns: Sequence[str] = tuple(S.MEASURES),
                             by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Correlation matrix per group from rows of moment columns.

    ``groups`` lists groups to report even without rows (their ``r`` is null).
    """
    by, cols = list(by), list(columns)
    k = len(cols)
    stats = moments.groupBy(*by).agg(*moment_sums(k)) if by else moments.agg(*moment_sums(k))
    if groups is not None and by:
        stats = groups.select(*by).join(stats, by, "left")
    n = F.col(WEIGHT)
    cov = {(i, j): F.try_divide(F.col(f"_m_p{i}_{j}") - F.col(f"_m_s{i}") * F.col(f"_m_s{j}") / n,
                                n - 1.0)
           for i, j in _pairs(k)}
    lo = [F.col(f"_m_min{i}") for i in range(k)]
    hi = [F.col(f"_m_max{i}") for i in range(k)]
    return _matrix(stats, cols, by, n, cov, lo, hi)


def weighted_centres(df: DataFrame, columns: Sequence[str], weight: str | None) -> list[Column]:
    """Overall (weighted) means, used to centre moments.

    One scalar subquery returns all means as a struct; Spark evaluates it
    once and reuses it for every reference.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    means = df.agg(F.struct(*[
        F.try_divide(F.sum(F.col(c).cast("double") * w), F.sum(w)).alias(f"m{i}")
        for i, c in enumerate(columns)])).scalar()
    return [F.coalesce(means.getField(f"m{i}"), F.lit(0.0)) for i in range(len(columns))]


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = tuple(S.MEASURES),
                       by: Sequence[str] = (), weight: str | None = None,
                       groups: DataFrame | None = None) -> DataFrame:
    """One row per group and ordered column pair, diagonal included.

    Without weights the co-moments come from Spark's numerically stable
    ``covar_samp`` in one aggregate pass.  With ``weight`` (rows that stand
    for several records) the rows become moments centred on the overall
    weighted mean, which keeps cancellation small.  ``groups`` lists groups
    to report even when they have no rows.  With ``columns=None`` all numeric
    columns that ``df`` has are compared, but for the groups' and the weight.
    """
    by = list(by)
    cols = [c for c in numeric_columns(df) if c not in (*by, weight)] if columns is None else list(columns)
    if weight is not None:
        centres = weighted_centres(df, cols, weight)
        moments = df.select(*by, *moment_columns(cols, centres, F.col(weight)))
        return correlation_from_moments(moments, cols, by, groups)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
    for i, j in _pairs(len(cols)):
        aggs.append(F.covar_samp(F.col(cols[i]).cast("double"),
                                 F.col(cols[j]).cast("double")).alias(f"_c{i}_{j}"))
    stats = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if groups is not None and by:
        stats = groups.select(*by).join(stats, by, "left")
    cov = {(i, j): F.col(f"_c{i}_{j}") for i, j in _pairs(len(cols))}
    lo = [F.col(f"_min{i}") for i in range(len(cols))]
    hi = [F.col(f"_max{i}") for i in range(len(cols))]
    return _matrix(stats, cols, by, F.col("_n"), cov, lo, hi)
