"""Equal-width histograms whose edges span the data's own range.

Edge ``i`` is ``lo + i * ((hi - lo) / bins)`` in doubles and the last edge is
``hi`` itself; a value's bin is the number of interior edges it is greater
than or equal to.  Bins are therefore ``[edge i, edge i+1)`` and the last one
also holds ``hi``.  A constant input is widened by 0.5 each way and empty
input spans 0 to 1.  Empty bins are reported with ``n = 0``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 15


def effective_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Widen a constant range by 0.5 each way; use 0 and 1 for no data."""
    lo_e = (F.when(lo.isNull(), F.lit(0.0))
            .when(lo == hi, lo - 0.5).otherwise(lo)).cast("double")
    hi_e = (F.when(hi.isNull(), F.lit(1.0))
            .when(lo == hi, hi + 0.5).otherwise(hi)).cast("double")
    return lo_e, hi_e


def edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Edge ``i`` of ``bins`` equal-width bins between ``lo`` and ``hi``."""
    return F.when(i == F.lit(bins), hi).otherwise(
        i.cast("double") * ((hi - lo) / F.lit(float(bins))) + lo)


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Number of interior edges ``v`` is greater than or equal to.

    A sum of ``bins - 1`` comparisons, evaluated in generated code; it
    reproduces the edge rule exactly, where ``floor`` of a quotient can land
    one bin off next to an edge.
    """
    total = F.lit(0)
    for i in range(1, bins):
        total = total + F.when(v >= edge(F.lit(i), lo, hi, bins), 1).otherwise(0)
    return total.cast("int")


def histogram(df: DataFrame, column: str, bins: int = DEFAULT_BINS, by: Sequence[str] = (),
              weight: str | None = None, edges_per_group: bool = False,
              groups: DataFrame | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins, overall or per group of ``by``.

    With ``by`` and shared edges (the default) the edges come from all rows
    together, computed once as scalar subqueries.  With
    ``edges_per_group=True`` each group's own range sets its edges; the
    per-group bounds are joined to the distinct values.
    ``groups`` lists the groups to report (with zero bins when they have no
    rows); by default the groups that occur.  ``weight`` gives each row a
    multiplicity.  Output: ``by..., bin, lower_edge, upper_edge, n``.
    """
    by = list(by)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    # Distinct values with their multiplicity (combined map-side): the bounds
    # and the bins both read this one shuffle, so the rows are scanned once.
    vals = (df.select(*by, F.col(column).cast("double").alias("_v"), w.alias("_w"))
            .groupBy(*by, "_v").agg(F.sum("_w").alias("_w")))
    spark = df.sparkSession

    if edges_per_group and by:
        stats = vals.groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        keyset = groups.select(*by) if groups is not None else stats.select(*by)
        bounds = keyset.join(stats, by, "left")
        lo_e, hi_e = effective_bounds(F.col("_lo"), F.col("_hi"))
        bounds = bounds.select(*by, lo_e.alias("_lo"), hi_e.alias("_hi"))
        binned = vals.join(bounds, by).select(
            *by, bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin"), "_w")
        grid = bounds
    else:
        # One scalar subquery yields both bounds; Spark reuses it for each use.
        span = vals.agg(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi"))).scalar()
        lo_e, hi_e = effective_bounds(span.getField("lo"), span.getField("hi"))
        # Bounds become columns first, so the bin expression refers to them
        # instead of repeating the subquery expressions once per edge.
        bounded = vals.select(*by, "_v", "_w", lo_e.alias("_lo"), hi_e.alias("_hi"))
        binned = bounded.select(
            *by, bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin"), "_w")
        if by:
            keyset = groups.select(*by) if groups is not None else binned.select(*by).distinct()
            grid = keyset.select(*by, lo_e.alias("_lo"), hi_e.alias("_hi"))
        else:
            grid = spark.range(1).select(lo_e.alias("_lo"), hi_e.alias("_hi"))

    counts = binned.groupBy(*by, "bin").agg(F.sum("_w").alias("n"))
    cells = grid.select(*by, "_lo", "_hi",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    i = F.col("bin")
    out = cells.join(counts, by + ["bin"], "left").select(
        *by,
        i.cast("int").alias("bin"),
        edge(i, F.col("_lo"), F.col("_hi"), bins).alias("lower_edge"),
        edge(i + 1, F.col("_lo"), F.col("_hi"), bins).alias("upper_edge"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out
