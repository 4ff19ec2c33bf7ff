"""Exact quantiles per group without gathering a group into one task.

The distinct ``(group, value, n)`` rows are range-partitioned by group and
value and keep the number of their partition.  Adding up ``n`` per group and
partition tells which partition holds a wanted rank; only those partitions are
then ranked, each on its own.  The rows are distinct, so the ranges come out
even whatever the distribution of the values and however large a group is.

Linear interpolation between the two ranks around ``p * (n - 1)`` gives the
same quantiles as Spark's ``percentile``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition_lens.session import materialize


def ordered_counts(dist: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., _v, _n)`` rows written in order, with ``_part``, the number of their range.

    Written, as the numbers must stay the same for every later read.
    """
    ordered = dist.repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id())
    return materialize(ordered, "ordered-counts")


def exact_quantiles(ordered: DataFrame, by: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """``by..., n, _q`` (an array of quantiles) from the rows of :func:`ordered_counts`."""
    by = list(by)
    positions = [F.lit(float(p)) * (F.col("_total") - 1) for p in probabilities]
    ranks = [(F.floor(p), F.ceil(p)) for p in positions]

    def holds(rank, start, n):
        return (start <= rank) & (rank < start + n)

    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(*by, "_part").agg(F.sum("_n").alias("_rows"))
             .select(*by, "_part", "_rows", F.sum("_rows").over(group).alias("_total"),
                     F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_below"))
             .where(reduce(or_, [holds(r, F.col("_below"), F.col("_rows")) for pair in ranks for r in pair]))
             .drop("_rows"))
    within = Window.partitionBy(*by, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ordered.join(parts, [*by, "_part"]).withColumn(
        "_start", F.col("_below") + F.sum("_n").over(within) - F.col("_n"))
    ends = [F.max(F.when(holds(r, F.col("_start"), F.col("_n")), F.col("_v"))).alias(f"_v{i}_{side}")
            for i, pair in enumerate(ranks) for side, r in enumerate(pair)]
    found = ranked.groupBy(*by).agg(F.max("_total").alias("_total"), *ends)
    values = []
    for i, (pos, (lower, upper)) in enumerate(zip(positions, ranks)):
        a, b = F.col(f"_v{i}_0"), F.col(f"_v{i}_1")
        values.append(F.when((lower == upper) | (a == b), a).otherwise((upper - pos) * a + (pos - lower) * b))
    return found.select(*by, F.col("_total").cast("long").alias("n"), F.array(*values).alias("_q"))
