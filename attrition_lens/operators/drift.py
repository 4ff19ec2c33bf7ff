"""How far the records of each period have moved from those a model learnt from.

For a number, ``drift`` is the largest difference between the two sides' shares
of values up to any ``x`` (the Kolmogorov-Smirnov distance); for text it is half
the summed difference in share over all values. Both lie between 0 and 1.

Rows are first added up per distinct value, and the distributions are compared
from running totals of those, so no feature is gathered into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition_lens.operators.quantiles import ordered_counts
from attrition_lens.operators.ranking import totals_below
from attrition_lens.session import materialize

_PERIOD = "_period"


def _value_counts(df: DataFrame, columns: Sequence[str], data_type: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., feature, _v, _n``: how often each value of each column occurs."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(data_type).alias("_v")) for c in columns])
    return df.select(*by, F.inline(values)).groupBy(*by, "feature", "_v").agg(F.count(F.lit(1)).alias("_n"))


def _number_drift(known: DataFrame, new: DataFrame, n_known: Column) -> DataFrame:
    """The distance is found at one of the period's own values, or just below one."""
    everywhere = (known.select("feature", "_v", F.col("_n").alias("_k"))
                  .unionByName(new.select("feature", "_v", F.lit(0).cast("long").alias("_k")))
                  .groupBy("feature", "_v").agg(F.sum("_k").alias("_k")))
    known_below = totals_below(ordered_counts(everywhere, ["feature"]), ["feature"], ["_k"])
    by = [_PERIOD, "feature"]
    new_below = totals_below(ordered_counts(new, by), by, ["_n"])
    totals = new.groupBy(*by).agg(F.sum("_n").alias("new_records"))
    at = F.abs((F.col("_n_below") + F.col("_n")) / F.col("new_records")
               - F.try_divide(F.col("_k_below") + F.col("_k"), n_known))
    just_below = F.abs(F.col("_n_below") / F.col("new_records") - F.try_divide(F.col("_k_below"), n_known))
    return (new_below.join(known_below.drop("_part"), ["feature", "_v"]).join(totals, by)
            .groupBy(*by, "new_records").agg(F.max(F.greatest(at, just_below)).alias("drift"))
            .withColumn("unseen_records", F.lit(None).cast("long")))


def _text_drift(known: DataFrame, new: DataFrame, n_known: Column) -> DataFrame:
    """Values that a period lacks add the share they have on the known side."""
    by = [_PERIOD, "feature"]
    totals = new.groupBy(*by).agg(F.sum("_n").alias("new_records"))
    k = F.coalesce("_k", F.lit(0))
    share = F.try_divide(k, n_known)
    moved = F.sum(F.abs(F.col("_n") / F.col("new_records") - share)) + 1 - F.sum(share)
    return (new.join(known.withColumnRenamed("_n", "_k"), ["feature", "_v"], "left").join(totals, by)
            .groupBy(*by, "new_records").agg(
                F.greatest(F.lit(0.0), F.least(F.lit(1.0), moved / 2)).alias("drift"),
                F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(0)).alias("unseen_records")))


def feature_drift(known: DataFrame, new: DataFrame, period: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """``period, feature, new_records, drift, unseen_records`` for complete records.

    ``unseen_records`` counts records whose text no known record has (null for
    numbers). ``drift`` is null if there are no known records. Records with a
    null period form a period of their own.
    """
    kind = new.schema[period].dataType
    dated = new.withColumn(_PERIOD, F.coalesce(F.col(period).cast("string"), F.lit("")))
    n_known = known.agg(F.count(F.lit(1)).cast("double")).scalar()
    parts = []
    for columns, data_type, compare in ((numbers, "double", _number_drift), (texts, "string", _text_drift)):
        parts.append(compare(materialize(_value_counts(known, columns, data_type), "known-values"),
                             materialize(_value_counts(dated, columns, data_type, [_PERIOD]), "new-values"), n_known))
    return parts[0].unionByName(parts[1]).select(
        F.nullif(F.col(_PERIOD), F.lit("")).cast(kind).alias(period), "feature", "new_records", "drift", "unseen_records")
