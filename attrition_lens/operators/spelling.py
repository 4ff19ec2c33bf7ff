"""Bring text values that differ only in spelling to one form.

White space at both ends goes and text is composed (Unicode NFC). Values of a
column that are then equal in lower case take the most frequent spelling among
them. All of this is decided on the distinct values of each column; the rows
only look up the few values that change.
"""

from __future__ import annotations

import unicodedata
from typing import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from attrition_lens.session import materialize


@F.pandas_udf(StringType())
def composed(values: pd.Series) -> pd.Series:
    """Trimmed and composed text; Spark has no function for composition."""
    return values.map(lambda v: unicodedata.normalize("NFC", v.strip()))


def spelling_changes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, spelling`` for every value that is to be spelt otherwise.

    The most frequent spelling counts over all rows; ties go to the first by
    code point.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))).where("value is not null")
    values = materialize(pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("spelling", composed("value"))
                         .withColumn("folded", F.lower("spelling")), "spellings")
    best = (values.groupBy("column_name", "folded", "spelling").agg(F.sum("n").alias("n"))
            .groupBy("column_name", "folded").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("best")))
    return (values.join(best, ["column_name", "folded"]).where("value != best")
            .select("column_name", "value", F.col("best").alias("spelling")))


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with one spelling per value in ``columns``; nulls stay null."""
    changes = materialize(spelling_changes(df, columns), "spelling-changes")
    out = df
    for column in columns:
        mine = changes.where(F.col("column_name") == column).select(
            F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        out = out.join(mine, F.col(column) == F.col("_value"), "left").withColumn(
            column, F.coalesce("_spelling", column)).select(*df.columns)
    return out


def distinct_records(df: DataFrame, key: str) -> DataFrame:
    """Each distinct row once, with ``copies`` and with ``versions``, the distinct rows its key has.

    Nulls equal nulls, and NaN equals NaN. The rows are dealt out by key, and
    that one shuffle serves both counts.
    """
    records = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return records.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(key)))
