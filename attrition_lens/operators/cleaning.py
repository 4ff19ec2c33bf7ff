"""Cleaning: the silent drop of incomplete records both scripts apply first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition_lens import schema as S
from attrition_lens.functions.expressions import is_complete


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with no null in any column and no NaN in a floating column.

    A null in a column no analysis reads still drops the row.  Duplicate rows
    are kept: the result plus the dropped rows is the input as a multiset.
    """
    return df.where(is_complete(df, columns))


def cleaning_summary(df: DataFrame, measure: str = S.SALARY) -> DataFrame:
    """One row counting raw, kept and dropped rows and rows without a measure.

    A single aggregate pass; each task emits one partial row.
    """
    complete = is_complete(df)
    m = F.col(measure)
    missing_measure = m.isNull() | F.isnan(m)
    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(complete).alias("cleaned_rows"),
        F.count_if(~complete).alias("dropped_rows"),
        F.count_if(missing_measure).alias("null_salary_rows"),
    )


INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_text_votes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per string column, how many values are not integers and not decimals.

    One aggregate pass with two conditional counts per column.  A value
    parses only if it is plain text of a number: surrounding spaces, ``NA``,
    ``NaN``, ``Infinity``, thousands separators and type suffixes fail (the
    regular expressions guard the casts, which would accept some of those).
    """
    aggs = []
    for c in columns:
        v = F.col(c)
        is_int = v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
        is_dec = v.rlike(DECIMAL_TEXT) & v.try_cast("double").isNotNull()
        aggs += [F.count(v).alias(f"{c}__values"),
                 F.count_if(v.isNotNull() & ~is_int).alias(f"{c}__not_long"),
                 F.count_if(v.isNotNull() & ~is_dec).alias(f"{c}__not_double")]
    return df.agg(*aggs)


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Make each string column numeric when every one of its values parses.

    All or nothing per column: ``bigint`` when every value is an integer,
    else ``double`` when every value is a decimal number, else the column is
    left as text.  Numeric columns keep their type and a column without
    values stays text.  Runs one aggregate job before returning (the schema
    depends on the data).
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df
    votes = numeric_text_votes(df, strings).first()
    casts = {}
    for c in strings:
        if votes[f"{c}__values"] == 0:
            continue
        if votes[f"{c}__not_long"] == 0:
            casts[c] = "bigint"
        elif votes[f"{c}__not_double"] == 0:
            casts[c] = "double"
    return df.select(*[F.col(f"`{f.name}`").try_cast(casts[f.name]).alias(f.name)
                       if f.name in casts else F.col(f"`{f.name}`") for f in df.schema.fields])
