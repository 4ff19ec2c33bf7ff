"""Employee CSV files read with a header and inferred column types.

This is how both scripts load their input: one header-and-inference read of
a CSV path.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             required: Sequence[str] = ()) -> DataFrame:
    """Read CSV files with a header; infer types unless ``schema`` is given.

    Inference is a full extra pass over the files, so pass a schema for
    large inputs.  ``required`` columns are checked at load, so a missing
    column fails here rather than at first use.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns: {missing}")
    return df


def numeric_columns(df: DataFrame, wide_only: bool = False) -> list[str]:
    """Names of the numeric columns.

    ``wide_only=True`` keeps only 64-bit integers and doubles, the columns a
    pandas ``int64``/``float64`` selection would keep after collection.
    """
    wide = (T.LongType, T.DoubleType)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, wide if wide_only else T.NumericType)]
