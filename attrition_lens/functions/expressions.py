"""Scalar column expressions: completeness, rounding and tile labels.

All of them are compositions of built-in Spark functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_complete(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of ``columns`` is null and no floating column is NaN.

    Written as an explicit conjunction (rather than ``na.drop``) so that the
    ``IsNotNull`` parts reach the Parquet scan as pushed filters.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = columns or list(fields)
    cond = F.lit(True)
    for name in cols:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if isinstance(fields[name], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return cond


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled double.

    ``rint(x * 10^d) / 10^d`` is the rounding rule of NumPy; Spark's own
    ``round`` rounds ties away from zero on the decimal text instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def safe_percent(part: Column, total: Column) -> Column:
    """100 × part / total, divided first; null when total is 0 or null."""
    return F.try_divide(part.cast("double"), total.cast("double")) * 100.0


def truncate_to_long(col: Column | str) -> Column:
    """Truncate toward zero, as Python's ``int()`` does to a float."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double").cast("long")


def number_text(col: Column | str, max_decimals: int = 6) -> Column:
    """The shortest plain decimal text that reads back to the same double.

    At least one digit follows the point and there is no exponent and no
    thousands separator: 40.0, 14.37, 79600.0.  The shortest form is found
    by trying 1, 2, ... ``max_decimals`` decimals and keeping the first that
    round-trips; beyond that the 17-decimal form is written without its
    trailing zeros.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    result = F.regexp_replace(F.format_string("%.17f", c), "(\\.[0-9]*?)0+$", "$1")
    result = F.regexp_replace(result, "\\.$", ".0")
    for d in range(max_decimals, 0, -1):
        text = F.format_string(f"%.{d}f", c)
        result = F.when(text.cast("double") == c, text).otherwise(result)
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string")).otherwise(result)


def percent_label(col: Column | str) -> Column:
    """Tile text such as ``40.0%``; null for a null figure."""
    return F.concat(number_text(col), F.lit("%"))


def money_label(col: Column | str) -> Column:
    """Tile text such as ``$79600.0``; null for a null figure."""
    return F.concat(F.lit("$"), number_text(col))
