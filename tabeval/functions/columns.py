"""Null-safe column expressions shared by the operators.

Spark runs with ANSI mode on, so a division by zero raises and NaN sorts above
every number. These helpers turn undefined values into NULL at the edge so the
rest of the plan can use ordinary comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities)."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None)).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; infinities are kept."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (``greatest`` alone would skip it)."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def zero_if_undefined(c: Column) -> Column:
    """0.0 for a NULL, NaN or infinite result."""
    return F.coalesce(finite(c), F.lit(0.0))


def safe_div(num: Column, den: Column) -> Column:
    """NULL when the denominator is zero or NULL."""
    return F.try_divide(num, den)


def bool01(c: str | Column) -> Column:
    return col(c).cast("int").cast("double")


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def qualify(name: str) -> str:
    """Back-quote a column name so dots and dashes are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def num(df: DataFrame, name: str) -> Column:
    return df[qualify(name)]
