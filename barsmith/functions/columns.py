"""Column builders shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so comparisons behave as missing values should."""
    x = col_or(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI mode would raise)."""
    return F.try_divide(num, F.when(den != 0, den))


def decimal_text(c: str | Column) -> Column:
    """Parse broker decimal text such as '1234.50' into a double."""
    return F.trim(col_or(c)).try_cast("double")


def trailing(key: str, order: str, k: int) -> Window:
    """The last k rows up to and including the current one."""
    return Window.partitionBy(key).orderBy(order).rowsBetween(-(k - 1), 0)


def full_mean(x: Column, k: int, key: str = "symbol", order: str = "trade_date") -> Column:
    """Mean of the last k rows, NULL until the frame holds k values."""
    w = trailing(key, order, k)
    return F.when(F.count(x).over(w) == k, F.avg(x).over(w))


def scaled_units(x: Column, scale: int) -> Column:
    """x in whole units of 1/scale (for example micro-dollars) as a long."""
    return F.round(x * F.lit(scale)).cast("long")


def full_sum_units(x: Column, k: int, scale: int, key: str = "symbol",
                   order: str = "trade_date") -> Column:
    """Exact sum of the last k values in units of 1/scale, NULL until the frame is full.

    Threshold rules compare such integer sums, so a close equal to its mean
    (flat prices) compares as equal instead of differing in the last bit.
    """
    w = trailing(key, order, k)
    return F.when(F.count(x).over(w) == k, F.sum(scaled_units(x, scale)).over(w))


def signum_int(x: Column) -> Column:
    return F.when(x > 0, 1).when(x < 0, -1).otherwise(0)
