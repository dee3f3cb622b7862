"""Numeric column helpers that keep the work inside generated JVM code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals (2.5 -> 2, 3.5 -> 4).

    ``F.round`` rounds half up, so the value is scaled, passed through ``rint``
    (IEEE round-half-even) and scaled back.
    """
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_divide(num: Column, den: Column) -> Column:
    """Division giving null on a zero or null denominator, whatever ANSI mode says."""
    return F.when(den != 0, num / den)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, null on an empty whole."""
    return safe_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def mean_of_flag(flag: Column) -> Column:
    """Mean of a 0/1 (or boolean) column as a double."""
    return F.avg(flag.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (nulls count as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
