"""Percentages and decimal rounding that agree across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_exact(part: Column, total: Column) -> Column:
    """100 * part / total as an unrounded double; NULL when total is zero."""
    return F.try_divide(part.cast("double") * 100.0, total.cast("double"))


def percent_half_even(part: Column, total: Column, dp: int = 1) -> Column:
    """100 * part / total rounded to ``dp`` places with halves to even; NULL when total is zero."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * 100, total.cast("decimal(20,0)"))
    return F.bround(ratio, dp).cast("double")


def hundredths_stat_1dp_half_even(hundredths: Column) -> Column:
    """A statistic held in hundredths of an hour, as hours rounded to 1 dp with halves to even."""
    return F.bround(hundredths.cast("decimal(38,6)") / 100, 1).cast("double")


def mean_hundredths_1dp_half_even(total: Column, n: Column) -> Column:
    """Mean of ``n`` hundredths of an hour summing to ``total``, in hours rounded once to 1 dp, halves to even.

    Worked out in whole numbers, so that no intermediate rounding moves a value onto or off a half; NULL
    when ``n`` is zero.
    """
    unit = n.cast("decimal(20,0)") * 10
    size = F.abs(total)
    whole = F.call_function("div", size, unit)
    twice = (size - whole * unit) * 2
    up = (twice > unit) | ((twice == unit) & (whole % 2 == 1))
    tenths = (whole + up.cast("int")) / 10.0
    return F.when(n > 0, F.when(total < 0, -tenths).otherwise(tenths))
