"""Exact durations, hour rounding, week and month labels and strict ISO parsing.

Durations are taken as whole microseconds from the difference of two zone-less
timestamps, so no session time zone or daylight-saving rule can shift them.
Rounding is done on integers, so every engine agrees on halves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_HUNDREDTH = MICROS_PER_HOUR // 100
MICROS_PER_TENTH = MICROS_PER_HOUR // 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole microseconds from ``start`` to ``end``; NULL if either is NULL."""
    seconds = (_col(end) - _col(start)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def _div_half_away(n: Column, unit: int) -> Column:
    """``n / unit`` rounded to a whole number, halves away from zero, in integers."""
    shifted = F.abs(n) + unit // 2
    whole = ((shifted - shifted % unit) / unit).cast("long")
    return F.when(n < 0, -whole).otherwise(whole)


def hundredths_of_hour(micros: Column) -> Column:
    """Microseconds as whole hundredths of an hour, halves away from zero."""
    return _div_half_away(micros, MICROS_PER_HUNDREDTH)


def tenths_of_hour(micros: Column) -> Column:
    """Microseconds as whole tenths of an hour, halves away from zero."""
    return _div_half_away(micros, MICROS_PER_TENTH)


def hours_2dp(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` rounded to 2 dp, halves away from zero."""
    return hundredths_of_hour(micros_between(start, end)) / 100.0


def mean_micros_to_hours_1dp(sum_micros: Column, n: Column) -> Column:
    """Mean duration in hours from a decimal sum of microseconds and a count.

    Rounded once to 1 dp with halves away from zero, in whole numbers;
    NULL when ``n`` is zero.
    """
    whole_hours = n.cast("decimal(20,0)") * MICROS_PER_HOUR
    tenths = F.call_function("div", F.abs(sum_micros) * 20 + whole_hours, whole_hours * 2) / 10.0
    return F.when(n > 0, F.when(sum_micros < 0, -tenths).otherwise(tenths))


def week_label(ts: Column | str) -> Column:
    """'YYYY-Www' where weeks start on Monday and days before a year's first Monday are week 00.

    The week number is (day of year + 6 - weekday) div 7 with Monday as 0, the
    numbering of strftime's %W, so a week that spans New Year is split in two.
    NULL for a NULL time.
    """
    ts = _col(ts)
    week = ((F.dayofyear(ts) + 6 - F.weekday(ts)) / 7).cast("int")
    return F.when(ts.isNotNull(), F.format_string("%04d-W%02d", F.year(ts), week))


def month_label(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp; NULL for NULL."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


# Accepted stage-time text: date, 'T' or one space, time, optional 1-6 digit fraction.
ISO_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?\z"


def parse_iso_time(text: Column | str) -> Column:
    """Strictly parse ISO-8601 text to a zone-less timestamp; NULL for anything else.

    Only the documented shape is accepted (no zone letters, offsets, padding or
    one-digit fields), and the date and time must exist, so '2025-02-29' and a
    second of 60 give NULL instead of rolling over.
    """
    text = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_TIME_PATTERN, i)

    fraction = F.when(part(7) == "", F.lit("0")).otherwise(F.substring(part(7), 2, 6))
    seconds = F.concat(part(6), F.lit("."), F.rpad(fraction, 6, "0")).cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds)
    return F.when(text.rlike(ISO_TIME_PATTERN) & (part(6).cast("int") <= 59), stamp)
