"""Small building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.timecalc import hundredths_of_hour, micros_between


def as_timestamp(value: Column | str | dt.datetime) -> Column:
    """A zone-less timestamp Column from a Column, a datetime or ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as bigint (0 for no rows)."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("long")


def join_candidates(ev: DataFrame, cand: DataFrame, cand_cols: list[str]) -> DataFrame:
    """Inner equi-join of applications to candidates on the exact candidate_id.

    Neither side is forced into a broadcast: candidates grow with the data.
    Adaptive execution picks the strategy from runtime sizes and splits skewed
    partitions of the application side.
    """
    right = cand.select("candidate_id", *[F.col(c).alias(f"c_{c}") for c in cand_cols])
    joined = ev.join(right, "candidate_id", "inner")
    return joined.select(*ev.columns, *[F.col(f"c_{c}").alias(c) for c in cand_cols
                                        if c not in ev.columns],
                         *[F.col(f"c_{c}").alias(f"candidate_{c}") for c in cand_cols
                           if c in ev.columns])


def known_candidate_flag(ev: DataFrame, cand: DataFrame, flag: str = "_known") -> DataFrame:
    """Add a boolean column telling whether candidate_id has a candidates row.

    This is a left join to the distinct candidate ids, so an application is
    never repeated even if candidates holds a key twice.
    """
    ids = cand.select("candidate_id").where(F.col("candidate_id").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return ev.join(ids, "candidate_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def tth_hundredths(start: str = "application_time", end: str = "offer_signed_time") -> Column:
    """Time to hire in whole hundredths of an hour (halves away from zero)."""
    return hundredths_of_hour(micros_between(start, end))
