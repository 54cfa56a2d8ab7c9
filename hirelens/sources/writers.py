"""Rows that runs add to the stored history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.common import as_timestamp


def verification_log_rows(results: DataFrame, log: DataFrame, as_of: Column | str | dt.datetime) -> DataFrame:
    """Seal-check results as rows of the verification ``log``, numbered above the ones it has."""
    last = F.coalesce(log.select(F.max("log_id")).scalar(), F.lit(0))
    return results.select(
        (last + F.col("event_id")).alias("log_id"),
        "candidate_id", "job_id", as_timestamp(as_of).alias("verified_at"),
        "expected_hash", "actual_hash", "result", "notes")


def snapshot_row(kpis: DataFrame, snapshots: DataFrame, as_of: Column | str | dt.datetime) -> DataFrame:
    """The KPI summary as the next row of ``snapshots``."""
    last = F.coalesce(snapshots.select(F.max("snapshot_id")).scalar(), F.lit(0))
    return kpis.select(
        (last + 1).cast("long").alias("snapshot_id"), as_timestamp(as_of).alias("snapshot_time"),
        *[F.col(c).cast("double").alias(c) for c in ("avg_tth_hours", "median_tth_hours",
                                                       "fastest_hrs", "slowest_hrs",
                                                       "signed_pct", "verified_pct")],
        F.col("total_candidates").cast("long").alias("total_candidates"))
