"""Decisions on the current KPIs: alert rules and the metric dictionary report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# KPI columns that alert rules and the dictionary can name.
KPI_METRICS = ("avg_tth_hours", "median_tth_hours", "fastest_hrs", "slowest_hrs",
               "signed_pct", "verified_pct", "tampered_count")


def kpi_values(kpis: DataFrame) -> DataFrame:
    """The one-row KPI summary as (metric_key, value) rows."""
    return kpis.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric_key"), F.col(k).cast("double").alias("value"))
        for k in KPI_METRICS])))


def _compare(value: Column, comparator: Column, threshold: Column) -> Column:
    hit = (F.when(comparator == ">", value > threshold)
           .when(comparator == "<", value < threshold)
           .when(comparator == ">=", value >= threshold)
           .when(comparator == "<=", value <= threshold)
           .when(comparator == "=", value == threshold))
    return F.coalesce(hit, F.lit(False))


def kpi_alerts(kpis: DataFrame, freshness: DataFrame, rules: DataFrame) -> DataFrame:
    """One decision row per alert rule: the metric's current value and whether it breaches.

    Values come from the KPI summary and, for ``hours_since``, from the
    freshness check. A rule whose value is NULL or unknown does not breach.
    The metric rows number a handful, so joining them to the rules is cheap.
    """
    metrics = kpi_values(kpis).unionByName(
        freshness.select(F.lit("hours_since").alias("metric_key"),
                         F.col("hours_since").cast("double").alias("value")))
    joined = rules.join(F.broadcast(metrics), "metric_key", "left")
    return joined.select(
        "rule_id", "metric_key", "value", "comparator", "threshold",
        _compare(F.col("value"), F.col("comparator"), F.col("threshold")).alias("breached"),
        "action")


def metric_report(dictionary: DataFrame, kpis: DataFrame) -> DataFrame:
    """The metric dictionary with each metric's current value beside its definition."""
    joined = dictionary.join(F.broadcast(kpi_values(kpis)), "metric_key", "left")
    return joined.select(*dictionary.columns, F.col("value").alias("current_value"))


def kpi_changes(kpis: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each KPI that snapshots store, with its value in the latest of them, its value now and the change."""
    names = [c for c in snapshots.columns if c not in ("snapshot_id", "snapshot_time")]
    latest = snapshots.select(F.max_by(F.struct(*names), F.struct("snapshot_time", "snapshot_id"))).scalar()
    rows = kpis.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("metric_key"), latest[n].cast("double").alias("previous_value"),
        F.col(n).cast("double").alias("value")) for n in names])))
    return rows.withColumn("change", F.col("value") - F.col("previous_value"))
