"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hirelens.functions.timecalc import week_label
from hirelens.operators import distributions, kpis
from tests.conftest import data_root


def test_distinct_candidates_within_tolerance(spark):
    ev = spark.read.parquet(f"{data_root('sf0.01')}/hiring_events.parquet")
    approx = {r.week: r for r in kpis.approx_weekly_distinct_candidates(ev).collect()}
    exact_distinct = {r.week: r for r in ev.groupBy(week_label("application_time").alias("week")).agg(
        F.count_distinct("candidate_id").alias("d"), F.count("*").alias("n")).collect()}
    assert set(approx) == set(exact_distinct)
    for week, row in exact_distinct.items():
        assert approx[week].applications == row.n
        assert abs(approx[week].distinct_candidates - row.d) <= max(2, 0.05 * row.d)


def test_approx_quantiles_are_observed_values_near_rank(spark):
    root = data_root("sf0.01")
    ev = spark.read.parquet(f"{root}/hiring_events.parquet")
    cand = spark.read.parquet(f"{root}/candidates.parquet")
    signed = {r.department: r for r in distributions.approx_time_to_hire_quantiles(ev, cand).collect()}
    values = {}
    for r in distributions.signed_hire_hours(ev, cand).collect():
        values.setdefault(r.department, []).append(r.h)
    assert set(signed) == set(values)
    for dept, hs in values.items():
        hs.sort()
        n = len(hs)
        assert signed[dept].n == n
        for p, got in ((0.5, signed[dept].p50), (0.9, signed[dept].p90), (0.95, signed[dept].p95)):
            ranks = [i + 1 for i, h in enumerate(hs) if h == got]
            assert ranks, (dept, p, got)
            target = p * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, math.ceil(target) - target + 1e-9)
