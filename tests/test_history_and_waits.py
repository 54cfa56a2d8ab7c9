"""KPI history, waiting times, stage limits and the tamper audit against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from hirelens.operators import audit_log, distributions, kpis
from hirelens.schemas import CANDIDATES, HIRING_EVENTS, METRIC_SNAPSHOTS, STAGE_SLA, VERIFICATION_LOG

START = dt.datetime(2025, 3, 1)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def applications(n):
    random.seed(n)
    out = []
    for i in range(n):
        made = START + dt.timedelta(minutes=random.randrange(60 * 24 * 40)) if random.random() < 0.95 else None
        sign = (made or START) + dt.timedelta(hours=random.randint(-30, 700)) if random.random() < 0.6 else None
        out.append({"event_id": i, "candidate_id": random.choice("abcdeX"), "application_time": made, "offer_signed_time": sign,
                    "shortlist_time": made and made + dt.timedelta(hours=random.randint(-5, 60)),
                    "verification_status": random.choice(["verified", "pending", None]),
                    "created_at": START + dt.timedelta(hours=random.randrange(24 * 50))})
    return out


def people(spark):
    return table(spark, CANDIDATES, [{"candidate_id": c, "department": d} for c, d in zip("abcde", ["Data", "Data", " data", None, None])])


def test_kpi_history_equals_each_snapshot_worked_out_alone(spark):
    events = applications(400)
    times = [START - dt.timedelta(days=3)] + [START + dt.timedelta(hours=h) for h in (0, 5, 5, 6, 200, 201, 700, 5000)]
    events[0]["created_at"] = times[4]  # exactly at a snapshot: included
    got = kpis.kpi_history(table(spark, HIRING_EVENTS, events), people(spark), table(
        spark, METRIC_SNAPSHOTS, [{"snapshot_id": i, "snapshot_time": t, "signed_pct": 1.0} for i, t in enumerate(times)]))
    got = {r.snapshot_id: r for r in got.collect()}
    assert len(got) == len(times)
    for i, time in enumerate(times):
        loaded = [e for e in events if e["created_at"] <= time]
        hours = [(e["offer_signed_time"] - e["application_time"]).total_seconds() / 3600 for e in loaded
                 if e["application_time"] and e["offer_signed_time"] and e["candidate_id"] != "X"]
        r = got[i]
        assert (r.snapshot_time, r.total_candidates) == (time, len(loaded))
        if loaded:
            assert r.signed_pct == pytest.approx(100 * sum(e["offer_signed_time"] is not None for e in loaded) / len(loaded), abs=0.051)
        if hours:
            assert [r.avg_tth_hours, r.median_tth_hours, r.fastest_hrs, r.slowest_hrs] == pytest.approx(
                [mean(hours), median(hours), min(hours), max(hours)], abs=0.051)
        else:
            assert r.avg_tth_hours is r.median_tth_hours is r.slowest_hrs is None


def test_time_to_sign_counts_open_applications(spark):
    as_of = START + dt.timedelta(days=35)
    # "d" and "e" share the NULL department. Everyone left there signs on the last day.
    events = [e for e in applications(300) if e["candidate_id"] not in "de"] + [
        {"candidate_id": c, "application_time": START, "offer_signed_time": s and START + dt.timedelta(days=s, hours=1)}
        for c, s in (("d", 2), ("d", 2), ("e", 4), ("e", 9), ("e", 9))]
    got = distributions.time_to_sign_curve(table(spark, HIRING_EVENTS, events), people(spark), as_of).collect()
    waits = {}
    for e in events:
        if e["candidate_id"] in "abcde" and e["application_time"] and e["application_time"] <= as_of:
            done = e["offer_signed_time"] is not None and e["offer_signed_time"] <= as_of
            wait = (e["offer_signed_time"] if done else as_of) - e["application_time"]
            if wait >= dt.timedelta(0):
                department = dict(zip("abcde", ["Data", "Data", " data", None, None]))[e["candidate_id"]]
                waits.setdefault(department, []).append((wait.days, done))
    want = {}
    for department, days in waits.items():
        left = 1.0
        for day in sorted({d for d, done in days if done}):
            at_risk, now = sum(d >= day for d, _ in days), sum(d == day and done for d, done in days)
            left *= 1 - now / at_risk
            want[department, day] = (at_risk, now, 1 - left)
    assert {(r.department, r.day) for r in got} == set(want) and want[None, 9][2] == 1
    for r in got:
        assert (r.at_risk, r.signed, r.signed_share) == pytest.approx(want[r.department, r.day])


def test_stage_limits(spark):
    events, limit = applications(200), 20.0
    got = distributions.stage_sla_breaches(table(spark, HIRING_EVENTS, events), people(spark), table(
        spark, STAGE_SLA, [{"stage": "shortlist", "limit_hours": limit}, {"stage": "other", "limit_hours": 1.0}]))
    hours = [(e["shortlist_time"] - e["application_time"]).total_seconds() / 3600
             for e in events if e["application_time"] and e["candidate_id"] != "X"]
    total = got.agg(F.sum("measured"), F.sum("breaches")).first()
    assert tuple(total) == (len(hours), sum(h > limit for h in hours))
    r = got.where("breaches > 0 AND breaches < measured").first()
    assert r.stage == "shortlist" and r.breach_pct == math.floor(1000 * r.breaches / r.measured + 0.5) / 10


def test_tamper_audit_reads_earlier_checks(spark):
    results = spark.createDataFrame([
        (5, "a", "j", "h", "FAIL"), (3, "a", "j", "h", "FAIL"), (4, "a", None, "h", "FAIL"), (6, "b", "j", "h", "PASS"),
        (7, "c", "j", "h", "FAIL")], "event_id long, candidate_id string, job_id string, expected_hash string, result string")
    day = [START + dt.timedelta(days=d) for d in range(4)]
    log = table(spark, VERIFICATION_LOG, [
        {"candidate_id": c, "job_id": j, "expected_hash": "h", "result": r, "verified_at": day[d]}
        for c, j, r, d in (("a", "j", "pass", 0), ("a", "j", "PASS", 1), ("a", "j", None, 2), ("a", None, "fail", 3), ("b", "j", "FAIL", 1))])
    got = {tuple(r) for r in audit_log.tamper_audit(results, log).collect()}
    assert got == {("a", "j", "h", 3, 3, day[1], True), ("a", None, "h", 4, 1, None, False), ("c", "j", "h", 7, 0, None, True)}
