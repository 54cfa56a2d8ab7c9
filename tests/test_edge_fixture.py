"""Operators on the seven-row fixture give the hand-derived results."""

from __future__ import annotations

from hirelens.operators import durations, integrity, kpis, quality
from tests.fixtures import fixture_frames


def test_detail_hours(spark):
    ev, cand = fixture_frames(spark)
    rows = {r.event_id: r.time_to_hire_hours for r in durations.time_to_hire_detail(ev, cand).collect()}
    assert rows == {1: 100.0, 2: 168.5, 3: 200.25, 4: None, 5: None, 6: None}


def test_detail_order_nulls_first(spark):
    ev, cand = fixture_frames(spark)
    ids = [r.event_id for r in durations.time_to_hire_detail(ev, cand).collect()]
    assert ids == [6, 1, 2, 3, 4, 5]


def test_kpi_summary(spark):
    ev, cand = fixture_frames(spark)
    row = kpis.kpi_summary(ev, cand).collect()[0].asDict()
    assert row == {"total_candidates": 7, "signed_count": 4, "verified_count": 3,
                   "tampered_count": 1, "signed_pct": 57.1, "verified_pct": 42.9,
                   "avg_tth_hours": 156.2, "median_tth_hours": 168.5, "fastest_hrs": 100.0,
                   "slowest_hrs": 200.2}


def test_funnel(spark):
    ev, _ = fixture_frames(spark)
    counts = [r["count"] for r in kpis.hiring_funnel(ev).orderBy("stage_order").collect()]
    assert counts == [7, 5, 6, 5, 4, 3]


def test_weekly_trend_year_boundary(spark):
    ev, _ = fixture_frames(spark)
    rows = [tuple(r) for r in kpis.weekly_trend(ev).collect()]
    assert rows == [(None, 1, 0, None), ("2024-W53", 1, 1, 100.0), ("2025-W00", 1, 1, 168.5),
                    ("2025-W01", 3, 2, 148.1), ("2025-W02", 1, 0, None)]


def test_department_breakdown(spark):
    ev, cand = fixture_frames(spark)
    rows = [tuple(r) for r in kpis.department_breakdown(ev, cand).collect()]
    assert rows == [("Operations", 1, 0, None), ("Engineering", 2, 2, 134.3), ("Data", 3, 1, 200.3)]


def test_status_share(spark):
    ev, _ = fixture_frames(spark)
    rows = [tuple(r) for r in quality.status_share(ev).collect()]
    assert rows[0] == ("verified", 3, 42.9)
    assert sorted(rows[1:], key=lambda r: str(r[0])) == [
        (None, 1, 14.3), ("not_signed", 1, 14.3), ("pending", 1, 14.3),
        ("tampered", 1, 14.3)]


def test_null_profile(spark):
    ev, _ = fixture_frames(spark)
    rows = {r.column_name: r.null_count for r in quality.null_profile(ev).collect()}
    assert rows == {"application_time": 1, "shortlist_time": 2, "interview_time": 1,
                    "offer_generated_time": 2, "offer_signed_time": 3, "offer_hash": 4,
                    "verification_status": 1}


def test_duplicates_order_and_orphans(spark):
    ev, cand = fixture_frames(spark)
    assert [tuple(r) for r in quality.duplicate_keys(ev).collect()] == [("D", 2)]
    assert [r.event_id for r in quality.stage_order_violations(ev).collect()] == [3]
    assert [r.event_id for r in quality.orphan_events(ev, cand).collect()] == [7]


def test_freshness(spark):
    ev, _ = fixture_frames(spark)
    stale = quality.data_freshness(ev, "2025-01-15 00:00:00").collect()[0]
    fresh = quality.data_freshness(ev, "2025-01-13 00:00:00").collect()[0]
    assert (stale.hours_since, stale.status) == (48.0, "STALE")
    assert (fresh.hours_since, fresh.status) == (0.0, "FRESH")
    empty = quality.data_freshness(ev.limit(0), "2025-01-13 00:00:00").collect()[0]
    assert (empty.latest_event, empty.hours_since, empty.status) == (None, 9999.0, "STALE")


def test_verification(spark):
    ev, _ = fixture_frames(spark)
    results = {r.event_id: r.result for r in integrity.verify_offer_hashes(ev).collect()}
    assert results == {1: "PASS", 2: "FAIL", 3: "PASS"}
    tally = integrity.verification_tally(ev).collect()[0]
    assert tuple(tally) == (3, 2, 1)


def test_reconcile_is_idempotent(spark):
    ev, _ = fixture_frames(spark)
    once = integrity.reconcile_status(ev, keep_all_columns=True)
    twice = integrity.reconcile_status(once, keep_all_columns=True)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert integrity.status_reconciliation_diff(once).count() == 0


def test_empty_input(spark):
    ev, cand = fixture_frames(spark)
    none = ev.limit(0)
    assert tuple(kpis.application_counts(none).collect()[0]) == (0, 0, 0, 0, 0, None, None)
    assert [r["count"] for r in kpis.hiring_funnel(none).collect()] == [0] * 6
    row = kpis.kpi_summary(none, cand).collect()[0]
    assert row.total_candidates == 0 and row.signed_pct is None and row.avg_tth_hours is None
    assert tuple(integrity.verification_tally(none).collect()[0]) == (0, 0, 0)
