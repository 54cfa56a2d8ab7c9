"""Logged-check coverage and reconciled labels on small rows made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from hirelens.operators import audit_log, integrity, kpis

EVENTS = ("event_id long, candidate_id string, job_id string, application_time timestamp_ntz, shortlist_time timestamp_ntz, "
          "interview_time timestamp_ntz, offer_generated_time timestamp_ntz, offer_signed_time timestamp_ntz, "
          "offer_hash string, offer_payload string, verification_status string, tamper_detected int")


def event(i, candidate, job, signed, seal, payload=None, status="pending", flag=0):
    return i, candidate, job, datetime(2025, 1, 1), None, None, None, signed, seal, payload, status, flag


def test_coverage_counts_each_offer_once(spark):
    early, late = datetime(2025, 1, 5), datetime(2025, 1, 6)  # Sunday before and first Monday
    ev = spark.createDataFrame([
        event(1, "a", "j", early, "h"), event(2, "a", "j", early, "h"), event(3, "b", None, early, "h"),
        event(4, "c", "j", late, "h"), event(5, "d", "j", late, None), event(6, "e", "j", None, "h")], EVENTS)
    log = spark.createDataFrame([("a", "j", "h"), ("a", "j", "h"), ("b", None, "h"), ("c", "j", "H"), ("c", None, "h"),
                                 (None, "j", None)], "candidate_id string, job_id string, expected_hash string")
    got = {tuple(r) for r in audit_log.verification_coverage(ev, log).collect()}
    assert got == {("2025-W00", 3, 3, 100.0), ("2025-W01", 1, 0, 0.0)}


def test_summary_of_reconciled_labels(spark):
    payload, day = '{"a": 1}', datetime(2025, 1, 2)
    seal = "f9d86028c6e0d64e225186f96acb69338b2c59764df79162107f5c4bb34d1310"
    ev = spark.createDataFrame([
        event(1, "a", "j", day, seal, payload, "tampered", 1), event(2, "b", "j", day, seal, '{"a": 2}', "verified", 0),
        event(3, "c", "j", day, seal, None, "verified", None), event(4, "d", "j", None, None, payload, "verified", 0)], EVENTS)
    people = ev.select("candidate_id", F.lit("x").alias("department"))
    row = kpis.kpi_summary(integrity.reconcile_status(ev, keep_all_columns=True), people).first()
    assert (row.total_candidates, row.signed_count, row.verified_count, row.tampered_count) == (4, 3, 2, 2)
    assert (row.verified_pct, row.avg_tth_hours) == (50.0, 24.0)


def test_only_a_json_string_matches_an_id(spark):
    # The last payload is deliberately malformed for the test: its extra key is an unpaired surrogate.
    payloads = [("5", "5"), ("5", '"5"'), (None, "null"), (None, "5"), ("5", '"5", "\\ud800": 1')]
    rows = [(i, row, "j", f'{{"candidate_id": {value}}}') for i, (row, value) in enumerate(payloads)]
    ev = spark.createDataFrame(rows, "event_id long, candidate_id string, job_id string, offer_payload string")
    found = {tuple(r) for r in integrity.payload_anomalies(ev).collect()}
    assert {i for i, reason in found if reason == "candidate mismatch"} == {0, 3}
    assert {i for i, reason in found if reason == "extra key"} == {4}
