"""Fixed schemas of the stored tables, the stage list and the allowed labels.

Tables are always read under these schemas, never inferred, so a file with a
missing column fails loudly and type drift cannot slip into the plans.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Milestone columns of an application, in pipeline order.
STAGES = ("application_time", "shortlist_time", "interview_time",
          "offer_generated_time", "offer_signed_time")

# Stage-duration columns: each measures a stage from the one before it.
STAGE_DURATIONS = (
    ("hours_to_shortlist", "application_time", "shortlist_time"),
    ("hours_to_interview", "shortlist_time", "interview_time"),
    ("hours_to_offer", "interview_time", "offer_generated_time"),
    ("hours_to_sign", "offer_generated_time", "offer_signed_time"),
)

# Allowed verification_status labels, compared exactly.
STATUSES = ("pending", "verified", "tampered", "not_signed")

# Allowed verification_log results, compared exactly.
RESULTS = ("PASS", "FAIL")

# Fields of a sealed offer payload, in the order they are written.
PAYLOAD_FIELDS = ("candidate_id", "job_id", "job_title", "salary_inr", "offer_date", "issuer")

CANDIDATES = _schema(
    ("candidate_id", S), ("name", S), ("email", S), ("job_id", S),
    ("job_title", S), ("department", S), ("created_at", TS))

HIRING_EVENTS = _schema(
    ("event_id", L), ("candidate_id", S), ("job_id", S),
    *[(stage, TS) for stage in STAGES],
    ("offer_hash", S), ("offer_payload", S), ("verification_status", S),
    ("tamper_detected", I), ("created_at", TS))

VERIFICATION_LOG = _schema(
    ("log_id", L), ("candidate_id", S), ("job_id", S), ("verified_at", TS),
    ("expected_hash", S), ("actual_hash", S), ("result", S), ("notes", S))

METRIC_SNAPSHOTS = _schema(
    ("snapshot_id", L), ("snapshot_time", TS), ("avg_tth_hours", D),
    ("median_tth_hours", D), ("fastest_hrs", D), ("slowest_hrs", D),
    ("signed_pct", D), ("verified_pct", D), ("total_candidates", L))

METRIC_DICTIONARY = _schema(
    ("metric_key", S), ("metric_name", S), ("definition", S), ("source_table", S),
    ("source_columns", S), ("formula", S), ("event_chain", S), ("decision", S),
    ("owner", S), ("unit", S), ("refresh", S))

ALERT_RULES = _schema(
    ("rule_id", L), ("metric_key", S), ("comparator", S), ("threshold", D), ("action", S))

CANDIDATE_INTAKE = _schema(
    ("intake_seq", L), ("candidate_id", S), ("name", S), ("email", S), ("job_id", S),
    ("job_title", S), ("department", S), ("received_at", TS))

# Incoming applications keep their stage times as raw ISO-8601 text.
APPLICATION_INTAKE = _schema(
    ("intake_seq", L), ("event_id", L), ("candidate_id", S), ("job_id", S),
    *[(stage, S) for stage in STAGES],
    ("offer_hash", S), ("offer_payload", S), ("verification_status", S),
    ("tamper_detected", I), ("received_at", TS))

STAGE_SLA = _schema(("stage", S), ("limit_hours", D))

# Intake rows that a load refused, with the first rule that each broke.
REJECTED_APPLICATIONS = _schema(("intake_seq", L), ("event_id", L), ("candidate_id", S), ("reason", S))

TABLES = {
    "candidates": CANDIDATES,
    "hiring_events": HIRING_EVENTS,
    "verification_log": VERIFICATION_LOG,
    "metric_snapshots": METRIC_SNAPSHOTS,
    "metric_dictionary": METRIC_DICTIONARY,
    "alert_rules": ALERT_RULES,
    "candidate_intake": CANDIDATE_INTAKE,
    "application_intake": APPLICATION_INTAKE,
    "stage_sla": STAGE_SLA,
    "rejected_applications": REJECTED_APPLICATIONS,
}

# Tables that only loads make; an extract has none of them.
MADE_BY_RUNS = ("rejected_applications",)
