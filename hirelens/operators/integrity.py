"""Tamper evidence: sealing offers, re-verifying seals and reconciling status labels.

All of it is a narrow, shuffle-free map over the applications except where a
candidate join or a grouped statistic is asked for. The canonical form and hash
come from :mod:`hirelens.functions.payload`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.payload import (canonical_payload, field_is_integer, field_number,
                                        field_string, field_text, has_field, parse_payload,
                                        payload_hash)
from hirelens.functions.text import abbreviate
from hirelens.operators.common import count_if, join_candidates
from hirelens.schemas import PAYLOAD_FIELDS

NOTE_MATCH, NOTE_ALTERED, NOTE_UNREADABLE = "hash match", "payload altered", "payload unreadable"


def checkable(ev: DataFrame) -> DataFrame:
    """Applications a seal check can cover: signed and carrying a stored hash."""
    return ev.where(F.col("offer_signed_time").isNotNull() & F.col("offer_hash").isNotNull())


def verifiable_offers(ev: DataFrame) -> DataFrame:
    """The checkable applications with their hash and raw payload, columns unchanged."""
    return checkable(ev).select("event_id", "candidate_id", "job_id", "offer_signed_time",
                                "offer_hash", "offer_payload")


def with_recomputed_hash(df: DataFrame, out: str = "actual_hash") -> DataFrame:
    """Add the SHA-256 of each row's canonical payload (NULL when it is not a JSON object)."""
    return df.withColumn(out, payload_hash(canonical_payload("offer_payload")))


def _result(actual: Column) -> Column:
    return F.when(actual == F.col("offer_hash"), "PASS").otherwise("FAIL")


def _notes(actual: Column) -> Column:
    return (F.when(actual.isNull(), NOTE_UNREADABLE)
            .when(actual == F.col("offer_hash"), NOTE_MATCH).otherwise(NOTE_ALTERED))


def verify_offer_hashes(ev: DataFrame) -> DataFrame:
    """Recompute every checkable offer's seal and compare it with the stored hash, exactly.

    PASS when equal; FAIL when different or when the payload is NULL or not a
    JSON object (then ``actual_hash`` is NULL and the note says unreadable).
    Stored status labels are left alone.
    """
    checked = with_recomputed_hash(checkable(ev))
    actual = F.col("actual_hash")
    return checked.select(
        "event_id", "candidate_id", "job_id", F.col("offer_hash").alias("expected_hash"),
        "actual_hash", _result(actual).alias("result"), _notes(actual).alias("notes"))


def verification_tally(ev: DataFrame) -> DataFrame:
    """How many offers a check covers and how many pass and fail."""
    results = verify_offer_hashes(ev)
    agg = results.agg(F.count(F.lit(1)).alias("checked"),
                      count_if(F.col("result") == "PASS").alias("passed"))
    return agg.select("checked", "passed", (F.col("checked") - F.col("passed")).alias("failed"))


def failed_verifications(ev: DataFrame) -> DataFrame:
    """The failing offers with both hashes cut to 16 characters and an ellipsis for display."""
    failed = verify_offer_hashes(ev).where(F.col("result") == "FAIL")
    return failed.select(
        "event_id", "candidate_id", "job_id",
        abbreviate(F.col("expected_hash"), 16).alias("expected_short"),
        abbreviate(F.col("actual_hash"), 16).alias("actual_short"), "notes")


def seal_offers(ev: DataFrame) -> DataFrame:
    """Canonical text and SHA-256 of every offer payload; the seal is kept only for signed offers."""
    offers = ev.where(F.col("offer_payload").isNotNull()).withColumn(
        "_canonical", canonical_payload("offer_payload"))
    digest = payload_hash(F.col("_canonical"))
    return offers.select(
        "event_id", "candidate_id", F.col("_canonical").alias("canonical_payload"),
        digest.alias("payload_hash"),
        F.when(F.col("offer_signed_time").isNotNull(), digest).alias("sealed_hash"))


def signed_offer_directory(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Sealed signed offers with candidate name and a 'name (first 8 of id…)' label, by name."""
    joined = join_candidates(checkable(ev), cand, ["name"])
    label = F.concat(F.col("name"), F.lit(" ("), abbreviate(F.col("candidate_id"), 8), F.lit(")"))
    return (joined.select("event_id", "candidate_id", "name", label.alias("label"), "offer_hash",
                          "offer_payload", "verification_status")
            .orderBy(F.col("name").asc_nulls_first(), "event_id"))


def inspect_offers(ev: DataFrame, candidate_ids: DataFrame | list[str] | None = None) -> DataFrame:
    """Chosen candidates' offers field by field, with stored and recomputed hashes.

    ``candidate_ids`` is a list or a one-column DataFrame of ids matched
    exactly (a semi-join, so a long list is never shipped inside the plan);
    None inspects every candidate. Nothing is written.
    """
    offers = ev.where(F.col("offer_payload").isNotNull())
    if isinstance(candidate_ids, list):
        offers = offers.where(F.col("candidate_id").isin(candidate_ids))
    elif candidate_ids is not None:
        ids = candidate_ids.select(F.col(candidate_ids.columns[0]).alias("candidate_id"))
        offers = offers.join(ids, "candidate_id", "left_semi")
    p = F.col("_p")
    parsed = offers.withColumn("_p", parse_payload("offer_payload"))
    recomputed = payload_hash(p["canonical"])
    return parsed.select(
        "event_id", "candidate_id",
        field_string(p, "candidate_id").alias("p_candidate_id"),
        field_string(p, "job_id").alias("p_job_id"),
        field_string(p, "job_title").alias("job_title"),
        field_number(p, "salary_inr").alias("salary_inr"),
        field_string(p, "offer_date").alias("offer_date"),
        field_string(p, "issuer").alias("issuer"),
        F.col("offer_hash").alias("stored_hash"), recomputed.alias("recomputed_hash"),
        (F.col("offer_hash") == recomputed).alias("matches"))


def _recomputed_labels(df: DataFrame) -> DataFrame:
    """Add ``_new_status`` and ``_new_flag`` for checkable rows (NULL elsewhere)."""
    can_check = F.col("offer_signed_time").isNotNull() & F.col("offer_hash").isNotNull()
    digest = payload_hash(canonical_payload(F.when(can_check, F.col("offer_payload"))))
    passed = F.coalesce(digest == F.col("offer_hash"), F.lit(False))
    return df.withColumns({
        "_checkable": can_check,
        "_new_status": F.when(can_check, F.when(passed, "verified").otherwise("tampered")),
        "_new_flag": F.when(can_check, F.when(passed, 0).otherwise(1)).cast("int"),
    })


def reconcile_status(ev: DataFrame, keep_all_columns: bool = False) -> DataFrame:
    """Set status and tamper flag of checkable offers from their recomputed seal.

    A matching seal gives 'verified' and 0; a different seal or an unreadable
    payload gives 'tampered' and 1. Other applications keep their stored values.
    Reconciling twice gives the same result. With ``keep_all_columns`` every
    column of ``ev`` is returned, ready to be written as a new table.
    """
    labelled = _recomputed_labels(ev)
    status = F.when(F.col("_checkable"), F.col("_new_status")).otherwise(F.col("verification_status"))
    flag = F.when(F.col("_checkable"), F.col("_new_flag")).otherwise(F.col("tamper_detected"))
    cols = ev.columns if keep_all_columns else ["event_id", "candidate_id", "verification_status",
                                                "tamper_detected"]
    replaced = {"verification_status": status.alias("verification_status"),
                "tamper_detected": flag.cast("int").alias("tamper_detected")}
    return labelled.select(*[replaced.get(c, F.col(c)) for c in cols])


def status_reconciliation_diff(ev: DataFrame) -> DataFrame:
    """Checkable applications whose stored status or flag disagrees with the recomputed seal."""
    labelled = _recomputed_labels(checkable(ev))
    differs = (~F.col("verification_status").eqNullSafe(F.col("_new_status"))
               | ~F.col("tamper_detected").eqNullSafe(F.col("_new_flag")))
    return labelled.where(differs).select(
        "event_id", "candidate_id", F.col("verification_status").alias("old_status"),
        F.col("_new_status").alias("new_status"), F.col("tamper_detected").alias("old_flag"),
        F.col("_new_flag").alias("new_flag"))


def payload_anomalies(ev: DataFrame) -> DataFrame:
    """One row per payload and reason it breaks the expected shape or disagrees with its row.

    Reasons: 'unreadable' (not a JSON object, and then nothing else),
    'missing key', 'extra key', 'salary not integer', 'candidate mismatch'
    and 'job mismatch'. Duplicate keys resolve to the last; key order,
    spacing and escaping do not matter.
    """
    offers = ev.where(F.col("offer_payload").isNotNull()).withColumn(
        "_p", parse_payload("offer_payload"))
    p = F.col("_p")
    readable = p["canonical"].isNotNull()
    expected = F.array(*[F.lit(k) for k in PAYLOAD_FIELDS])

    def same_as_row(key: str) -> Column:
        """Only a JSON string can equal the row's text, and only a JSON null a NULL."""
        return F.coalesce(field_string(p, key) == F.col(key),
                          (field_text(p, key) == "null") & F.col(key).isNull())

    reasons = [
        ("unreadable", ~readable),
        ("missing key", readable & (F.size(F.array_except(expected, p["keys"])) > 0)),
        ("extra key", readable & (F.size(F.array_except(p["keys"], expected)) > 0)),
        ("salary not integer", readable & has_field(p, "salary_inr")
         & ~field_is_integer(p, "salary_inr")),
        ("candidate mismatch", readable & has_field(p, "candidate_id")
         & ~same_as_row("candidate_id")),
        ("job mismatch", readable & has_field(p, "job_id")
         & (F.col("job_id").isNull() | ~same_as_row("job_id"))),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in reasons]))
    return offers.select("event_id", F.explode(found).alias("reason"))


def offer_salary_stats(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Offered salary statistics per candidate department from signed payloads.

    Only payloads that are JSON objects with a numeric salary_inr count;
    altered payloads are read as they stand. The median is exact.
    """
    signed = ev.where(F.col("offer_signed_time").isNotNull() & F.col("offer_payload").isNotNull())
    salaries = signed.select("candidate_id", field_number(parse_payload("offer_payload"),
                                                          "salary_inr").alias("salary"))
    joined = join_candidates(salaries.where(F.col("salary").isNotNull()), cand, ["department"])
    return joined.groupBy("department").agg(
        F.count(F.lit(1)).alias("offers"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"), F.avg("salary").alias("mean_salary"),
        F.percentile("salary", 0.5).alias("median_salary"))
