"""Queries over the verification log: latest outcomes, result changes and daily activity.

An offer is identified by (candidate_id, job_id, expected_hash) with NULL equal
to NULL, which is exactly how ``groupBy`` and window partitioning treat keys.
"Latest" is the greatest (verified_at, log_id) pair, taken with one ``max`` over
a struct so it combines partially before the shuffle like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.timecalc import week_label
from hirelens.operators.common import count_if

OFFER_KEY = ("candidate_id", "job_id", "expected_hash")


def recent_verifications(log: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest log rows (by verified_at, then log_id), numbered from 1 for the newest.

    The sort and limit run as a distributed top-k; only ``n`` rows are then
    numbered.
    """
    order = [F.col("verified_at").desc(), F.col("log_id").desc()]
    top = log.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                      *log.columns)


def latest_verification_per_offer(log: DataFrame) -> DataFrame:
    """Per logged offer: how often it was checked and the outcome of its latest check."""
    latest = F.max(F.struct("verified_at", "log_id", "result", "actual_hash"))
    agg = log.groupBy(*OFFER_KEY).agg(F.count(F.lit(1)).alias("checks"), latest.alias("_last"))
    return agg.select(*OFFER_KEY, "checks", F.col("_last.log_id").alias("last_log_id"),
                      F.col("_last.verified_at").alias("last_verified_at"),
                      F.col("_last.result").alias("last_result"),
                      F.col("_last.actual_hash").alias("last_actual_hash"))


def verification_result_changes(log: DataFrame) -> DataFrame:
    """Log rows whose upper-cased result differs from the same offer's previous non-NULL result."""
    w = Window.partitionBy(*OFFER_KEY).orderBy("verified_at", "log_id")
    results = log.where(F.col("result").isNotNull()).withColumn("_r", F.upper("result"))
    with_prev = results.withColumn("previous_result", F.lag("_r").over(w))
    return with_prev.where(F.col("previous_result").isNotNull()
                           & (F.col("previous_result") != F.col("_r"))).select(
        "log_id", *OFFER_KEY, "verified_at", "previous_result", F.col("_r").alias("result"))


def log_status_mismatch(ev: DataFrame, log: DataFrame) -> DataFrame:
    """Signed applications whose stored status contradicts their offer's latest logged result.

    Latest ignores NULL results. PASS contradicts any status but exactly
    'verified', FAIL any status but exactly 'tampered'; a NULL status always
    contradicts. Applications whose offer was never logged are absent.
    """
    latest = (log.where(F.col("result").isNotNull()).groupBy(*OFFER_KEY)
              .agg(F.max(F.struct("verified_at", "log_id", "result")).alias("_last"))
              .select(*[F.col(k).alias(f"_l_{k}") for k in OFFER_KEY],
                      F.upper(F.col("_last.result")).alias("last_result"),
                      F.col("_last.verified_at").alias("last_verified_at"),
                      F.col("_last.log_id").alias("last_log_id")))
    signed = ev.where(F.col("offer_signed_time").isNotNull()).select(
        "event_id", "candidate_id", "job_id", "offer_hash", "verification_status")
    cond = ((signed["candidate_id"] == latest["_l_candidate_id"])
            & (signed["job_id"] == latest["_l_job_id"])
            & (signed["offer_hash"] == latest["_l_expected_hash"]))
    matched = signed.join(latest, cond, "inner")
    status = F.col("verification_status")
    contradicts = (((F.col("last_result") == "PASS") & ~status.eqNullSafe(F.lit("verified")))
                   | ((F.col("last_result") == "FAIL") & ~status.eqNullSafe(F.lit("tampered"))))
    return matched.where(contradicts).select(
        "event_id", "candidate_id", "verification_status", "last_result", "last_verified_at",
        "last_log_id")


def verification_log_daily(log: DataFrame) -> DataFrame:
    """Checks per calendar day of verified_at, with passes, failures, others and unreadable payloads."""
    result = F.upper("result")
    agg = log.groupBy(F.to_date("verified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("checks"), count_if(result == "PASS").alias("passed"),
        count_if(result == "FAIL").alias("failed"),
        count_if(F.col("actual_hash").isNull()).alias("unreadable"))
    fail_pct = F.round(F.try_divide(F.col("failed").cast("decimal(20,0)") * 100,
                                    F.col("checks").cast("decimal(20,0)")), 2).cast("double")
    return agg.select("day", "checks", "passed", "failed",
                      (F.col("checks") - F.col("passed") - F.col("failed")).alias("other"),
                      "unreadable", fail_pct.alias("fail_pct"))


def verification_coverage(ev: DataFrame, log: DataFrame) -> DataFrame:
    """Sealed signed offers and how many of them have a logged check, per week of signature.

    A check belongs to an offer when candidate, job and expected hash are equal, NULL
    jobs included. Its result does not matter, and several checks count once.
    """
    sealed = ev.where(F.col("offer_signed_time").isNotNull() & F.col("offer_hash").isNotNull()).select(
        week_label("offer_signed_time").alias("week"), "candidate_id", "job_id", "offer_hash")
    # Offers are counted per key first, so a key with very many repeats is one row in the join.
    offers = sealed.groupBy("week", "candidate_id", "job_id", "offer_hash").agg(F.count("*").alias("n"))
    checks = log.select(F.col("candidate_id").alias("_candidate"), F.col("job_id").alias("_job"),
                        F.col("expected_hash").alias("_hash")).distinct()
    matched = offers.join(checks, (F.col("candidate_id") == F.col("_candidate"))
                          & F.col("job_id").eqNullSafe(F.col("_job")) & (F.col("offer_hash") == F.col("_hash")), "left")
    counts = matched.groupBy("week").agg(
        F.sum("n").alias("sealed"), F.sum(F.when(F.col("_hash").isNotNull(), F.col("n")).otherwise(0)).alias("checked"))
    tenths = F.floor((2000 * F.col("checked") + F.col("sealed")) / (2 * F.col("sealed")))
    return counts.select("week", "sealed", "checked", (tenths / 10).alias("coverage_pct"))


def tamper_audit(results: DataFrame, log: DataFrame) -> DataFrame:
    """Offers that fail in ``results`` (see ``verify_offer_hashes``), with what the earlier ``log`` says of them.

    One row per offer: its smallest failing event_id, how many earlier checks it had, when it last passed (NULL if
    never) and whether no earlier check failed. The case of logged results doesn't matter.
    """
    outcome = F.upper("result")
    earlier = log.groupBy(*OFFER_KEY).agg(
        F.count("*").alias("earlier_checks"), F.max(F.when(outcome == "PASS", F.col("verified_at"))).alias("last_pass_at"),
        count_if(outcome == "FAIL").alias("_failed"))
    offers = results.where(F.col("result") == "FAIL").groupBy(*OFFER_KEY).agg(F.min("event_id").alias("first_event_id"))
    same = [offers[c].eqNullSafe(earlier[c]) for c in OFFER_KEY]
    return offers.join(earlier, same, "left").select(
        offers["candidate_id"], offers["job_id"], offers["expected_hash"].alias("offer_hash"), "first_event_id",
        F.coalesce("earlier_checks", F.lit(0)).alias("earlier_checks"), "last_pass_at",
        (F.coalesce("_failed", F.lit(0)) == 0).alias("new_finding"))
