"""Validation and loading of incoming candidate and application batches.

Intake rows are checked by rules that a load must enforce because Parquet
enforces none: required ids, allowed status labels, strictly parsed stage
times and unique event ids. Rejected rows keep the first rule they break.

New event ids are ``base + (intake_seq - last_seq)``, where ``base`` is above
every stored and supplied id. They are unique because ``intake_seq`` is, and
they are deterministic, so rerunning the same batch yields the same ids: the
property a resumable load relies on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.timecalc import parse_iso_time
from hirelens.operators.common import as_timestamp
from hirelens.schemas import HIRING_EVENTS, STAGES, STATUSES

CANDIDATE_TEXT = ("name", "email", "job_id", "job_title", "department")


def parse_application_intake(intake: DataFrame) -> DataFrame:
    """Every intake row with its five time texts strictly parsed and a count of unparsable ones."""
    parsed = {s: parse_iso_time(s) for s in STAGES}
    bad = sum((F.col(s).isNotNull() & parsed[s].isNull()).cast("int") for s in STAGES)
    return intake.select(
        "intake_seq", "event_id", "candidate_id", "job_id",
        *[parsed[s].alias(s) for s in STAGES],
        "offer_hash", "offer_payload", "verification_status", "tamper_detected", "received_at",
        bad.cast("int").alias("bad_times"))


def _row_reason() -> Column:
    """First broken row-level rule, or NULL."""
    status = F.col("verification_status")
    bad_time = F.lit(False)
    for s in STAGES:
        bad_time = bad_time | (F.col(s).isNotNull() & parse_iso_time(s).isNull())
    return (F.when(F.col("candidate_id").isNull(), "missing candidate_id")
            .when(F.col("job_id").isNull(), "missing job_id")
            .when(status.isNotNull() & ~status.isin(*STATUSES), "bad status")
            .when(bad_time, "bad time"))


def classify_intake(intake: DataFrame, stored_ids: DataFrame | None) -> DataFrame:
    """Add ``reason``: the first rule each intake row breaks, NULL for rows to accept.

    ``stored_ids`` holds the event ids already loaded (None for a rebuild).
    Among rows that break nothing else, a supplied event_id seen on a lower
    intake_seq is 'event_id repeated'. The earliest row per id comes from a
    grouped minimum joined back, so a hot id is combined before the shuffle.
    """
    checked = intake.withColumn("reason", _row_reason())
    # Most rows bring no event_id. They need no look-up, and joining them would send them all to one task.
    named, unnamed = checked.where(F.col("event_id").isNotNull()), checked.where(F.col("event_id").isNull())
    first = (named.where(F.col("reason").isNull()).groupBy("event_id").agg(F.min("intake_seq").alias("_first_seq")))
    known = F.lit(False)
    if stored_ids is not None:
        # Only the batch's own ids are looked up: the much larger stored side is filtered in place.
        existing = stored_ids.select("event_id").join(named.select("event_id").distinct(), "event_id", "left_semi")
        named = named.join(existing.distinct().withColumn("_exists", F.lit(True)), "event_id", "left")
        known = F.coalesce("_exists", F.lit(False))
    named = named.join(first, "event_id", "left")
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(known, "event_id exists")
              .when(F.col("intake_seq") != F.col("_first_seq"), "event_id repeated"))
    columns = [*intake.columns, "reason"]
    return named.withColumn("reason", reason).select(*columns).unionByName(unnamed.select(*columns))


def application_intake_rejects(intake: DataFrame, ev: DataFrame) -> DataFrame:
    """Intake rows a load must refuse, each with the first rule it breaks."""
    classified = classify_intake(intake, ev)
    return classified.where(F.col("reason").isNotNull()).select(
        "intake_seq", "event_id", "candidate_id", "reason")


def accepted_applications(classified: DataFrame, base_id: Column, last_seq: int,
                          as_of: Column | str | dt.datetime) -> DataFrame:
    """Accepted intake rows shaped as hiring_events rows.

    A supplied event_id is kept; otherwise the id is ``base_id + intake_seq -
    last_seq``. Times are parsed, a missing tamper flag becomes 0 and
    ``created_at`` is ``as_of``.
    """
    accepted = classified.where(F.col("reason").isNull())
    new_id = base_id + (F.col("intake_seq") - F.lit(last_seq))
    return accepted.select(
        F.coalesce(F.col("event_id"), new_id).cast("long").alias("event_id"),
        "candidate_id", "job_id", *[parse_iso_time(s).alias(s) for s in STAGES],
        "offer_hash", "offer_payload", "verification_status",
        F.coalesce(F.col("tamper_detected"), F.lit(0)).cast("int").alias("tamper_detected"),
        as_timestamp(as_of).alias("created_at"))


def id_base(classified: DataFrame, stored_ids: DataFrame | None) -> Column:
    """Largest stored or accepted supplied event id (0 if none), as a scalar subquery."""
    supplied = classified.where(F.col("reason").isNull()).select("event_id")
    ids = supplied if stored_ids is None else supplied.unionByName(stored_ids.select("event_id"))
    return F.coalesce(ids.select(F.max("event_id")).scalar(), F.lit(0))


def incremental_application_load(ev: DataFrame, intake: DataFrame, last_seq: int,
                                 as_of: Column | str | dt.datetime) -> DataFrame:
    """The hiring_events rows a load appends for intake rows after ``last_seq``."""
    batch = intake.where(F.col("intake_seq") > last_seq)
    classified = classify_intake(batch, ev)
    return accepted_applications(classified, id_base(classified, ev), last_seq, as_of)


def rebuild_applications(intake: DataFrame, as_of: Column | str | dt.datetime) -> DataFrame:
    """hiring_events rebuilt from the whole application intake (no stored rows)."""
    classified = classify_intake(intake, None)
    return accepted_applications(classified, id_base(classified, None), 0, as_of)


def new_candidates(cand: DataFrame, intake: DataFrame, as_of: Column | str | dt.datetime) -> DataFrame:
    """The candidates that an intake batch adds: ids not stored yet, each from its first valid row.

    A row is valid with all five text columns set, and its candidate gets created_at = ``as_of``. The earliest
    row per id is a grouped minimum over a struct led by intake_seq, so it combines partially and
    never collects a group.
    """
    valid = intake.dropna(subset=["candidate_id", *CANDIDATE_TEXT])
    new = valid.join(cand.select("candidate_id"), "candidate_id", "left_anti")
    first = new.groupBy("candidate_id").agg(
        F.min(F.struct("intake_seq", *CANDIDATE_TEXT)).alias("_first"))
    return first.select("candidate_id", *[F.col(f"_first.{c}").alias(c) for c in CANDIDATE_TEXT],
                        as_timestamp(as_of).alias("created_at"))


def candidate_merge(cand: DataFrame, intake: DataFrame, as_of: Column | str | dt.datetime) -> DataFrame:
    """Insert-or-ignore an intake batch into candidates; stored rows win.

    Running it again on its own output with the same batch adds nothing.
    """
    return cand.unionByName(new_candidates(cand, intake, as_of))


def candidates_from_intake(intake: DataFrame, as_of: Column | str | dt.datetime) -> DataFrame:
    """Candidates rebuilt from an intake batch alone: the earliest valid row per id."""
    empty = intake.sparkSession.createDataFrame([], "candidate_id string, name string, email string, "
                                                "job_id string, job_title string, department string, "
                                                "created_at timestamp_ntz")
    return candidate_merge(empty, intake, as_of)


def empty_events(spark) -> DataFrame:
    """An empty hiring_events frame with the stored schema."""
    return spark.createDataFrame([], HIRING_EVENTS)
