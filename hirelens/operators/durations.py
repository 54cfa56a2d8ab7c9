"""Per-application stage durations and the joined time-to-hire detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.timecalc import hours_2dp
from hirelens.operators.common import join_candidates
from hirelens.schemas import STAGE_DURATIONS, STAGES
from hirelens.session import work_dir

DURATION_COLUMNS = [name for name, _, _ in STAGE_DURATIONS] + ["time_to_hire_hours"]


def with_stage_durations(df: DataFrame) -> DataFrame:
    """Add the four stage-to-stage durations and the total time to hire, in hours.

    Each is the exact microsecond difference rounded to 2 dp with halves away
    from zero; NULL when either end is NULL; negative when stages are out of
    order (kept, because cleaning them would hide bad data).
    """
    cols = {name: hours_2dp(start, end) for name, start, end in STAGE_DURATIONS}
    cols["time_to_hire_hours"] = hours_2dp("application_time", "offer_signed_time")
    return df.withColumns(cols)


def stage_durations(ev: DataFrame) -> DataFrame:
    """Stage durations of every application, orphans and repeats included."""
    return with_stage_durations(ev).select("event_id", "candidate_id", *DURATION_COLUMNS)


def time_to_hire_detail(ev: DataFrame, cand: DataFrame, ordered: bool = True) -> DataFrame:
    """Each application joined to its candidate, with stage times, durations, hash and status.

    Applications without a candidate row drop out (inner join); unsigned and
    repeated applications stay. With ``ordered`` the rows are sorted by
    application time (NULL first) then event_id, the report order; aggregates
    should pass ``ordered=False`` so they do not pay for a global sort.
    """
    joined = join_candidates(ev, cand, ["name", "job_title", "department"])
    detail = with_stage_durations(joined).select(
        "event_id", "candidate_id", "name", "job_title", "department", "job_id", *STAGES,
        *DURATION_COLUMNS, "offer_hash", "verification_status", "tamper_detected")
    if ordered:
        detail = detail.orderBy(F.col("application_time").asc_nulls_first(), "event_id")
    return detail


def signed_hires(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Signed applications of known candidates with time to hire and candidate attributes."""
    signed = ev.where(F.col("offer_signed_time").isNotNull())
    joined = join_candidates(signed, cand, ["department", "name", "job_title"])
    return joined.select(
        "event_id", "candidate_id", "application_time", "offer_signed_time",
        hours_2dp("application_time", "offer_signed_time").alias("time_to_hire_hours"),
        "department", "name", "job_title", "verification_status")


def hires_by_duration(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """All joined applications ranked fastest first, unsigned (no duration) last.

    ``position`` is a global rank. It is computed from a range-partitioned
    sort plus per-partition offsets rather than a single-partition window, so
    no task has to hold every row.
    """
    joined = join_candidates(ev, cand, ["name", "department", "job_title"]).select(
        "event_id", "candidate_id", "name", "department", "job_title", "application_time",
        "offer_signed_time",
        hours_2dp("application_time", "offer_signed_time").alias("time_to_hire_hours"),
        "verification_status")
    order = [F.col("time_to_hire_hours").asc_nulls_last(), F.col("event_id").asc()]
    return global_position(joined, order)


def global_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without funnelling them through one task.

    Rows are range-partitioned and sorted by ``order`` and checkpointed, which
    fixes which partition holds which rows. A row's rank inside its partition
    comes from ``monotonically_increasing_id`` (partition index in the upper
    bits, row index below), so no second shuffle is needed. Partition sizes,
    one row per partition, give each partition its starting offset through a
    running sum; that small table is broadcast back. ``order`` must be total
    (end with a unique key).
    """
    work_dir(df.sparkSession)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part = sorted_df.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    local = part.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33) + 1)
    sizes = part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return ranked.select((F.col("_offset") + F.col("_local")).cast("long").alias(name),
                         *df.columns)


def offer_events(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """The flat 15-column view of applications with candidate contact details."""
    joined = join_candidates(ev, cand, ["name", "email", "job_title", "department"])
    return joined.select(
        "candidate_id", F.col("job_id"), *STAGES, "offer_hash", "offer_payload",
        "verification_status", "tamper_detected", "name", "email",
        F.col("job_title"), "department")
