"""Headline counts, the hiring funnel and grouped time-to-hire trends.

Every aggregate here is one ``groupBy().agg()`` of conditional counts and sums,
so each reads its input once, combines partially before the shuffle and sends
only one small row per group and task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numeric import (mean_hundredths_1dp_half_even, hundredths_stat_1dp_half_even, percent_exact,
                                        percent_half_even)
from hirelens.functions.timecalc import (MICROS_PER_HOUR, mean_micros_to_hours_1dp,
                                         micros_between, month_label, week_label)
from hirelens.operators.common import count_if, join_candidates, known_candidate_flag, tth_hundredths



def signed() -> Column:
    """The application has a signature time."""
    return F.col("offer_signed_time").isNotNull()


def verified() -> Column:
    """The stored status is exactly 'verified' (case and spaces count)."""
    return F.col("verification_status") == "verified"


def tampered() -> Column:
    """The tamper flag is 1 (NULL is not tampered)."""
    return F.col("tamper_detected") == 1


def both_times() -> Column:
    """The application has both an application and a signature time."""
    return F.col("application_time").isNotNull() & F.col("offer_signed_time").isNotNull()


# Funnel stages in order: label, output column, and the stage-time column whose
# presence counts a row as having reached it (Applied counts every row, Offer
# Verified reads the status instead).
FUNNEL_STAGES = (
    ("Applied", "applied", None),
    ("Shortlisted", "shortlisted", "shortlist_time"),
    ("Interviewed", "interviewed", "interview_time"),
    ("Offer Generated", "offer_generated", "offer_generated_time"),
    ("Offer Signed", "offer_signed", "offer_signed_time"),
    ("Offer Verified", "offer_verified", "verification_status"),
)


def _reached(stage_col: str | None) -> Column:
    if stage_col is None:
        return F.lit(True)
    if stage_col == "verification_status":
        return verified()
    return F.col(stage_col).isNotNull()


def _tth_micros() -> Column:
    return micros_between("application_time", "offer_signed_time")


def _sum_tth_micros() -> Column:
    """Exact sum of time-to-hire microseconds; decimal so that it cannot overflow."""
    return F.sum(_tth_micros().cast("decimal(38,0)"))


def _mean_tth_1dp() -> Column:
    return mean_micros_to_hours_1dp(_sum_tth_micros(), F.count(_tth_micros()))


def _stage_counts() -> list[Column]:
    return [count_if(_reached(stage_col)).alias(col) for _, col, stage_col in FUNNEL_STAGES]


def application_counts(ev: DataFrame) -> DataFrame:
    """Total, signed, verified, tampered and unsigned applications with signed and verified shares.

    Counts cover every row, orphans and repeats included; shares divide by all
    rows and are rounded to 1 dp with halves to even (NULL for no rows).
    """
    counts = ev.agg(F.count(F.lit(1)).alias("total"), count_if(signed()).alias("signed"),
                    count_if(verified()).alias("verified"), count_if(tampered()).alias("tampered"))
    return counts.select(
        "total", "signed", "verified", "tampered",
        (F.col("total") - F.col("signed")).alias("unsigned"),
        percent_half_even(F.col("signed"), F.col("total")).alias("signed_pct"),
        percent_half_even(F.col("verified"), F.col("total")).alias("verified_pct"))


def kpi_summary(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """The one-row KPI summary.

    Counts and shares use every application. Durations use applications whose
    candidate exists and that have both an application and a signature time:
    each is rounded to 2 dp, then mean, exact median, minimum and maximum are
    rounded to 1 dp with halves to even. Both populations come from one scan
    and one aggregation; the median is Spark's exact ``percentile`` over whole
    hundredths, whose buffer holds one entry per distinct value.
    """
    flagged = known_candidate_flag(ev, cand)
    h = F.when(F.col("_known") & both_times(), tth_hundredths())
    agg = flagged.agg(
        F.count(F.lit(1)).alias("total_candidates"),
        count_if(signed()).alias("signed_count"),
        count_if(verified()).alias("verified_count"),
        count_if(tampered()).alias("tampered_count"),
        F.sum(h.cast("decimal(38,0)")).alias("_sum"), F.count(h).alias("_n"),
        F.percentile(h, 0.5).alias("_median"), F.min(h).alias("_min"), F.max(h).alias("_max"))
    return agg.select(
        "total_candidates", "signed_count", "verified_count", "tampered_count",
        percent_half_even(F.col("signed_count"), F.col("total_candidates")).alias("signed_pct"),
        percent_half_even(F.col("verified_count"), F.col("total_candidates")).alias("verified_pct"),
        mean_hundredths_1dp_half_even(F.col("_sum"), F.col("_n")).alias("avg_tth_hours"),
        hundredths_stat_1dp_half_even(F.col("_median")).alias("median_tth_hours"),
        hundredths_stat_1dp_half_even(F.col("_min")).alias("fastest_hrs"),
        hundredths_stat_1dp_half_even(F.col("_max")).alias("slowest_hrs"))


def hiring_funnel(ev: DataFrame) -> DataFrame:
    """Six (stage, stage_order, count) rows, each stage counted on its own over every row."""
    return _funnel_rows(ev, with_pct=False)


def funnel_conversion(ev: DataFrame) -> DataFrame:
    """The funnel with each stage as a percentage of all applications (1 dp, halves to even)."""
    return _funnel_rows(ev, with_pct=True)


def _funnel_rows(ev: DataFrame, with_pct: bool) -> DataFrame:
    counts = ev.agg(*_stage_counts())
    rows = []
    for order, (stage, col, _) in enumerate(FUNNEL_STAGES, start=1):
        fields = [F.lit(stage).alias("stage"), F.lit(order).alias("stage_order"),
                  F.col(col).alias("count")]
        if with_pct:
            fields.append(percent_half_even(F.col(col), F.col("applied")).alias("pct_of_applied"))
        rows.append(F.struct(*fields))
    return counts.select(F.inline(F.array(*rows)))


def weekly_trend(ev: DataFrame) -> DataFrame:
    """Applications, signed offers and mean time to hire per application week, ordered by week.

    A signature counts in the week of its application. The mean is over rows
    with both times, of the exact difference, rounded once to 1 dp with halves
    away from zero.
    """
    return weekly_trend_unordered(ev).orderBy(F.col("week").asc_nulls_first())


def weekly_trend_unordered(ev: DataFrame) -> DataFrame:
    """The weekly trend without the final sort (also usable on a stream)."""
    agg = ev.groupBy(week_label("application_time").alias("week")).agg(
        F.count(F.lit(1)).alias("applications"), count_if(signed()).alias("offers_signed"),
        _sum_tth_micros().alias("_sum"), F.count(_tth_micros()).alias("_n"))
    return agg.select("week", "applications", "offers_signed",
                      mean_micros_to_hours_1dp(F.col("_sum"), F.col("_n")).alias("avg_tth_hours"))


def department_breakdown(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Joined applications, signed offers and mean time to hire per candidate department."""
    joined = join_candidates(ev, cand, ["department"])
    return (joined.groupBy("department")
            .agg(F.count(F.lit(1)).alias("total"), count_if(signed()).alias("signed"),
                 _mean_tth_1dp().alias("avg_tth_hours"))
            .orderBy(F.col("avg_tth_hours").asc_nulls_first(), F.col("department").asc_nulls_first()))


def department_funnel(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """The six funnel counts per candidate department, side by side."""
    joined = join_candidates(ev, cand, ["department"])
    return joined.groupBy("department").agg(*_stage_counts())


def weekly_funnel_cohorts(ev: DataFrame) -> DataFrame:
    """Per application week, how many of that week's applications reached each stage."""
    return ev.groupBy(week_label("application_time").alias("week")).agg(*_stage_counts())


def department_weekly_trend(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Weekly applications, signed offers and mean time to hire per candidate department."""
    joined = join_candidates(ev, cand, ["department"])
    return (joined.groupBy("department", week_label("application_time").alias("week"))
            .agg(F.count(F.lit(1)).alias("applications"), count_if(signed()).alias("offers_signed"),
                 _mean_tth_1dp().alias("avg_tth_hours")))


def monthly_kpi_trend(ev: DataFrame) -> DataFrame:
    """Counts, unrounded shares and unrounded mean time to hire per calendar month of application."""
    agg = ev.groupBy(month_label("application_time").alias("month")).agg(
        F.count(F.lit(1)).alias("applications"), count_if(signed()).alias("signed"),
        count_if(verified()).alias("verified"), count_if(tampered()).alias("tampered"),
        _sum_tth_micros().alias("_sum"), F.count(_tth_micros()).alias("_n"))
    mean_hours = F.try_divide(F.col("_sum").cast("double"),
                              F.col("_n").cast("double") * float(MICROS_PER_HOUR))
    return agg.select(
        "month", "applications", "signed", "verified", "tampered",
        percent_exact(F.col("signed"), F.col("applications")).alias("signed_pct"),
        percent_exact(F.col("verified"), F.col("applications")).alias("verified_pct"),
        mean_hours.alias("avg_tth_hours"))


def job_time_to_hire(ev: DataFrame) -> DataFrame:
    """Applications, signed offers and time-to-hire statistics per job requisition.

    Statistics are over per-row hours rounded to 2 dp: unrounded mean, exact
    median and maximum. A very large requisition is still aggregated in two
    phases: partial counts, sums and value histograms per task, merged once.
    """
    h = F.when(both_times(), tth_hundredths())
    agg = ev.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("applications"), count_if(signed()).alias("signed"),
        F.avg(h).alias("_avg"), F.percentile(h, 0.5).alias("_median"), F.max(h).alias("_max"))
    return agg.select(
        "job_id", "applications", "signed",
        (F.col("_avg") / 100.0).alias("avg_tth_hours"),
        (F.col("_median") / 100.0).alias("median_tth_hours"),
        (F.col("_max") / 100.0).alias("max_tth_hours"))


def tamper_breakdown(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Signed and tamper-flagged offers per candidate department with the unrounded tamper rate."""
    joined = join_candidates(ev, cand, ["department"])
    agg = joined.groupBy("department").agg(count_if(signed()).alias("signed"),
                                           count_if(tampered()).alias("tampered"))
    return agg.select("department", "signed", "tampered",
                      percent_exact(F.col("tampered"), F.col("signed")).alias("tamper_pct"))


def candidate_application_history(ev: DataFrame) -> DataFrame:
    """Per candidate id: applications, distinct jobs, first and last application, signed and tampered."""
    return ev.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("job_id").cast("long").alias("distinct_jobs"),
        F.min("application_time").alias("first_application"),
        F.max("application_time").alias("last_application"),
        count_if(signed()).alias("signed"), count_if(tampered()).alias("tampered"))


def approx_weekly_distinct_candidates(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact applications and a HyperLogLog++ estimate of distinct candidates per application week.

    The sketch keeps a fixed few kilobytes per week and task regardless of how
    many applications a week holds; ``rsd`` is its relative standard deviation.
    """
    return ev.groupBy(week_label("application_time").alias("week")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.approx_count_distinct("candidate_id", rsd).cast("long").alias("distinct_candidates"))


def snapshot_trend(snapshots: DataFrame) -> DataFrame:
    """Change of each stored KPI snapshot from the one directly before it.

    The snapshot history is a small, fixed-size table (one row per KPI run), so
    a single ordered window over it is cheap.
    """
    w = Window.orderBy("snapshot_time", "snapshot_id")

    def delta(col: str) -> Column:
        return F.col(col) - F.lag(col).over(w)

    previous = F.lag("snapshot_time").over(w)
    return snapshots.select(
        "snapshot_id", "snapshot_time",
        (micros_between(previous, F.col("snapshot_time")) / float(MICROS_PER_HOUR))
        .alias("hours_since_previous"),
        delta("avg_tth_hours").alias("avg_tth_delta"),
        delta("median_tth_hours").alias("median_tth_delta"),
        delta("signed_pct").alias("signed_pct_delta"),
        delta("verified_pct").alias("verified_pct_delta"))


def kpi_history(ev: DataFrame, cand: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The KPIs at each snapshot's time, over the applications loaded by then.

    Applications are read once. Each falls between two snapshot times, and what is kept of that interval is
    a count per duration. Running sums of these counts give every snapshot, its exact median included. Their
    size depends on the number of snapshots and distinct durations, not on the number of applications.
    """
    in_order = Window.orderBy("snapshot_time")  # over the snapshots only
    times = snapshots.select("snapshot_time").distinct().select(
        "snapshot_time", F.row_number().over(in_order).alias("k"), F.lag("snapshot_time").over(in_order).alias("_after"))
    # Applications meet the interval that holds their load time on its day; the first interval is open.
    days = times.withColumn("_day", F.explode(F.sequence(
        F.to_date(F.coalesce("_after", "snapshot_time")), F.to_date("snapshot_time"))))
    first_day = F.to_date(times.select(F.min("snapshot_time")).scalar())
    within = (F.col("created_at") <= F.col("snapshot_time")) & (F.col("_after").isNull() | (F.col("created_at") > F.col("_after")))
    placed = known_candidate_flag(ev, cand).withColumn("_day", F.greatest(F.to_date("created_at"), first_day)).join(
        days, "_day").where(within)
    counts = placed.groupBy("k", F.when(F.col("_known") & both_times(), tth_hundredths()).alias("h")).agg(
        F.count("*").alias("n"), count_if(signed()).alias("signed"), count_if(verified()).alias("verified"))

    so_far = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    totals = times.join(counts.groupBy("k").agg(*[F.sum(c).alias(c) for c in ("n", "signed", "verified")]), "k", "left").select(
        "k", "snapshot_time", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("n", "signed", "verified")])
    # A duration's running count holds for all snapshots up to the next interval that adds to it.
    by_duration = Window.partitionBy("h").orderBy("k")
    last = times.select(F.max("k")).scalar()
    running = counts.where("h IS NOT NULL").select(
        "h", F.sum("n").over(by_duration.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        "k", F.coalesce(F.lead("k").over(by_duration) - 1, last).alias("_until")).select(
        "h", "n", F.explode(F.sequence("k", "_until")).alias("k"))
    hours = running.groupBy("k").agg(
        F.sum((F.col("h") * F.col("n")).cast("decimal(38,0)")).alias("_sum"), F.sum("n").alias("_n"),
        F.percentile("h", 0.5, F.col("n")).alias("_median"), F.min("h").alias("_min"), F.max("h").alias("_max"))
    kpis = totals.join(hours, "k", "left").select(
        "snapshot_time", mean_hundredths_1dp_half_even(F.col("_sum"), F.col("_n")).alias("avg_tth_hours"),
        hundredths_stat_1dp_half_even(F.col("_median")).alias("median_tth_hours"),
        hundredths_stat_1dp_half_even(F.col("_min")).alias("fastest_hrs"),
        hundredths_stat_1dp_half_even(F.col("_max")).alias("slowest_hrs"),
        percent_half_even(F.col("signed"), F.col("n")).alias("signed_pct"),
        percent_half_even(F.col("verified"), F.col("n")).alias("verified_pct"), F.col("n").alias("total_candidates"))
    return snapshots.select("snapshot_id", "snapshot_time").join(kpis, "snapshot_time").select(
        "snapshot_id", "snapshot_time", *kpis.columns[1:])
