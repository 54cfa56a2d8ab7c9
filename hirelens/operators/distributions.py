"""Distributions of time to hire and stage durations: histograms, box plots and quantiles.

Durations are held as whole hundredths of an hour, so exact quantiles use
Spark's ``percentile``, whose buffer has one entry per distinct value: the
hundredths between the shortest and longest duration, bounded by the time span
of the data rather than by the number of rows. Quantiles interpolate linearly at
position p * (n - 1) of the sorted values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.timecalc import MICROS_PER_HOUR, hundredths_of_hour, micros_between, week_label
from hirelens.operators.common import as_timestamp, count_if, join_candidates, tth_hundredths
from hirelens.operators.kpis import both_times
from hirelens.schemas import STAGE_DURATIONS

# Short stage names used in distribution outputs, paired with their duration columns.
STAGE_NAMES = (("shortlist", "hours_to_shortlist"), ("interview", "hours_to_interview"),
               ("offer", "hours_to_offer"), ("sign", "hours_to_sign"))


def _stage_hundredths() -> dict[str, Column]:
    ends = {name: (start, end) for name, start, end in STAGE_DURATIONS}
    return {stage: hundredths_of_hour(micros_between(*ends[col])) for stage, col in STAGE_NAMES}


def _signed_hire_hundredths(ev: DataFrame, cand: DataFrame, keep: list[str]) -> DataFrame:
    joined = join_candidates(ev.where(both_times()), cand, ["department"])
    return joined.select(*keep, tth_hundredths().alias("h"))


def signed_hire_hours(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Department and 2 dp time to hire (as ``h``, in hours) of every joined signed hire."""
    values = _signed_hire_hundredths(ev, cand, ["department"])
    return values.select("department", (F.col("h") / 100.0).alias("h"))


def time_to_hire_histogram(ev: DataFrame, cand: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of time to hire over signed hires, with mean and median markers.

    Bin edges span the minimum to the maximum; a value's bin is computed
    exactly in hundredths and the maximum falls into the last bin. All bins
    are returned, empty ones with count 0; no rows for an empty population.
    Applications are joined and read once, for a count per duration; statistics and bins
    come from these counts.
    """
    values = _signed_hire_hundredths(ev, cand, []).groupBy("h").agg(F.count("*").alias("n"))
    stats = values.agg(F.min("h").alias("lo"), F.max("h").alias("hi"), F.sum("n").alias("n"),
                       (F.sum((F.col("h") * F.col("n")).cast("decimal(38,0)")) / F.sum("n")).cast("double").alias("mean"),
                       F.percentile("h", 0.5, F.col("n")).alias("median"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    n = stats.select("n").scalar()
    mean, median = stats.select("mean").scalar(), stats.select("median").scalar()
    width = hi - lo
    raw_bin = F.when(width == 0, F.lit(0)).otherwise(
        ((F.col("h") - lo) * bins - ((F.col("h") - lo) * bins) % width) / width)
    bin_col = F.least(raw_bin.cast("int"), F.lit(bins - 1))
    counts = values.groupBy(bin_col.alias("bin")).agg(F.sum("n").alias("count"))
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = (lo + F.col("bin") * width / float(bins)) / 100.0
    upper = (lo + (F.col("bin") + 1) * width / float(bins)) / 100.0
    return (grid.join(counts, "bin", "left").where(n > 0)
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    (mean / 100.0).alias("mean_hours"), (median / 100.0).alias("median_hours")))


def stage_duration_stats(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Box-plot statistics of each stage duration over signed hires with all four durations.

    Quartiles interpolate at p * (n - 1); whiskers are the furthest values
    within 1.5 IQR of the box and outliers are the values beyond them.
    Applications are joined and read once, for a count per stage and duration. The quartiles
    (one row per stage, so broadcasting them is bounded) and all the rest come from these counts.
    """
    stage_h = _stage_hundredths()
    joined = join_candidates(ev.where(F.col("offer_signed_time").isNotNull()), cand, [])
    complete = joined.select(*[stage_h[s].alias(s) for s, _ in STAGE_NAMES]).dropna()
    long = complete.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("v")) for s, _ in STAGE_NAMES])))
    counts = long.groupBy("stage", "v").agg(F.count("*").alias("c"))
    quartiles = counts.groupBy("stage").agg(
        F.percentile("v", [0.25, 0.5, 0.75], F.col("c")).alias("_q")).select(
        "stage", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select("*", (F.col("q1") - 1.5 * iqr).alias("_lo"),
                              (F.col("q3") + 1.5 * iqr).alias("_hi"))
    inside = F.col("v").between(F.col("_lo"), F.col("_hi"))
    out = counts.join(F.broadcast(fences), "stage").groupBy("stage", "q1", "median", "q3").agg(
        F.sum("c").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        (F.sum((F.col("v") * F.col("c")).cast("decimal(38,0)")) / F.sum("c")).cast("double").alias("mean"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("outliers"))
    hours = {c: (F.col(c) / 100.0).alias(c) for c in ("min", "q1", "median", "q3", "max", "mean",
                                                      "lower_whisker", "upper_whisker")}
    return out.select("stage", "n", hours["min"], hours["q1"], hours["median"], hours["q3"],
                      hours["max"], hours["mean"], hours["lower_whisker"], hours["upper_whisker"],
                      "outliers")


def stage_duration_by_department(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Count, mean and exact median of each stage duration per candidate department."""
    stage_h = _stage_hundredths()
    joined = join_candidates(ev, cand, ["department"])
    long = joined.select("department", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), stage_h[s].alias("v")) for s, _ in STAGE_NAMES])))
    agg = long.where(F.col("v").isNotNull()).groupBy("department", "stage").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("_mean"),
        F.percentile("v", 0.5).alias("_median"))
    return agg.select("department", "stage", "n", (F.col("_mean") / 100.0).alias("mean_hours"),
                      (F.col("_median") / 100.0).alias("median_hours"))


def time_to_hire_quantiles_by_department(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Exact median, 90th and 95th percentile of time to hire per candidate department."""
    values = _signed_hire_hundredths(ev, cand, ["department"])
    agg = values.groupBy("department").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("h", [0.5, 0.9, 0.95]).alias("_q"))
    return agg.select("department", "n", *[(F.col("_q")[i] / 100.0).alias(name)
                                           for i, name in enumerate(("p50", "p90", "p95"))])


def approx_time_to_hire_quantiles(ev: DataFrame, cand: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 95th percentile of time to hire per department.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), whose size
    is fixed by ``accuracy`` rather than by the rows; each returned value is
    an observed duration whose rank is within n / accuracy of the exact one.
    """
    values = _signed_hire_hundredths(ev, cand, ["department"])
    agg = values.groupBy("department").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("h", [0.5, 0.9, 0.95], accuracy).alias("_q"))
    return agg.select("department", "n", *[(F.col("_q")[i] / 100.0).alias(name)
                                           for i, name in enumerate(("p50", "p90", "p95"))])


def time_to_sign_curve(ev: DataFrame, cand: DataFrame, as_of: Column | str | dt.datetime) -> DataFrame:
    """Share of applications signed within each number of days, per department (the Kaplan-Meier estimate).

    Open applications count as not signed yet for as long as they have waited until ``as_of``, instead of being left
    out. Days are whole 24-hour periods. Rows signed before they were made are left out. The running
    counts and products go over one row per department and day.
    """
    now = as_timestamp(as_of)
    made = join_candidates(ev.where(F.col("application_time") <= now), cand, ["department"])
    is_signed = F.coalesce(F.col("offer_signed_time") <= now, F.lit(False))
    waited = made.select("department", is_signed.alias("is_signed"), micros_between(
        "application_time", F.when(is_signed, F.col("offer_signed_time")).otherwise(now)).alias("micros")).where("micros >= 0")
    per_day = waited.groupBy("department", F.call_function("div", "micros", F.lit(24 * MICROS_PER_HOUR)).alias("day")).agg(
        F.count("*").alias("n"), count_if(F.col("is_signed")).alias("signed"))
    that_day_or_later = Window.partitionBy("department").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    up_to_that_day = Window.partitionBy("department").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    left = per_day.withColumn("at_risk", F.sum("n").over(that_day_or_later)).where("signed > 0")
    still_open = F.product(1 - F.col("signed") / F.col("at_risk")).over(up_to_that_day)
    return left.select("department", "day", "at_risk", "signed", (1 - still_open).alias("signed_share"))


def stage_sla_breaches(ev: DataFrame, cand: DataFrame, limits: DataFrame) -> DataFrame:
    """How many applications took longer in a stage than its limit, per department and application week.

    ``limits`` has one row per stage (stage, limit_hours); groups without a breach stay, with 0.
    """
    hours = _stage_hundredths()
    long = join_candidates(ev, cand, ["department"]).select(
        "department", week_label("application_time").alias("week"), F.inline(F.array(*[
            F.struct(F.lit(s).alias("stage"), (hours[s] / 100.0).alias("hours")) for s, _ in STAGE_NAMES])))
    groups = long.where("hours IS NOT NULL").join(limits, "stage").groupBy("department", "week", "stage").agg(
        F.count("*").alias("measured"), count_if(F.col("hours") > F.col("limit_hours")).alias("breaches"))
    pct = F.round((F.col("breaches") * 100).cast("decimal(20,0)") / F.col("measured").cast("decimal(20,0)"), 1)
    return groups.withColumn("breach_pct", pct.cast("double"))
