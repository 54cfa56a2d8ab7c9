"""Data-quality checks: NULLs, duplicates, stage order, freshness and schema rules.

Row-level checks are fused into single aggregations. Keyed checks (duplicate
keys, repeated loads) group first, with partial aggregation before the shuffle,
and join the few offending keys back, so one very frequent key is never
gathered into a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.payload import canonical_payload, payload_hash
from hirelens.functions.timecalc import micros_between, tenths_of_hour
from hirelens.operators.common import as_timestamp, count_if
from hirelens.schemas import RESULTS, STAGES, STATUSES

NULL_PROFILE_COLUMNS = (*STAGES, "offer_hash", "verification_status")
FRESHNESS_THRESHOLD_HRS = 48.0
# Age reported when there is no application time at all.
NO_DATA_HOURS = 9999.0

# Columns that describe an application's content; a reload repeats all of them.
CONTENT_COLUMNS = ("candidate_id", "job_id", *STAGES, "offer_hash", "offer_payload",
                   "verification_status", "tamper_detected")


def _ok_or_warning(count: Column) -> Column:
    return F.when(count > 0, "WARNING").otherwise("OK")


def null_profile(df: DataFrame, cols: list[str] | tuple[str, ...] = NULL_PROFILE_COLUMNS) -> DataFrame:
    """NULL count per listed column with WARNING when any value is missing."""
    counts = df.agg(*[count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols]
    return counts.select(F.inline(F.array(*rows))).withColumn(
        "status", _ok_or_warning(F.col("null_count")))


def duplicate_keys(df: DataFrame, keys: list[str] | tuple[str, ...] = ("candidate_id",)) -> DataFrame:
    """Key values that occur on more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def _stage_inversion() -> Column:
    pairs = zip(STAGES, STAGES[1:])
    conds = [F.coalesce(F.col(later) < F.col(earlier), F.lit(False)) for earlier, later in pairs]
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def stage_order_violations(ev: DataFrame) -> DataFrame:
    """Applications where a stage time is strictly earlier than the stage directly before it.

    Only adjacent stages are compared, equal times pass, and a NULL stage hides
    an inversion across it.
    """
    return ev.where(_stage_inversion()).select("event_id", "candidate_id", *STAGES)


def _hours_since(latest: Column, as_of: Column) -> Column:
    age = tenths_of_hour(micros_between(latest, as_of)) / 10.0
    return F.coalesce(age, F.lit(NO_DATA_HOURS))


def data_freshness(ev: DataFrame, as_of: Column | str | dt.datetime,
                   threshold_hrs: float = FRESHNESS_THRESHOLD_HRS) -> DataFrame:
    """Age of the newest application time at ``as_of`` and whether it is FRESH or STALE.

    The age is rounded to 1 dp with halves away from zero; 9999.0 without any
    application time. FRESH means strictly below the threshold.
    """
    latest = ev.agg(F.max("application_time").alias("latest_event"))
    hours = _hours_since(F.col("latest_event"), as_of_column(as_of))
    return latest.select(
        "latest_event", hours.alias("hours_since"),
        F.when(hours < threshold_hrs, "FRESH").otherwise("STALE").alias("status"),
        F.lit(float(threshold_hrs)).alias("threshold_hrs"))


def as_of_column(as_of: Column | str | dt.datetime) -> Column:
    return as_timestamp(as_of)


def status_share(ev: DataFrame) -> DataFrame:
    """Count and share (1 dp, halves away from zero) of every stored status label, largest first."""
    total = ev.select(F.count(F.lit(1))).scalar()
    counts = ev.groupBy("verification_status").agg(F.count(F.lit(1)).alias("count"))
    pct = F.round(F.try_divide(F.col("count").cast("decimal(20,0)") * 100,
                               total.cast("decimal(20,0)")), 1).cast("double")
    return (counts.select("verification_status", "count", pct.alias("pct"))
            .orderBy(F.col("count").desc(), F.col("verification_status").asc_nulls_first()))


def _repeated_keys(df: DataFrame, key: str, with_value: bool) -> DataFrame:
    """One violation for each row whose key occurs more than once, from a count per key alone."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    value = [F.col(key).cast("string").alias("value")] if with_value else []
    return counts.select(key, F.lit(f"{key} unique").alias("rule"), *value,
                         F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).drop("col")


def _violations(df: DataFrame, id_col: str, rules: list[tuple[str, Column, Column | None]],
                with_value: bool) -> DataFrame:
    fields = []
    for rule, broken, value in rules:
        parts = [F.lit(rule).alias("rule")]
        if with_value:
            parts.append((value if value is not None else F.lit(None)).cast("string").alias("value"))
        fields.append(F.when(broken, F.struct(*parts)))
    hits = F.explode(F.array_compact(F.array(*fields))).alias("_v")
    cols = ["rule", "value"] if with_value else ["rule"]
    broken = df.select(id_col, hits).select(id_col, *[F.col(f"_v.{c}").alias(c) for c in cols])
    return broken.unionByName(_repeated_keys(df, id_col, with_value))


def event_constraint_violations(ev: DataFrame) -> DataFrame:
    """Every broken schema rule of hiring_events: required columns, allowed status, unique key."""
    status = F.col("verification_status")
    rules = [
        ("event_id not null", F.col("event_id").isNull(), None),
        ("candidate_id not null", F.col("candidate_id").isNull(), None),
        ("job_id not null", F.col("job_id").isNull(), None),
        ("verification_status allowed", status.isNotNull() & ~status.isin(*STATUSES), status),
    ]
    return _violations(ev, "event_id", rules, with_value=True)


def candidate_constraint_violations(cand: DataFrame) -> DataFrame:
    """Every broken schema rule of candidates: primary key and required text columns."""
    rules = [("candidate_id not null", F.col("candidate_id").isNull(), None)]
    rules += [(f"{c} not null", F.col(c).isNull(), None)
              for c in ("name", "email", "job_id", "job_title", "department")]
    return _violations(cand, "candidate_id", rules, with_value=False)


def log_constraint_violations(log: DataFrame) -> DataFrame:
    """Every broken schema rule of verification_log: key, required columns, allowed results."""
    result = F.col("result")
    rules = [
        ("log_id not null", F.col("log_id").isNull(), None),
        ("candidate_id not null", F.col("candidate_id").isNull(), None),
        ("job_id not null", F.col("job_id").isNull(), None),
        ("result allowed", result.isNotNull() & ~result.isin(*RESULTS), result),
    ]
    return _violations(log, "log_id", rules, with_value=True)


def repeated_applications(ev: DataFrame) -> DataFrame:
    """Groups of applications equal in every column but event_id and load time, with two or more rows."""
    groups = ev.groupBy(*CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"))
    return groups.where(F.col("copies") >= 2).select(
        "first_event_id", "last_event_id", "candidate_id", "job_id", "application_time", "copies")


def deduplicated_applications(ev: DataFrame) -> DataFrame:
    """hiring_events with every repeated load reduced to its first (smallest event_id) row.

    One aggregation over the content columns keeps the smallest
    (event_id, created_at) pair per group, so no join back is needed and a
    group of any size combines partially before the shuffle. Idempotent.
    """
    kept = ev.groupBy(*CONTENT_COLUMNS).agg(
        F.min(F.struct("event_id", "created_at")).alias("_first"))
    return kept.select(F.col("_first.event_id").alias("event_id"), *CONTENT_COLUMNS[:],
                       F.col("_first.created_at").alias("created_at")).select(*ev.columns)


def duplicate_candidate_emails(cand: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) held by two or more candidate rows, with their ids.

    Counting happens before any list is built, and ids are gathered only for
    keys that are shared.
    """
    key = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    keyed = cand.select(key.alias("email_key"), "candidate_id").where(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    shared = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("n_candidates")) \
        .where(F.col("n_candidates") >= 2)
    ids = keyed.join(shared.select("email_key"), "email_key", "left_semi") \
        .groupBy("email_key").agg(F.array_sort(F.collect_list("candidate_id")).alias("candidate_ids"))
    return shared.join(ids, "email_key").select("email_key", "n_candidates", "candidate_ids")


def orphan_events(ev: DataFrame, cand: DataFrame) -> DataFrame:
    """Applications whose non-NULL candidate_id matches no candidates row exactly."""
    return (ev.where(F.col("candidate_id").isNotNull())
            .join(cand.select("candidate_id"), "candidate_id", "left_anti")
            .select("event_id", "candidate_id", "job_id", "application_time", "verification_status"))


def quality_report(ev: DataFrame, as_of: Column | str | dt.datetime) -> DataFrame:
    """All checks of hiring_events as one (check, value, status) table.

    NULL counts, stage-order violations, freshness and the seal check come
    from one aggregation over one scan; duplicate ids and status counts are
    two small grouped aggregates appended to it.
    """
    can_check = F.col("offer_signed_time").isNotNull() & F.col("offer_hash").isNotNull()
    digest = payload_hash(canonical_payload(F.when(can_check, F.col("offer_payload"))))
    row = ev.agg(
        *[count_if(F.col(c).isNull()).alias(f"null:{c}") for c in NULL_PROFILE_COLUMNS],
        count_if(_stage_inversion()).alias("stage_order_violations"),
        F.max("application_time").alias("_latest"),
        count_if(can_check).alias("offers_checked"),
        count_if(can_check & (digest == F.col("offer_hash"))).alias("offers_passed"))
    hours = _hours_since(F.col("_latest"), as_of_column(as_of))

    def entry(check: str, value: Column, status: Column) -> Column:
        return F.struct(F.lit(check).alias("check"), value.cast("double").alias("value"),
                        status.alias("status"))

    failed = F.col("offers_checked") - F.col("offers_passed")
    entries = [entry(f"null:{c}", F.col(f"`null:{c}`"), _ok_or_warning(F.col(f"`null:{c}`")))
               for c in NULL_PROFILE_COLUMNS]
    entries += [
        entry("stage_order_violations", F.col("stage_order_violations"),
              _ok_or_warning(F.col("stage_order_violations"))),
        entry("hours_since_latest", hours,
              F.when(hours < FRESHNESS_THRESHOLD_HRS, "FRESH").otherwise("STALE")),
        entry("offers_checked", F.col("offers_checked"), F.lit("INFO")),
        entry("offers_passed", F.col("offers_passed"), F.lit("INFO")),
        entry("offers_failed", failed, _ok_or_warning(failed)),
    ]
    row_checks = row.select(F.inline(F.array(*entries)))
    dup_ids = duplicate_keys(ev.select("candidate_id")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("duplicate_candidate_ids").alias("check"), F.col("n").cast("double").alias("value"),
        _ok_or_warning(F.col("n")).alias("status"))
    statuses = ev.groupBy("verification_status").agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit("status:"), F.coalesce(F.col("verification_status"), F.lit("NULL")))
        .alias("check"), F.col("n").cast("double").alias("value"), F.lit("INFO").alias("status"))
    return row_checks.unionByName(dup_ids).unionByName(statuses)
