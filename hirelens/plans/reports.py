"""Reporting queries over a data root: KPIs, funnels, trends and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import (audit_log, decisions, distributions, durations, intake, integrity,
                                kpis, quality)
from hirelens.plans.context import Tables, extract_clock


def application_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headline application, signed, verified, tampered and unsigned counts with shares."""
    return kpis.application_counts(Tables(spark, root).hiring_events)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The one-row hiring KPI summary."""
    t = Tables(spark, root)
    return kpis.kpi_summary(t.hiring_events, t.candidates)


def hiring_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Six-stage hiring funnel."""
    return kpis.hiring_funnel(Tables(spark, root).hiring_events)


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Funnel stages as percentages of all applications."""
    return kpis.funnel_conversion(Tables(spark, root).hiring_events)


def weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly applications, signatures and mean time to hire."""
    return kpis.weekly_trend(Tables(spark, root).hiring_events)


def department_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per-department totals, signatures and mean time to hire."""
    t = Tables(spark, root)
    return kpis.department_breakdown(t.hiring_events, t.candidates)


def department_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The funnel per candidate department."""
    t = Tables(spark, root)
    return kpis.department_funnel(t.hiring_events, t.candidates)


def weekly_funnel_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """The funnel per application week."""
    return kpis.weekly_funnel_cohorts(Tables(spark, root).hiring_events)


def department_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly trend per candidate department."""
    t = Tables(spark, root)
    return kpis.department_weekly_trend(t.hiring_events, t.candidates)


def monthly_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per calendar month of application."""
    return kpis.monthly_kpi_trend(Tables(spark, root).hiring_events)


def job_time_to_hire(spark: SparkSession, root: str) -> DataFrame:
    """Time-to-hire statistics per job requisition."""
    return kpis.job_time_to_hire(Tables(spark, root).hiring_events)


def tamper_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Tamper flags per candidate department."""
    t = Tables(spark, root)
    return kpis.tamper_breakdown(t.hiring_events, t.candidates)


def candidate_application_history(spark: SparkSession, root: str) -> DataFrame:
    """Application history per candidate id."""
    return kpis.candidate_application_history(Tables(spark, root).hiring_events)


def approx_weekly_distinct_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Weekly applications with an approximate distinct-candidate count."""
    return kpis.approx_weekly_distinct_candidates(Tables(spark, root).hiring_events)


def snapshot_trend(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-to-snapshot change of the stored KPI history."""
    return kpis.snapshot_trend(Tables(spark, root).metric_snapshots)


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Stage durations of every application."""
    return durations.stage_durations(Tables(spark, root).hiring_events)


def time_to_hire_detail(spark: SparkSession, root: str) -> DataFrame:
    """The joined per-application time-to-hire detail in application order."""
    t = Tables(spark, root)
    return durations.time_to_hire_detail(t.hiring_events, t.candidates)


def signed_hires(spark: SparkSession, root: str) -> DataFrame:
    """Signed hires of known candidates with time to hire."""
    t = Tables(spark, root)
    return durations.signed_hires(t.hiring_events, t.candidates)


def hires_by_duration(spark: SparkSession, root: str) -> DataFrame:
    """Joined applications ranked fastest first."""
    t = Tables(spark, root)
    return durations.hires_by_duration(t.hiring_events, t.candidates)


def verifiable_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers that a seal check can cover."""
    return integrity.verifiable_offers(Tables(spark, root).hiring_events)


def offer_verification_results(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed seal of every checkable offer against its stored hash (no log write)."""
    return integrity.verify_offer_hashes(Tables(spark, root).hiring_events)


def verification_tally(spark: SparkSession, root: str) -> DataFrame:
    """Checked, passed and failed offers."""
    return integrity.verification_tally(Tables(spark, root).hiring_events)


def failed_verifications(spark: SparkSession, root: str) -> DataFrame:
    """Failing offers with shortened hashes."""
    return integrity.failed_verifications(Tables(spark, root).hiring_events)


def seal_offers(spark: SparkSession, root: str) -> DataFrame:
    """Canonical payload and seal of every offer."""
    return integrity.seal_offers(Tables(spark, root).hiring_events)


def signed_offer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Directory of sealed signed offers by candidate name."""
    t = Tables(spark, root)
    return integrity.signed_offer_directory(t.hiring_events, t.candidates)


def inspect_offers(spark: SparkSession, root: str, candidate_ids: list[str] | None = None) -> DataFrame:
    """Field-by-field view of offers of the chosen candidates (all when none are chosen)."""
    return integrity.inspect_offers(Tables(spark, root).hiring_events, candidate_ids)


def reconcile_status(spark: SparkSession, root: str) -> DataFrame:
    """Status and flag of every application after reconciling with recomputed seals."""
    return integrity.reconcile_status(Tables(spark, root).hiring_events)


def status_reconciliation_diff(spark: SparkSession, root: str) -> DataFrame:
    """Applications whose stored label disagrees with the recomputed seal."""
    return integrity.status_reconciliation_diff(Tables(spark, root).hiring_events)


def payload_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that break the expected shape or disagree with their row."""
    return integrity.payload_anomalies(Tables(spark, root).hiring_events)


def offer_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Offered salary statistics per department."""
    t = Tables(spark, root)
    return integrity.offer_salary_stats(t.hiring_events, t.candidates)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the checked hiring_events columns."""
    return quality.null_profile(Tables(spark, root).hiring_events)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Candidate ids on more than one application."""
    return quality.duplicate_keys(Tables(spark, root).hiring_events)


def stage_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Applications with a stage earlier than the one before it."""
    return quality.stage_order_violations(Tables(spark, root).hiring_events)


def data_freshness(spark: SparkSession, root: str, as_of=None,
                   threshold_hrs: float = quality.FRESHNESS_THRESHOLD_HRS) -> DataFrame:
    """Age of the newest application at ``as_of`` (default: the extract clock)."""
    return quality.data_freshness(Tables(spark, root).hiring_events,
                                  extract_clock(spark, root, as_of), threshold_hrs)


def status_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each stored status label."""
    return quality.status_share(Tables(spark, root).hiring_events)


def event_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Broken schema rules of hiring_events."""
    return quality.event_constraint_violations(Tables(spark, root).hiring_events)


def candidate_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Broken schema rules of candidates."""
    return quality.candidate_constraint_violations(Tables(spark, root).candidates)


def log_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Broken schema rules of verification_log."""
    return quality.log_constraint_violations(Tables(spark, root).verification_log)


def repeated_applications(spark: SparkSession, root: str) -> DataFrame:
    """Applications loaded more than once."""
    return quality.repeated_applications(Tables(spark, root).hiring_events)


def deduplicated_applications(spark: SparkSession, root: str) -> DataFrame:
    """hiring_events with repeated loads reduced to their first load."""
    return quality.deduplicated_applications(Tables(spark, root).hiring_events)


def duplicate_candidate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Candidate rows sharing one normalised email."""
    return quality.duplicate_candidate_emails(Tables(spark, root).candidates)


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Applications whose candidate has no candidates row."""
    t = Tables(spark, root)
    return quality.orphan_events(t.hiring_events, t.candidates)


def quality_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All data-quality checks as one table (no log write)."""
    return quality.quality_report(Tables(spark, root).hiring_events,
                                  extract_clock(spark, root, as_of))


def recent_verifications(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest verification log rows."""
    return audit_log.recent_verifications(Tables(spark, root).verification_log, n)


def latest_verification_per_offer(spark: SparkSession, root: str) -> DataFrame:
    """Latest logged outcome per offer."""
    return audit_log.latest_verification_per_offer(Tables(spark, root).verification_log)


def verification_result_changes(spark: SparkSession, root: str) -> DataFrame:
    """Log rows where an offer's result changed from its previous check."""
    return audit_log.verification_result_changes(Tables(spark, root).verification_log)


def log_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Applications whose status contradicts their latest logged verification."""
    t = Tables(spark, root)
    return audit_log.log_status_mismatch(t.hiring_events, t.verification_log)


def verification_log_daily(spark: SparkSession, root: str) -> DataFrame:
    """Verification activity per day."""
    return audit_log.verification_log_daily(Tables(spark, root).verification_log)


def time_to_hire_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of time to hire."""
    t = Tables(spark, root)
    return distributions.time_to_hire_histogram(t.hiring_events, t.candidates, bins)


def stage_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per stage."""
    t = Tables(spark, root)
    return distributions.stage_duration_stats(t.hiring_events, t.candidates)


def stage_duration_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Stage-duration count, mean and median per department."""
    t = Tables(spark, root)
    return distributions.stage_duration_by_department(t.hiring_events, t.candidates)


def time_to_hire_quantiles_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Exact time-to-hire quantiles per department."""
    t = Tables(spark, root)
    return distributions.time_to_hire_quantiles_by_department(t.hiring_events, t.candidates)


def approx_time_to_hire_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate time-to-hire quantiles per department."""
    t = Tables(spark, root)
    return distributions.approx_time_to_hire_quantiles(t.hiring_events, t.candidates)


def kpi_alerts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Alert rules evaluated against the current KPIs and freshness."""
    t = Tables(spark, root)
    kpi = kpis.kpi_summary(t.hiring_events, t.candidates)
    fresh = quality.data_freshness(t.hiring_events, extract_clock(spark, root, as_of))
    return decisions.kpi_alerts(kpi, fresh, t.alert_rules)


def metric_report(spark: SparkSession, root: str) -> DataFrame:
    """The metric dictionary with current values."""
    t = Tables(spark, root)
    return decisions.metric_report(t.metric_dictionary, kpis.kpi_summary(t.hiring_events, t.candidates))


def parse_application_intake(spark: SparkSession, root: str) -> DataFrame:
    """The application intake with strictly parsed times."""
    return intake.parse_application_intake(Tables(spark, root).application_intake)


def application_intake_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Intake rows a load must refuse, with the reason."""
    t = Tables(spark, root)
    return intake.application_intake_rejects(t.application_intake, t.hiring_events)


def incremental_application_load(spark: SparkSession, root: str, last_seq: int = 0,
                                 as_of=None) -> DataFrame:
    """Rows a load would append for intake after ``last_seq`` (no write)."""
    t = Tables(spark, root)
    return intake.incremental_application_load(t.hiring_events, t.application_intake, last_seq,
                                               extract_clock(spark, root, as_of))


def full_refresh_applications(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """hiring_events rebuilt from the application intake (no write)."""
    return intake.rebuild_applications(Tables(spark, root).application_intake,
                                       extract_clock(spark, root, as_of))


def candidate_merge(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Candidates after insert-or-ignore of the candidate intake (no write)."""
    t = Tables(spark, root)
    return intake.candidate_merge(t.candidates, t.candidate_intake, extract_clock(spark, root, as_of))


def offer_events(spark: SparkSession, root: str) -> DataFrame:
    """The flat 15-column offer-events view that the CSV export writes."""
    t = Tables(spark, root)
    return durations.offer_events(t.hiring_events, t.candidates)


def reconciled_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The KPI summary with labels taken from recomputed seals instead of the stored ones."""
    t = Tables(spark, root)
    return kpis.kpi_summary(integrity.reconcile_status(t.hiring_events, keep_all_columns=True), t.candidates)


def verification_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of sealed signed offers with a logged check, per week of signature."""
    t = Tables(spark, root)
    return audit_log.verification_coverage(t.hiring_events, t.verification_log)


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """The KPIs as they stood at each stored snapshot's time."""
    t = Tables(spark, root)
    return kpis.kpi_history(t.hiring_events, t.candidates, t.metric_snapshots)


def time_to_sign_curve(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Share of applications signed within each number of days, open ones included, per department."""
    t = Tables(spark, root)
    return distributions.time_to_sign_curve(t.hiring_events, t.candidates, extract_clock(spark, root, as_of))


def stage_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Applications beyond the stage limits, per department and application week."""
    t = Tables(spark, root)
    return distributions.stage_sla_breaches(t.hiring_events, t.candidates, t.stage_sla)
