"""Jobs that write: loads, seal checks, KPI runs, quality runs and exports.

Each run works on a set of tables (see ``hirelens.sources.table_sets``) and publishes all its changes at
once. ``store`` is the folder of the set; it starts with the tables under ``root``, and later
runs go on from what earlier ones published. ``run`` names the run: after a stop, the same name does
the run again without repeating or losing rows, and a run already published only returns its result.
Without ``store``, a job works on a set of its own in the session's work folder.

Results that are used more than once are checkpointed first, so all uses see the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import audit_log, decisions, durations, integrity, intake, kpis, quality
from hirelens.plans import reports
from hirelens.plans.context import Tables, extract_clock
from hirelens.session import work_dir
from hirelens.sources import csv, writers
from hirelens.sources.table_sets import Draft, TableSet


def _materialize(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _run(spark: SparkSession, root: str, store: str | None, run: str | None,
         steps: Callable[[Draft], DataFrame | str]) -> DataFrame:
    tables = TableSet(spark, store or _new_folder(spark, "tables"), root)
    run = run or uuid.uuid4().hex
    done = tables.result(run)
    if done is None:
        draft = tables.begin(run)
        done = draft.publish(steps(draft))
    return done


def _load_applications(draft: Draft, clock) -> DataFrame:
    """Append the intake rows after ``draft.progress``, quarantine those that break a rule, and return the ones added."""
    events = draft.table("hiring_events")
    batch = draft.table("application_intake").where(F.col("intake_seq") > draft.progress)
    classified = _materialize(intake.classify_intake(batch, events))
    last = classified.agg(F.max("intake_seq")).first()[0]
    if last is None:
        return events.limit(0)
    added = draft.append("hiring_events", intake.accepted_applications(
        classified, intake.id_base(classified, events), draft.progress, clock))
    draft.append("rejected_applications", classified.where("reason IS NOT NULL"))
    draft.progress = last
    return added


def _reload(draft: Draft, clock) -> None:
    """Replace candidates and applications by what the intakes hold, and empty the histories."""
    classified = _materialize(intake.classify_intake(draft.table("application_intake"), None))
    draft.replace("candidates", intake.candidates_from_intake(draft.table("candidate_intake"), clock))
    draft.replace("hiring_events", intake.accepted_applications(classified, intake.id_base(classified, None), 0, clock))
    draft.replace("rejected_applications", classified.where("reason IS NOT NULL"))
    for history in ("verification_log", "metric_snapshots"):
        draft.replace(history, draft.table(history).limit(0))
    draft.progress = classified.agg(F.max("intake_seq")).first()[0] or 0
    csv.write_csv(durations.offer_events(draft.table("hiring_events"), draft.table("candidates")),
                  draft.new_folder("offer_events_csv"))


def _check_offers(draft: Draft, clock) -> DataFrame:
    """Log a check of every signed, sealed offer and return the results."""
    results = _materialize(integrity.verify_offer_hashes(draft.table("hiring_events")))
    draft.append("verification_log", writers.verification_log_rows(results, draft.table("verification_log"), clock))
    return results


def _record_kpis(draft: Draft, clock) -> DataFrame:
    """Extend the KPI history and return the KPI row."""
    summary = _materialize(kpis.kpi_summary(draft.table("hiring_events"), draft.table("candidates")))
    draft.append("metric_snapshots", writers.snapshot_row(summary, draft.table("metric_snapshots"), clock))
    return summary


def daily_hiring_cycle(spark: SparkSession, root: str, store: str | None = None, run: str | None = None,
                       as_of=None) -> DataFrame:
    """Load both intakes, check all offers, extend the KPI history and return each KPI's change since the last snapshot."""
    def steps(draft: Draft) -> DataFrame:
        clock = extract_clock(spark, draft.root, as_of)
        draft.append("candidates", intake.new_candidates(
            draft.table("candidates"), draft.table("candidate_intake"), clock))
        _load_applications(draft, clock)
        _check_offers(draft, clock)
        earlier = draft.table("metric_snapshots")
        return decisions.kpi_changes(_record_kpis(draft, clock), earlier)
    return _run(spark, root, store, run, steps)


def reload_and_report(spark: SparkSession, root: str, store: str | None = None, run: str | None = None,
                      as_of=None) -> DataFrame:
    """Rebuild all tables from the two intakes, check the rebuilt offers and return the KPI row of the rebuilt tables."""
    def steps(draft: Draft) -> DataFrame:
        clock = extract_clock(spark, draft.root, as_of)
        _reload(draft, clock)
        _check_offers(draft, clock)
        summary = _record_kpis(draft, clock)
        csv.write_csv(summary, draft.new_folder("kpi_summary_csv"), single_file=True)
        return summary
    return _run(spark, root, store, run, steps)


def tamper_audit_run(spark: SparkSession, root: str, store: str | None = None, run: str | None = None,
                     as_of=None) -> DataFrame:
    """Check all offers, log the results and return the failing ones with what earlier checks found."""
    def steps(draft: Draft) -> DataFrame:
        earlier = draft.table("verification_log")
        return audit_log.tamper_audit(_check_offers(draft, extract_clock(spark, draft.root, as_of)), earlier)
    return _run(spark, root, store, run, steps)


def offer_verification_run(spark: SparkSession, root: str, store: str | None = None, run: str | None = None,
                           as_of=None) -> DataFrame:
    """Check every signed, sealed offer, log the results and return them. Stored status labels stay as they are."""
    return _run(spark, root, store, run, lambda draft: _check_offers(draft, extract_clock(spark, draft.root, as_of)))


def quality_run(spark: SparkSession, root: str, store: str | None = None, run: str | None = None, as_of=None) -> DataFrame:
    """Run every data-quality check, log each seal check and return the check table.

    A failing check is reported in the table and never stops the run.
    """
    def steps(draft: Draft) -> DataFrame:
        clock = extract_clock(spark, draft.root, as_of)
        _check_offers(draft, clock)
        return quality.quality_report(draft.table("hiring_events"), clock)
    return _run(spark, root, store, run, steps)


def kpi_run(spark: SparkSession, root: str, store: str | None = None, run: str | None = None, as_of=None) -> DataFrame:
    """Add the KPI row to the snapshot history, export the detail and the metric dictionary, and return the row."""
    def steps(draft: Draft) -> DataFrame:
        summary = _record_kpis(draft, extract_clock(spark, draft.root, as_of))
        export_time_to_hire_detail(spark, draft.root, draft.new_folder("time_to_hire_detail_csv"))
        csv.write_csv(draft.table("metric_dictionary"), draft.new_folder("metric_dictionary_csv"), single_file=True)
        return summary
    return _run(spark, root, store, run, steps)


def incremental_application_load(spark: SparkSession, root: str, store: str | None = None, run: str | None = None,
                                 as_of=None) -> DataFrame:
    """Append the intake rows that no earlier load has read, and return the applications added."""
    return _run(spark, root, store, run, lambda draft: _load_applications(draft, extract_clock(spark, draft.root, as_of)))


def full_refresh_load(spark: SparkSession, root: str, store: str | None = None, run: str | None = None,
                      as_of=None) -> DataFrame:
    """Rebuild all tables from the two intakes, export the offer events and return the new applications."""
    def steps(draft: Draft) -> str:
        _reload(draft, extract_clock(spark, draft.root, as_of))
        return "hiring_events"
    return _run(spark, root, store, run, steps)


def candidate_merge(spark: SparkSession, root: str, store: str | None = None, run: str | None = None,
                    as_of=None) -> DataFrame:
    """Add new candidates of the intake to the stored ones and return the merged table."""
    def steps(draft: Draft) -> str:
        draft.append("candidates", intake.new_candidates(
            draft.table("candidates"), draft.table("candidate_intake"), extract_clock(spark, draft.root, as_of)))
        return "candidates"
    return _run(spark, root, store, run, steps)


def reconcile_status(spark: SparkSession, root: str, store: str | None = None, run: str | None = None) -> DataFrame:
    """Replace stored statuses and tamper flags by what recomputed seals say; return them per application."""
    def steps(draft: Draft) -> DataFrame:
        before = draft.root
        draft.replace("hiring_events", integrity.reconcile_status(draft.table("hiring_events"), keep_all_columns=True))
        columns = reports.reconcile_status(spark, before).columns
        return draft.table("hiring_events").select(*columns)
    return _run(spark, root, store, run, steps)


def export_kpi_summary(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the one-row KPI summary as a headered single-file CSV report and return it."""
    t = Tables(spark, root)
    summary = _materialize(kpis.kpi_summary(t.hiring_events, t.candidates))
    csv.write_csv(summary, path or _new_folder(spark, "kpi-summary"), single_file=True)
    return summary


def export_offer_events(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the 15-column offer-events view as CSV and return the view."""
    t = Tables(spark, root)
    view = durations.offer_events(t.hiring_events, t.candidates)
    csv.write_csv(view, path or _new_folder(spark, "offer-events"))
    return view


def export_time_to_hire_detail(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the time-to-hire detail as CSV in application order (NULL times first, then event_id).

    The rows are range-partitioned by that order, so reading the part files in
    name order yields the rows in report order.
    """
    t = Tables(spark, root)
    detail = durations.time_to_hire_detail(t.hiring_events, t.candidates)
    csv.write_csv(detail, path)
    return detail


def export_metric_report(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the metric dictionary with current values as a single-file CSV and return it."""
    t = Tables(spark, root)
    report = _materialize(decisions.metric_report(
        t.metric_dictionary, kpis.kpi_summary(t.hiring_events, t.candidates)))
    csv.write_csv(report, path, single_file=True)
    return report
