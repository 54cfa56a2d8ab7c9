"""Jobs that write: CSV round trips, history appends, loads that resume safely."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hirelens.plans import jobs, reports
from hirelens.sources import csv
from hirelens.sources.table_sets import Draft, TableSet
from hirelens.sources.tables import read_table
from tests.conftest import data_root

AS_OF = dt.datetime(2026, 7, 3)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_kpi_summary_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "kpi.csv")
    summary = jobs.export_kpi_summary(spark, data_root("sf0.01"), path)
    back = csv.read_csv(spark, path, summary.schema)
    assert rows(back) == rows(summary)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_offer_events_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "offer_events.csv")
    view = jobs.export_offer_events(spark, data_root("odd"), path)
    assert rows(csv.read_csv(spark, path, view.schema)) == rows(view)


def counts(spark, root):
    return {t: read_table(spark, root, t).count() for t in (
        "hiring_events", "candidates", "verification_log", "metric_snapshots", "rejected_applications")}


def test_stopped_cycle_neither_repeats_nor_loses_rows(spark, scratch_dir, monkeypatch):
    root, store = data_root("odd"), f"{scratch_dir}/store"
    before = counts(spark, root)
    write, writes = Draft._write, []

    def stop_at_fourth_write(draft, name, df):
        writes.append(name)
        if len(writes) == 4:
            raise RuntimeError("stopped")
        return write(draft, name, df)

    monkeypatch.setattr(Draft, "_write", stop_at_fourth_write)
    with pytest.raises(RuntimeError):
        jobs.daily_hiring_cycle(spark, root, store, run="monday")
    old = TableSet(spark, store).latest()
    assert writes[:3] == ["candidates", "hiring_events", "rejected_applications"] and counts(spark, old) == before

    first = rows(jobs.daily_hiring_cycle(spark, root, store, run="monday"))
    new = TableSet(spark, store).latest()
    accepted = reports.incremental_application_load(spark, root, 0).count()
    after = counts(spark, new)
    assert after == {
        "hiring_events": before["hiring_events"] + accepted, "candidates": reports.candidate_merge(spark, root).count(),
        "verification_log": before["verification_log"] + reports.verification_tally(spark, new).first().checked,
        "metric_snapshots": before["metric_snapshots"] + 1,
        "rejected_applications": reports.application_intake_rejects(spark, root).count()}
    assert rows(jobs.daily_hiring_cycle(spark, root, store, run="monday")) == first
    assert TableSet(spark, store).latest() == new and counts(spark, old) == before

    # The next run finds no new intake rows, and its previous values are the first run's.
    second = {r.metric_key: r for r in jobs.daily_hiring_cycle(spark, root, store, run="tuesday").collect()}
    last = counts(spark, TableSet(spark, store).latest())
    assert last["hiring_events"] == after["hiring_events"] and last["metric_snapshots"] == after["metric_snapshots"] + 1
    assert {k: (r.previous_value, r.change) for k, r in second.items()} == {
        key: (value, value and 0.0) for key, _, value, _ in first}
    log = read_table(spark, TableSet(spark, store).latest(), "verification_log")
    new_ids = log.where(F.col("verified_at") == F.lit(AS_OF)).select("log_id")
    assert new_ids.distinct().count() == new_ids.count() > 0


def test_reload_shows_old_or_new_tables(spark, scratch_dir):
    root, store = data_root("odd"), f"{scratch_dir}/store"
    old = TableSet(spark, store, root).latest()
    before = counts(spark, old)
    first = jobs.reload_and_report(spark, root, store, run="a")
    new = TableSet(spark, store).latest()
    assert counts(spark, old) == before
    assert rows(reports.kpi_summary(spark, new)) == rows(first)
    stored = counts(spark, new)
    assert stored["metric_snapshots"] == 1
    assert stored["verification_log"] == reports.verification_tally(spark, new).first().checked
    assert rows(jobs.reload_and_report(spark, root, store, run="b")) == rows(first)
    assert counts(spark, TableSet(spark, store).latest()) == stored


def test_a_run_that_others_overtook_is_refused(spark, scratch_dir):
    tables = TableSet(spark, f"{scratch_dir}/store", data_root("odd"))
    early, late = tables.begin("early"), tables.begin("late")
    early.publish("alert_rules")
    with pytest.raises(RuntimeError):
        late.publish("alert_rules")
    # A writer that stopped before its manifest was complete leaves an empty folder, which is passed over.
    os.makedirs(f"{scratch_dir}/store/versions/version=2/_temporary")
    tables.begin("next").publish("alert_rules")
    assert tables.latest().endswith("version=3") and tables.result("next").count() == 6


def test_reconciled_statuses_are_stored(spark, scratch_dir):
    root, store = data_root("odd"), f"{scratch_dir}/store"
    got = jobs.reconcile_status(spark, root, store)
    assert rows(got) == rows(reports.reconcile_status(spark, root))
    assert reports.status_reconciliation_diff(spark, TableSet(spark, store).latest()).count() == 0


def test_detail_csv_keeps_application_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "detail.csv")
    detail = jobs.export_time_to_hire_detail(spark, data_root("odd"), path)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    ids = []
    for part in parts:
        ids += [r.event_id for r in csv.read_csv(spark, os.path.join(path, part), detail.schema).collect()]
    assert ids == [r.event_id for r in detail.collect()]


def test_metric_report_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "metrics.csv")
    report = jobs.export_metric_report(spark, data_root("sf0.01"), path)
    assert rows(csv.read_csv(spark, path, report.schema)) == rows(report)
    assert report.count() == 7
