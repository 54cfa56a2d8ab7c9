"""Streams restarted between two arrivals end with the same result as the batch queries."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hirelens.operators import integrity, intake, kpis
from hirelens.schemas import APPLICATION_INTAKE, CANDIDATE_INTAKE, HIRING_EVENTS
from hirelens.streaming import jobs
from tests.conftest import data_root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def split_table(root, table, key, folder):
    """Write a table as two Parquet files: rows up to the median key, and the rest."""
    os.makedirs(folder)
    src = f"{root}/{table}.parquet"
    con = duckdb.connect()
    mid = con.execute(f"SELECT median({key}) FROM '{src}'").fetchone()[0]
    con.execute(f"COPY (SELECT * FROM '{src}' WHERE {key} <= {mid}) TO '{folder}/part1.tmp' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * FROM '{src}' WHERE {key} > {mid}) TO '{folder}/part2.tmp' (FORMAT parquet)")
    return [f"{folder}/part1", f"{folder}/part2"]


def arrive(part):
    os.rename(part + ".tmp", part + ".parquet")


@pytest.mark.parametrize("kind", ["counts", "weekly", "alerts", "verification"])
def test_restart_gives_batch_result(spark, scratch_dir, kind):
    root = data_root("odd")
    parts = split_table(root, "hiring_events", "event_id", os.path.join(scratch_dir, "in"))
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    start = {"counts": jobs.start_application_counts, "weekly": jobs.start_weekly_trend,
             "alerts": jobs.start_tamper_alerts, "verification": jobs.start_offer_verification}[kind]
    for part in parts:
        arrive(part)
        stream = jobs.read_stream(spark, os.path.join(scratch_dir, "in"), HIRING_EVENTS, glob="*.parquet")
        start(stream, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    ev = spark.read.parquet(f"{root}/hiring_events.parquet")
    if kind == "counts":
        assert rows(got) == rows(kpis.application_counts(ev))
    elif kind == "weekly":
        assert rows(got) == rows(kpis.weekly_trend(ev))
    elif kind == "verification":
        assert got.where("log_id IS NULL OR verified_at IS NULL").count() == 0
        got = got.select(*integrity.verify_offer_hashes(ev).columns)
        assert rows(got) == rows(integrity.verify_offer_hashes(ev))
    else:
        failing = integrity.verify_offer_hashes(ev).where("result = 'FAIL'")
        expected = failing.groupBy("candidate_id", "job_id", "expected_hash").agg(
            {"event_id": "min", "*": "count"}).collect()
        alerts = got.where("alert")
        assert alerts.count() == alerts.select("candidate_id", "job_id", "offer_hash").distinct().count() == len(expected)
        assert rows(jobs.offers_alerted(got)) == rows(failing.groupBy("candidate_id", "job_id", "expected_hash").agg(
            F.min("event_id"), F.count("*")))


def test_ingest_restart_loads_each_row_once(spark, scratch_dir):
    root = data_root("odd")
    parts = split_table(root, "application_intake", "intake_seq", os.path.join(scratch_dir, "in"))
    sink, quarantine = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "quarantine")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for part in parts:
        arrive(part)
        stream = jobs.read_stream(spark, os.path.join(scratch_dir, "in"), APPLICATION_INTAKE,
                                  glob="*.parquet")
        jobs.start_application_ingest(stream, f"{root}/hiring_events.parquet", sink, quarantine,
                                      ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    batch = intake.incremental_application_load(
        spark.read.parquet(f"{root}/hiring_events.parquet"),
        spark.read.parquet(f"{root}/application_intake.parquet"), 0, "2026-07-03 00:00:00")
    content = [c for c in HIRING_EVENTS.fieldNames() if c not in ("event_id", "created_at")]
    assert rows(got.select(content)) == rows(batch.select(content))
    assert got.select("event_id").distinct().count() == got.count()
    supplied = spark.read.parquet(f"{root}/application_intake.parquet").select("event_id")
    assert got.join(supplied, "event_id", "left_anti").agg(F.min("event_id")).first()[0] > jobs.FREE_IDS


def test_candidate_merge_restart_adds_each_id_once(spark, scratch_dir):
    root = data_root("odd")
    parts = split_table(root, "candidate_intake", "intake_seq", os.path.join(scratch_dir, "in"))
    sink, ckpt = os.path.join(scratch_dir, "added"), os.path.join(scratch_dir, "ckpt")
    for part in parts:
        arrive(part)
        stream = jobs.read_stream(spark, os.path.join(scratch_dir, "in"), CANDIDATE_INTAKE,
                                  glob="*.parquet")
        jobs.start_candidate_merge(stream, f"{root}/candidates.parquet", sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).drop("stream_batch", "created_at")
    cand = spark.read.parquet(f"{root}/candidates.parquet")
    merged = intake.candidate_merge(cand, spark.read.parquet(f"{root}/candidate_intake.parquet"),
                                    "2026-07-03 00:00:00")
    expected = merged.join(cand.select("candidate_id"), "candidate_id", "left_anti").drop("created_at")
    assert rows(got) == rows(expected)
