"""Strict parsing of intake times, rejection reasons and the candidate merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirelens.functions.timecalc import parse_iso_time, week_label
from hirelens.operators import intake
from hirelens.plans import reports
from tests.conftest import data_root

CASES = [
    ("2025-02-28T01:02:03", dt.datetime(2025, 2, 28, 1, 2, 3)),
    ("2025-02-28 01:02:03.5", dt.datetime(2025, 2, 28, 1, 2, 3, 500000)),
    ("2024-02-29T23:59:59.123456", dt.datetime(2024, 2, 29, 23, 59, 59, 123456)),
    ("2025-02-29T01:02:03", None), ("2025-02-28T24:00:00", None), ("2025-02-28T01:02:60", None),
    ("2025-02-28T01:02:03Z", None), ("2025-02-28T01:02:03+01:00", None), (" 2025-02-28T01:02:03", None),
    ("2025-2-28 1:02:03", None), ("2025-02-28", None), ("", None), ("soon", None),
    ("2025-02-28T01:02:03.1234567", None), ("2025-02-28  01:02:03", None),
]


def test_parse_iso_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.p for r in df.select(parse_iso_time("t").alias("p")).collect()]
    assert got == [e for _, e in CASES]


def test_week_label_matches_strftime(spark):
    days = [dt.datetime(2023, 12, 25) + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d timestamp_ntz")
    got = [r.w for r in df.select(week_label("d").alias("w")).collect()]
    assert got == [d.strftime("%Y-W%W") for d in days]


def test_bad_times_counted(spark):
    parsed = reports.parse_application_intake(spark, data_root("sf0.01"))
    raw = spark.read.parquet(f"{data_root('sf0.01')}/application_intake.parquet")
    assert parsed.count() == raw.count()
    assert parsed.agg(F.sum("bad_times")).collect()[0][0] > 0


def test_rejects_and_load_partition_the_intake(spark):
    root = data_root("odd")
    rejects = reports.application_intake_rejects(spark, root)
    loaded = reports.incremental_application_load(spark, root)
    total = spark.read.parquet(f"{root}/application_intake.parquet").count()
    assert rejects.count() + loaded.count() == total
    ids = [r.event_id for r in loaded.collect()]
    assert len(ids) == len(set(ids))
    stored_max = spark.read.parquet(f"{root}/hiring_events.parquet").agg(F.max("event_id")).collect()[0][0]
    supplied = {r.event_id for r in spark.read.parquet(f"{root}/application_intake.parquet").collect()}
    assert all(i > stored_max for i in ids if i not in supplied)


def test_candidate_merge_rerun_adds_nothing(spark):
    root = data_root("odd")
    cand = spark.read.parquet(f"{root}/candidates.parquet")
    batch = spark.read.parquet(f"{root}/candidate_intake.parquet")
    once = intake.candidate_merge(cand, batch, "2026-07-03 00:00:00").cache()
    twice = intake.candidate_merge(once, batch, "2026-07-03 00:00:00")
    assert twice.count() == once.count()
    stored = {tuple(r) for r in cand.collect()}
    assert stored <= {tuple(r) for r in once.collect()}
    added = once.join(cand.select("candidate_id"), "candidate_id", "left_anti")
    assert added.groupBy("candidate_id").count().where("count > 1").count() == 0
