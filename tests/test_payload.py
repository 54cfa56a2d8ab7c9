"""Canonical payloads and seals agree with Python's json and hashlib."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from hirelens.functions.payload import native_eligible, parse_payload, payload_hash
from hirelens.operators import integrity
from tests.conftest import data_root

VECTORS = [
    ('{"b": 1, "a": "x"}', "385820f0096fd558f4091319e7fa742cebf877dc3baca180981889f1c40eca84"),
    ('{"a":"x","b":1}', "385820f0096fd558f4091319e7fa742cebf877dc3baca180981889f1c40eca84"),
    ('{"b": 2, "a": "x"}', "16688fc9adafaed795638c7e391262e36a34263ad1e2be62fdd980c7157dec61"),
    ('{"b": 1.0, "a": "x"}', "e067b041b6797cc5cb0c1d0235692280cc2dd56add03b15182c895ac8c794ac6"),
    ('{"a": "é"}', "1bb044a097f285c5e9b27bd49230a48ea3a2a68a07283b21f6a46009f3765014"),
    ('{"a": {"z": 1, "y": [2, 1]}, "b": null}',
     "21e1175327589ba4dc5b43d656e0943ce40ecf8f7fe93d24c69d24169c09015f"),
]

# Made-up payload texts covering each path: spacing, escapes, duplicates, non-objects, junk.
ODD_TEXTS = ['{}', ' { "a" : 1 } ', '{"a":1,"a":2}', '{"a": -0}', '{"a": "x\\"y"}', '{"a": "\\u00e9"}',
             '{"a": "\U0001F600"}', '[1, 2]', '"text"', 'not json', '', '{"a": 1e5}', '{"a": true}',
             '{"a": null, "b": false}', '{"k": 12345678901234567890}', '{"a":\n1}', '{"a": 1,}']


def python_canonical(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return json.dumps(obj, sort_keys=True) if isinstance(obj, dict) else None


def test_hash_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in VECTORS], "s string")
    got = [r.h for r in df.select(payload_hash(parse_payload("s")["canonical"]).alias("h")).collect()]
    assert got == [h for _, h in VECTORS]


def test_odd_texts_match_python(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS] + [(None,)], "s string")
    rows = df.select("s", parse_payload("s")["canonical"].alias("c")).collect()
    for r in rows:
        assert r.c == (None if r.s is None else python_canonical(r.s)), r.s


def test_native_path_only_takes_simple_objects(spark):
    df = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": 1.5}',), ('{"a": "é"}',),
                                ('{"a": 1, "a": 2}',)], "s string")
    assert [r.n for r in df.select(native_eligible(F.col("s")).alias("n")).collect()] == [
        True, False, False, False]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_payload_matches_python(spark, scale):
    ev = spark.read.parquet(f"{data_root(scale)}/hiring_events.parquet")
    rows = ev.where("offer_payload is not null").select(
        "offer_payload", parse_payload("offer_payload").alias("p")).collect()
    for r in rows:
        expected = python_canonical(r.offer_payload)
        assert r.p.canonical == expected
        if expected is not None:
            assert list(r.p["keys"]) == sorted(json.loads(r.offer_payload))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verification_matches_brute_force(spark, scale):
    ev = spark.read.parquet(f"{data_root(scale)}/hiring_events.parquet")
    got = {r.event_id: (r.actual_hash, r.result, r.notes)
           for r in integrity.verify_offer_hashes(ev).collect()}
    expected = {}
    for r in ev.collect():
        if r.offer_signed_time is None or r.offer_hash is None:
            continue
        canon = python_canonical(r.offer_payload) if r.offer_payload is not None else None
        actual = hashlib.sha256(canon.encode()).hexdigest() if canon is not None else None
        result = "PASS" if actual == r.offer_hash else "FAIL"
        notes = ("payload unreadable" if actual is None
                 else "hash match" if result == "PASS" else "payload altered")
        expected[r.event_id] = (actual, result, notes)
    assert got == expected


@pytest.mark.parametrize("scale", ["odd"])
def test_payload_anomalies_brute_force(spark, scale):
    ev = spark.read.parquet(f"{data_root(scale)}/hiring_events.parquet")
    got = sorted(tuple(r) for r in integrity.payload_anomalies(ev).collect())
    fields = {"candidate_id", "job_id", "job_title", "salary_inr", "offer_date", "issuer"}
    expected = []
    for r in ev.where("offer_payload is not null").collect():
        try:
            obj = json.loads(r.offer_payload)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected.append((r.event_id, "unreadable"))
            continue
        if fields - set(obj):
            expected.append((r.event_id, "missing key"))
        if set(obj) - fields:
            expected.append((r.event_id, "extra key"))
        sal = obj.get("salary_inr")
        if "salary_inr" in obj and not (type(sal) is int):
            expected.append((r.event_id, "salary not integer"))
        if "candidate_id" in obj and obj["candidate_id"] != r.candidate_id:
            expected.append((r.event_id, "candidate mismatch"))
        if "job_id" in obj and (r.job_id is None or obj["job_id"] != r.job_id):
            expected.append((r.event_id, "job mismatch"))
    assert got == sorted(expected)
