"""A seven-row hiring fixture with hand-derived expected results.

All names, ids and payloads are made up for the tests. Candidates A and B are
in Engineering, C and D in Data, E and F in Operations; F never applies and Z
has no candidate row. Row 2's payload was altered after it was sealed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from hirelens.schemas import CANDIDATES, HIRING_EVENTS


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def seal(payload: dict) -> str:
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()


def _payload(cid: str, salary: int) -> dict:
    return {"candidate_id": cid, "job_id": f"JOB-{cid}", "job_title": "Engineer",
            "salary_inr": salary, "offer_date": "2025-01-02T00:00:00", "issuer": "HR"}


ROWS = [
    (1, "A", "2024-12-30", "2024-12-31", "2025-01-01", "2025-01-02", "2025-01-03 04:00", "verified", 0),
    (2, "B", "2025-01-01", "2025-01-02", "2025-01-04", "2025-01-06", "2025-01-08 00:30", "tampered", 1),
    (3, "C", "2025-01-06", "2025-01-05", "2025-01-09", "2025-01-11", "2025-01-14 08:15", "verified", 0),
    (4, "D", "2025-01-06", "2025-01-07", "2025-01-08", "2025-01-09", None, "not_signed", 0),
    (5, "D", "2025-01-13", None, "2025-01-12", None, None, "pending", 0),
    (6, "E", None, None, None, None, None, None, 0),
    (7, "Z", "2025-01-07", "2025-01-08", "2025-01-09", "2025-01-10", "2025-01-11", "verified", 0),
]


def events_rows() -> list[tuple]:
    out = []
    for eid, cid, a, s, i, o, g, status, flag in ROWS:
        payload, digest = None, None
        if o is not None:
            original = _payload(cid, 1_000_000 + eid)
            stored = dict(original, salary_inr=original["salary_inr"] + 50_000) if eid == 2 else original
            payload = json.dumps(stored)
            if g is not None and cid != "Z":
                digest = seal(original)
        out.append((eid, cid, f"JOB-{cid}", ts(a), ts(s), ts(i), ts(o), ts(g), digest, payload,
                    status, flag, ts("2025-01-15")))
    return out


CANDIDATE_ROWS = [
    (cid, f"Person {cid}", f"{cid.lower()}@example.test", f"JOB-{cid}", "Engineer", dept, ts("2024-12-01"))
    for cid, dept in [("A", "Engineering"), ("B", "Engineering"), ("C", "Data"), ("D", "Data"),
                      ("E", "Operations"), ("F", "Operations")]
]


def fixture_frames(spark):
    ev = spark.createDataFrame(events_rows(), HIRING_EVENTS)
    cand = spark.createDataFrame(CANDIDATE_ROWS, CANDIDATES)
    return ev, cand
