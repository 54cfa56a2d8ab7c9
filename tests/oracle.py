"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "hirelens" / "operators" / "sql"

TABLES = ("hiring_events", "candidates", "verification_log", "metric_snapshots",
          "metric_dictionary", "alert_rules", "candidate_intake", "application_intake")


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False, tol: float = 1e-6):
    names, expected = duckdb_rows(root, sql)
    assert names == spark_df.columns, (names, spark_df.columns)
    actual = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    act = [tuple(_norm(v) for v in r) for r in actual]
    if not ordered:
        exp, act = sorted(exp, key=_key), sorted(act, key=_key)
    assert len(exp) == len(act), (len(exp), len(act))
    for e, a in zip(exp, act):
        for ev, av in zip(e, a):
            if isinstance(ev, float) and isinstance(av, float):
                assert abs(ev - av) <= tol * max(1.0, abs(ev)), (e, a)
            elif isinstance(ev, dt.datetime) and isinstance(av, dt.datetime):
                assert ev == av, (e, a)
            else:
                assert ev == av, (e, a)
