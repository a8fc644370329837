"""Comparing a job's rows with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("video_sources", "frame_images", "box_detections", "polygon_payloads",
          "redaction_requests", "annotated_regions", "detector_models")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(_norm(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, dt.date)):
        return ("v", v)
    return ("v", v)


def _rounded(v):
    if isinstance(v, tuple):
        if len(v) == 2 and v[0] == "f":
            return ("f", float(f"{v[1]:.6g}"))
        return tuple(_rounded(x) for x in v)
    return v


def _sort_key(row):
    return repr(_rounded(row))


def _close(a, b, tol):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) != len(b):
            return False
        if a and a[0] == "f" and b[0] == "f" and len(a) == 2:
            x, y = a[1], b[1]
            return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
        if a and a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
            return abs(a[1] - b[1]) <= tol
        if a and b[0] == "f" and a[0] == "v" and isinstance(a[1], int):
            return abs(a[1] - b[1]) <= tol
        return all(_close(x, y, tol) for x, y in zip(a, b))
    return False


def assert_same_rows(spark_rows, columns: list[str], sql_names: list[str], sql_rows, tol: float = 1e-9):
    """Rows equal as multisets, doubles within ``tol`` (relative), in the job's column order."""
    assert set(columns) == set(sql_names), (columns, sql_names)
    idx = [sql_names.index(c) for c in columns]
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(r[i]) for i in idx) for r in sql_rows), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows from the job, {len(right)} from SQL"
    for a, b in zip(left, right):
        assert _close(a, b, tol), f"job row {a}\n SQL row {b}"
