"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("readings", "reading_lines", "sensor_topic")


def duck(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v, digits: int):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        if math.isinf(v):
            return ("2inf", v > 0)
        if abs(v) > 1e300:
            return ("3big", v > 0)
        r = round(v, digits)
        return ("4num", 0.0 if r == 0 else r)
    if isinstance(v, datetime):
        return ("5ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, date):
        return ("6d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("7b", bytes(v))
    if isinstance(v, bool):
        return ("8bool", v)
    if isinstance(v, int):
        return ("4num", float(v)) if abs(v) < 2**53 else ("9int", v)
    return ("Astr", str(v))


def normalize(rows, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def _split(row):
    """Exact part (everything but finite floats) and the finite floats of a row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float) and math.isfinite(v) and abs(v) <= 1e300:
            exact.append(("f",))
            floats.append(v)
        else:
            exact.append(_norm(v, 6))
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return all(abs(x - y) <= rel * max(1.0, abs(x), abs(y)) for x, y in zip(a, b))


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9):
    """Rows equal as multisets; finite doubles equal within ``rel``."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    want_rows = duck(sql, data_dir)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows, expected {len(want_rows)}"
    groups: dict = {}
    for r in got_rows:
        e, f = _split(r)
        groups.setdefault(e, [[], []])[0].append(f)
    for r in want_rows:
        e, f = _split(r)
        groups.setdefault(e, [[], []])[1].append(f)
    bad = []
    for e, (g, w) in groups.items():
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(sorted(g), sorted(w))):
            bad.append((e, sorted(g)[:3], sorted(w)[:3]))
    if bad:
        raise AssertionError(f"{len(bad)} row groups differ, e.g. {bad[:3]}")
