"""Compare Spark results with DuckDB results row by row, order-insensitively."""

import datetime as dt
import math

import duckdb

TABLES = ["coin_listing", "fetch_requests", "market_responses", "market_messages", "bronze_ticks", "trades"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "item") and not isinstance(v, (bytes, bytearray)):
        v = v.item()
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("s", bytes(v).decode("utf-8", "replace"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return ("s", str(v))


def _coarse(x):
    if x[0] == "f":
        return ("f", float(f"{x[1]:.5g}"))
    if x[0] == "l":
        return ("l", tuple(_coarse(y) for y in x[1]))
    return x


def _close(a, b):
    if a[0] in ("f", "i") and b[0] in ("f", "i"):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalise(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(tuple(_coarse(x) for x in r)))


def assert_same_rows(got, expected):
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"


def spark_rows(df):
    """Rows of a DataFrame with timestamps in UTC."""
    return [tuple(r) for r in df.collect()]
