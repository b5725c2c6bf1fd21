"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bookings", "hotel_messages", "weather_messages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the data folder's tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, None)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, str(v))
        r = round(v, digits)
        return (1, 0.0 if r == 0 else r)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    return (1, str(v))


def normalise(rows, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def _close(x, y) -> bool:
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return False


def assert_same(spark_df, con, sql: str, digits: int = 3):
    """Spark and DuckDB give the same multiset of rows (floats within 1e-9)."""
    exact_a = sorted((normalise([r], 12)[0] for r in spark_rows(spark_df)), key=lambda r: normalise_key(r, digits))
    cols = [d[0] for d in con.execute(sql).description]
    exact_b = sorted((normalise([r], 12)[0] for r in duck_rows(con, sql)), key=lambda r: normalise_key(r, digits))
    assert spark_df.columns == cols, (spark_df.columns, cols)
    bad = [(a, b) for a, b in zip(exact_a, exact_b) if not _close(a, b)]
    if len(exact_a) != len(exact_b) or bad:
        sa, sb = set(exact_a), set(exact_b)
        only_a = sorted(sa - sb, key=repr)[:5]
        only_b = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(
            f"rows differ: spark={len(exact_a)} duckdb={len(exact_b)}\nonly spark: {only_a}\nonly duckdb: {only_b}"
        )


def normalise_key(row, digits: int):
    """Sort key: the row with floats rounded to ``digits``."""
    def k(v):
        if isinstance(v, tuple) and len(v) == 2 and isinstance(v[1], float):
            return (v[0], round(v[1], digits))
        if isinstance(v, tuple) and len(v) == 2 and isinstance(v[1], tuple):
            return (v[0], tuple(k(x) for x in v[1]))
        return v
    return repr(tuple(k(v) for v in row))
