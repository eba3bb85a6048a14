"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from importlib import resources

import duckdb


def oracle_text(name: str, package: str = "marketlens.plans") -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, digits: int) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=10 ** -digits, abs_tol=10 ** -(digits + 3))
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=10 ** -digits, abs_tol=10 ** -(digits + 3))
    return a == b


def assert_same(df, base: str, sql: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame and the SQL result hold the same rows
    (order-insensitive, doubles rounded to ``digits`` places). Returns the row count."""
    cols, expected = duck_rows(base, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v, 12) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v, 12) for v in r) for r in expected]
    got.sort(key=lambda r: _key(tuple(_norm(v, 4) for v in r)))
    exp.sort(key=lambda r: _key(tuple(_norm(v, 4) for v in r)))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, digits)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
