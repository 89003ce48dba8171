"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb

TABLES = [
    "hr_person", "hr_contract", "hr_assignment", "hr_department", "hr_job_title", "hr_company", "hr_branch",
    "dir_users", "dir_departments", "dir_positions", "auth_tokens", "api_requests",
]


def sql_text(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_matches(df, sql: str, base: str, ignore: tuple[str, ...] = ()) -> int:
    cols, expected = duck_rows(sql, base)
    assert df.columns == cols, f"columns {df.columns}, expected {cols}"
    if ignore:
        keep = [i for i, c in enumerate(cols) if c not in ignore]
        expected = [tuple(r[i] for i in keep) for r in expected]
        cols = [cols[i] for i in keep]
    actual = [tuple(r) for r in df.select(*cols).collect()]
    a, e = normalize(actual), normalize(expected)
    if a != e:
        sa, se = set(a), set(e)
        missing = [r for r in e if r not in sa][:5]
        extra = [r for r in a if r not in se][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(a)
