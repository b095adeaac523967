"""Compare a job's DataFrame with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .sources.tables import SCHEMAS, table_path


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, (tuple, dict)) else repr(x)) for x in row)


def _close(a, b, rel: float, absolute: float) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, absolute) for x, y in zip(a, b))
    return a == b


def compare_with_duckdb(spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], sql: str,
                        base_dir: str, rel: float = 1e-9, absolute: float = 1e-6,
                        ordered: bool = False) -> None:
    """Assert the job returns the statement's rows (by column name; any order unless ``ordered``)."""
    df = job(spark, base_dir)
    cols, expected = duckdb_rows(sql, base_dir)
    missing = [c for c in cols if c not in df.columns]
    assert not missing, f"job lacks columns {missing}"
    got = [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel, absolute), f"row differs:\n job {g}\n ref {w}"
