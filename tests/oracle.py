"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables.

Rows are matched as multisets. Exact columns (text, integers, dates, flags)
must agree exactly; floating-point columns agree within a relative
tolerance, since two engines may sum in different orders.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("stations", "wide_lines", "parallel_lines", "readings", "places", "tz_zones",
          "station_lists", "place_changes", "zone_changes")


def duckdb_result(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if not os.path.exists(path):  # a test may write only the tables that it needs
            continue
        if os.path.isdir(path):
            path += "/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _as_mapping(v):
    """Spark rows (structs) and DuckDB structs or maps as plain dicts."""
    if hasattr(v, "asDict"):
        return v.asDict()
    if isinstance(v, dict) and set(v) == {"key", "value"} and isinstance(v["key"], list):
        return dict(zip(v["key"], v["value"]))
    return v


def _exact(v):
    v = _as_mapping(v)
    if v is None or isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return "<float>"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _exact(x)) for k, x in v.items()))
    return v


def _floats(v, out):
    v = _as_mapping(v)
    if isinstance(v, bool) or v is None:
        return
    if isinstance(v, (float, decimal.Decimal)):
        out.append(float(v))
    elif isinstance(v, (list, tuple)):
        for x in v:
            _floats(x, out)
    elif isinstance(v, dict):
        for k in sorted(v):
            _floats(v[k], out)


def _close(a: list[float], b: list[float], rel: float) -> bool:
    return len(a) == len(b) and all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
        for x, y in zip(a, b))


def diff(spark_rows, duck_rows, rel: float = 1e-9, limit: int = 5) -> str:
    """Empty when both row multisets agree; otherwise a short description."""
    groups = collections.defaultdict(lambda: ([], []))
    for side, rows in ((0, spark_rows), (1, duck_rows)):
        for r in rows:
            fl: list[float] = []
            for v in r:
                _floats(v, fl)
            groups[tuple(_exact(v) for v in r)][side].append(fl)
    bad = []
    for key, (a, b) in groups.items():
        a, b = sorted(a), sorted(b)
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad.append((key, a[:2], b[:2]))
    if not bad:
        return ""
    return (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows, "
            f"{len(bad)} differing keys, e.g. {bad[:limit]}")
