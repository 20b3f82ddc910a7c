"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["app_events", "web_sessions", "web_pages", "products", "product_reviews", "coupons", "coupon_rules",
          "order_lines", "platforms", "customers", "send_list"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _key(row):
    return json.dumps(row, sort_keys=True, default=str)


def spark_rows(df):
    return [[_norm(x) for x in r] for r in df.collect()]


def duck_rows(con, sql):
    return [[_norm(x) for x in r] for r in con.execute(sql).fetchall()]


def compare(df, con, sql, max_diffs: int = 5):
    """Return a list of problems (empty when equal as bags of rows)."""
    problems = []
    cur = con.execute(sql)
    dcols = [d[0] for d in cur.description]
    drows = [[_norm(x) for x in r] for r in cur.fetchall()]
    if [c.lower() for c in dcols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark={df.columns} duck={dcols}")
        return problems
    srows = spark_rows(df)
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark={len(srows)} duck={len(drows)}")
    s_sorted = sorted(srows, key=_key)
    d_sorted = sorted(drows, key=_key)
    s_keys = {}
    for r in s_sorted:
        s_keys[_key(r)] = s_keys.get(_key(r), 0) + 1
    d_keys = {}
    for r in d_sorted:
        d_keys[_key(r)] = d_keys.get(_key(r), 0) + 1
    only_s = [k for k in s_keys if s_keys[k] != d_keys.get(k, 0)]
    only_d = [k for k in d_keys if d_keys[k] != s_keys.get(k, 0)]
    if only_s or only_d:
        problems.append(f"{len(only_s)} spark-only / {len(only_d)} duck-only row keys")
        problems += ["spark: " + k for k in only_s[:max_diffs]]
        problems += ["duck:  " + k for k in only_d[:max_diffs]]
    return problems
