import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = [
    "movies_raw", "loyalty_history", "flight_activity", "heart_readings", "unsynced_readings", "order_baskets",
    "repo_payloads", "memberships", "securables", "view_uses", "grant_log",
    "storage_locations", "lake_files",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def same_rows(df, con, sql):
    got = Counter(repr(norm(r)) for r in df.collect())
    exp = Counter(repr(norm(r)) for r in con.execute(sql).fetchall())
    return got == exp, (list((got - exp).elements())[:3], list((exp - got).elements())[:3])


def rows(df, *cols):
    """Selected columns of every row, sorted with NULLs first."""
    def key(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)

    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=key)
