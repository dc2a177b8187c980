"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ("station_status", "stations", "trips", "feed_files")


def duckdb_rows(src: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    a, b = multiset(spark_rows), multiset(ref_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark {sum(a.values())} vs reference {sum(b.values())}; "
        f"only in spark {only_a}; only in reference {only_b}"
    )
