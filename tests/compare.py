"""Compare a job's result with the SQL statement of that result, run on DuckDB.

Both sides are brought to plain Python values (timestamps as UTC
microseconds, floats rounded) and compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLE_NAMES = ("click_topic", "spool_lines", "click_archive", "detection_log", "ban_store",
               "relayed_spool_lines")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 9)
    except ImportError:
        pass
    return v


def spark_rows(df: DataFrame) -> Counter:
    rows = df.collect()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(sql: str, folder: str, columns: list[str]) -> Counter:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [c.lower() for c in rel.columns]
    order = [names.index(c.lower()) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in order) for r in got)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return (f"rows {sum(left.values())} vs {sum(right.values())}; "
            f"only in job: {only_l}; only in SQL: {only_r}")
