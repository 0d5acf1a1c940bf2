"""Row comparison helpers: Spark and DuckDB results as comparable multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["messages", "callbacks", "inbound", "raw_records", "lookup_requests", "message_docs", "countries"]


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000) if v.microsecond == 0 else
                int(v.replace(microsecond=0).timestamp()) * 1_000_000 + v.microsecond)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_arrow(table, digits: int = 6) -> list[tuple]:
    cols = table.column_names
    out = []
    for r in table.to_pylist():
        out.append(tuple(norm(r[c], digits) for c in cols))
    return out


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows_of_arrow(df.toArrow(), digits)


def duckdb_rows(sql: str, tables_dir: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    table = rel.arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return table.column_names, rows_of_arrow(table, digits)


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5):
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
