"""Helpers to compare a Spark result with the same query run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from marginflow.sources.tables import TABLE_NAMES, table_path


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def norm(v, digits: int = 6, exact: bool = False):
    """Comparable form of a value; binary fractions keep 10 significant digits, ``exact`` ones all."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if isinstance(v, int) and not isinstance(v, bool):
            return float(v)
        r = f if exact else float(f"{f:.10g}")
        r = round(r, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def money_columns(df) -> set[str]:
    return {name for name, kind in df.dtypes if kind.startswith("decimal")}


def rows_of_spark(df, columns):
    exact = money_columns(df)
    return [tuple(norm(r[c], exact=c in exact) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql, columns, exact=frozenset()):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = []
    for row in rel.fetchall():
        vals = []
        for i in idx:
            v = row[i]
            if isinstance(v, dict) and set(v) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            vals.append(norm(v, exact=names[i] in exact))
        out.append(tuple(vals))
    return out


def diff(spark_rows, duck_rows, limit: int = 5):
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck
