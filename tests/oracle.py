"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("accounts", "export_files", "export_rows", "legacy_trades", "selections")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in sdf.select(*columns).collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, root: str, sql: str, columns=None, limit: int = 5) -> list[str]:
    columns = columns or spark_df.columns
    ref = duck(root, sql)
    missing = [c for c in columns if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a, b = spark_rows(spark_df, columns), rows_of(ref, columns)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    problems = [f"rows: spark {len(a)} reference {len(b)}"]
    problems += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
    problems += [f"only reference: {r}" for r in list(sb - sa)[:limit]]
    return problems
