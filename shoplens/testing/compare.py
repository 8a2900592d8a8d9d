"""Order-insensitive comparison of a Spark result with a DuckDB result.

Both sides are turned into lists of plain Python tuples: timestamps become
naive UTC datetimes, maps become sorted item tuples, arrays and structs become
tuples, and floats are rounded to 9 significant digits.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    map_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "map"}
    rows = []
    for r in df.collect():
        out = []
        for c in cols:
            v = r[c]
            if c in map_cols and v is not None:
                v = tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
            else:
                v = _norm(v)
            out.append(v)
        rows.append(tuple(out))
    return cols, rows


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = []
    for r in cur.fetchall():
        rows.append(tuple(_norm(v) for v in r))
    return cols, rows


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when equal as multisets (with equal column names), else a short report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    sc, dc = Counter(map(repr, s_rows)), Counter(map(repr, d_rows))
    if sc == dc:
        return None
    only_s = list((sc - dc).elements())[:limit]
    only_d = list((dc - sc).elements())[:limit]
    return (f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\n"
            f"  only in spark: {only_s}\n  only in sql:   {only_d}")
