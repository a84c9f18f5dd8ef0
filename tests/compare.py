"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "load_readings",
    "weather_grids",
    "tuning_trials",
    "model_runs",
    "model_aliases",
    "subregions",
    "chart_markers",
]


def duckdb_result(root: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(statement).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in items))
        if items and isinstance(items[0], dict) and set(items[0]) == {"key", "value"}:
            return tuple(sorted((d["key"], _norm(d["value"])) for d in items))
        return tuple(_norm(x) for x in items)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    columns = spark_df.columns
    duck_df = duck_df.copy()
    for f in spark_df.schema.fields:
        if f.dataType.simpleString() == "date" and f.name in duck_df:
            duck_df[f.name] = pd.to_datetime(duck_df[f.name]).dt.date
    left = rows_of(pd.DataFrame([r.asDict() for r in spark_df.collect()], columns=columns), columns)
    right = rows_of(duck_df, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
