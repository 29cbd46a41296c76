"""Compare a Spark result with a DuckDB result row by row, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("runs", "metric_defs", "chat_templates", "qa_rows", "generations", "metric_scores",
          "judge_calls", "checkpoint_lines", "token_losses", "conversations")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("ts", dt.datetime.combine(v, dt.time()).isoformat())
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], (list, np.ndarray)):
            v = dict(zip(list(v["key"]), list(v["value"])))
        return ("map", tuple(sorted((str(k), canon(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, float):
            return (1, round(x, 6))
        return (0, repr(x))
    return tuple(k(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in frame.itertuples(index=False, name=None)]


def assert_same(spark_df, duck_frame: pd.DataFrame, label: str = "") -> None:
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_frame.columns), f"{label}: columns {list(left.columns)} != {list(duck_frame.columns)}"
    a = sorted(rows_of(left), key=_sort_key)
    b = sorted(rows_of(duck_frame), key=_sort_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert _close(x, y), f"{label}: row differs\n spark {x}\n duck  {y}"
