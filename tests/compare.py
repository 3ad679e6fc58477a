"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = (
    "pair_records pair_lines graph_vertices graph_edges graph_lines cluster_assignments "
    "pair_judgments documents orders lineitem events"
).split()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "item") and not isinstance(v, pd.Timestamp):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((1, f"{float(x):.6e}" if x != 0 else "0"))
        else:
            out.append((2, repr(x)))
    return out


def table(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _equal(x, y, rel, abs_tol):
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, bool) or isinstance(y, bool):
        return x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return x == y


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12):
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    left, right = table(spark_df), table(duck_df)
    for k, (a, b) in enumerate(zip(left, right)):
        ok = all(_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
        assert ok, f"row {k} of {len(left)} differs:\n spark {a}\n sql   {b}"
