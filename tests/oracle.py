"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("charge_ledger", "entity_directory", "holiday_rules", "param_lists",
          "candidate_scores", "candidate_forecasts", "documents")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not hasattr(v, "item")):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-6, abs_: float = 1e-6):
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    want = duck(data_dir).sql(sql).df()
    assert list(want.columns) == cols or set(want.columns) == set(cols), (list(want.columns), cols)
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(want, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (c, ra, rb)
                else:
                    assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_), (c, ra, rb)
            else:
                assert va == vb, (c, ra, rb)
    return len(a)
