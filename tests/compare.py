"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd

from vitrine.jobs.lake import Lake

TABLES = ("bronze_clientes", "bronze_produtos", "bronze_transacoes", "arquivos_recebidos")


@lru_cache(maxsize=4)
def cleansed(spark, root: str) -> dict:
    """The cleansed tables as Arrow tables, for SQL that starts from them."""
    lake = Lake(spark, root)
    return {"silver_clientes": lake.customers().toArrow(), "silver_produtos": lake.products().toArrow(),
            "silver_transacoes": lake.transactions().toArrow(),
            "params": spark.range(1).select(lake.now.alias("now"), lake.as_of.alias("as_of")).toArrow()}


def duck(root: str, sql: str, spark=None) -> pd.DataFrame:
    """Result of ``sql`` over the raw tables and, with ``spark``, the cleansed ones."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    if spark is not None:
        for name, table in cleansed(spark, root).items():
            con.register(name, table)
        con.execute("CREATE TEMP VIEW completed AS SELECT * FROM silver_transacoes WHERE status = 'completed'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.generic) and not isinstance(v, np.datetime64):
        return v.item()
    if isinstance(v, (pd.Timestamp, np.datetime64, dt.datetime, dt.date)):
        ts = pd.Timestamp(v)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    df = df[list(columns)]
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel, abs_) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key=None, rel=1e-9, abs_=1e-6) -> None:
    """Assert equal multisets of rows; doubles within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = _rows(got, got.columns)
    e = _rows(expected, got.columns)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if key:
        idx = [list(got.columns).index(k) for k in key]
        gk = sorted(g, key=lambda r: _sort_key([r[i] for i in idx]))
        ek = sorted(e, key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        gk = sorted(g, key=_sort_key)
        ek = sorted(e, key=_sort_key)
    for rg, re_ in zip(gk, ek):
        for name, a, b in zip(got.columns, rg, re_):
            assert _close(a, b, rel, abs_), f"{name}: {a!r} != {b!r} in {rg} vs {re_}"
