"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

_STORED: dict[str, dict] = {}
SOURCE_TABLES = ("customer_base", "services", "router_gmm", "router_krtv", "tv_gmm", "tv_krtv")


def data_dir(scale: str) -> str:
    """Folder of one scale factor; the parent folder comes from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _cell(v) -> str:
    if v is None:
        return "<NA>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<NA>"
        if v.is_integer():
            return str(int(v))
        return repr(v)
    if v is pd.NaT:
        return "<NA>"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.time() == dt.time(0) and v.tzinfo is None:
            return v.strftime("%Y-%m-%d")
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_cell(x)}" for k, x in v.items()) + "}"
    try:
        if pd.isna(v):
            return "<NA>"
    except (TypeError, ValueError):
        pass
    return str(v)


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=cols, dtype=object)
    return cols, normalise(pdf)


def assert_same(sdf, expected: pd.DataFrame, check_columns: bool = True) -> None:
    cols, got = spark_rows(sdf)
    if check_columns:
        assert cols == list(expected.columns), (cols, list(expected.columns))
    else:
        expected = expected[cols]
    want = normalise(expected)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in result: {only_got}\nonly expected: {only_want}"
        )
